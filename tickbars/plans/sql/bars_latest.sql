-- The ten newest stored bars over all symbols.
SELECT symbol, "timestamp", open, high, low, close, volume
FROM bars_1min
ORDER BY "timestamp" DESC, symbol ASC
LIMIT 10

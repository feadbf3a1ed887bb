-- The five newest stored bars of the default symbol.
SELECT "timestamp", symbol, open, high, low, close, volume
FROM bars_1min
WHERE symbol = 'VANTRA:FFFHUSDT'
ORDER BY "timestamp" DESC
LIMIT 5

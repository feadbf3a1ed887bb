-- All stored bars ordered by symbol, then time.
SELECT symbol, "timestamp", open, high, low, close, volume
FROM bars_1min
ORDER BY symbol, "timestamp"

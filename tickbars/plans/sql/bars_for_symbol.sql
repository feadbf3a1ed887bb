-- All stored bars of the default symbol.
SELECT "timestamp", symbol, open, high, low, close, volume, bar_date
FROM bars_1min
WHERE symbol = 'VANTRA:FFFHUSDT'

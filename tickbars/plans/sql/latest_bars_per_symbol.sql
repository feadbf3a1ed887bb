-- The five newest stored bars of every symbol, ranked from 1.
SELECT symbol, "timestamp", rank, open, high, low, close, volume
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS INTEGER) AS rank
  FROM bars_1min
)
WHERE rank <= 5

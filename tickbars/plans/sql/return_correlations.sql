-- Correlation of the hourly returns of every two symbols over the hours that both have.
WITH closes AS (
  SELECT symbol, epoch_us("timestamp") // 3600000000 AS hour, (arg_max(close, "timestamp") * 10000)::DOUBLE AS close
  FROM bars_1min GROUP BY ALL
),
returns AS (
  SELECT a.symbol, a.hour, a.close / b.close - 1 AS change
  FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.hour = b.hour + 1 WHERE b.close <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL

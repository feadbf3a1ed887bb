-- Runs of trading minutes without a bar per watched symbol, minute by minute.
WITH trading AS (
  SELECT DISTINCT symbol,
         unnest(range((epoch_us(opens_at) + 59999999) // 60000000, (epoch_us(closes_at) + 59999999) // 60000000)) AS m
  FROM watchlist JOIN trading_hours USING (asset_class)
  WHERE active
),
quiet AS (
  SELECT symbol, m, m - row_number() OVER (PARTITION BY symbol ORDER BY m) AS run
  FROM trading t
  WHERE NOT EXISTS (SELECT 1 FROM bars_1min b WHERE b.symbol = t.symbol AND epoch_us(b."timestamp") = t.m * 60000000)
),
gaps AS (
  SELECT symbol, to_timestamp(min(m) * 60) AS gap_start, to_timestamp((max(m) + 1) * 60) AS gap_end, count(*) AS minutes
  FROM quiet GROUP BY symbol, run
),
spans AS (SELECT DISTINCT gap_start, gap_end FROM gaps),
feed AS (
  SELECT gap_start, gap_end, count(b.symbol) AS feed_bars
  FROM spans LEFT JOIN bars_1min b ON b."timestamp" >= gap_start AND b."timestamp" < gap_end
  GROUP BY gap_start, gap_end
)
SELECT symbol, gap_start, gap_end, minutes, feed_bars FROM gaps JOIN feed USING (gap_start, gap_end)

-- One-minute OHLCV bars of trade records: open/close by (t, seq), NaN as missing.
WITH tr AS (
  SELECT seq, s, t,
         CASE WHEN isnan(p) THEN NULL ELSE p END AS p,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v,
         t - (((t % 60000) + 60000) % 60000) AS m
  FROM trade_ticks
  WHERE s IS NOT NULL AND t IS NOT NULL
)
SELECT s AS symbol,
       to_timestamp(m / 1000) AS "timestamp",
       first(p ORDER BY t, seq) FILTER (WHERE p IS NOT NULL) AS open,
       max(p) AS high,
       min(p) AS low,
       last(p ORDER BY t, seq) FILTER (WHERE p IS NOT NULL) AS close,
       coalesce(CAST(sum(TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0.0) AS volume
FROM tr
GROUP BY s, m
HAVING max(p) IS NOT NULL

-- Keys where stored bars and storable bars recomputed from trade records disagree.
WITH tr AS (
  SELECT seq, s, t,
         CASE WHEN isnan(p) THEN NULL ELSE p END AS p,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS v,
         t - (((t % 60000) + 60000) % 60000) AS m
  FROM trade_ticks
  WHERE s IS NOT NULL AND t IS NOT NULL
),
bars AS (
  SELECT   s AS symbol,
         to_timestamp(m / 1000) AS "timestamp",
         first(p ORDER BY t, seq) FILTER (WHERE p IS NOT NULL) AS open,
         max(p) AS high,
         min(p) AS low,
         last(p ORDER BY t, seq) FILTER (WHERE p IS NOT NULL) AS close,
         coalesce(CAST(sum(TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0.0) AS volume
  FROM tr
  GROUP BY s, m
  HAVING max(p) IS NOT NULL
),
stored AS (
  SELECT symbol, "timestamp",
         CASE WHEN abs(round(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38,24)), 4)) <= 999999.9999 THEN CAST(round(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38,24)), 4) AS DECIMAL(10,4)) END AS open,
         CASE WHEN abs(round(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38,24)), 4)) <= 999999.9999 THEN CAST(round(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38,24)), 4) AS DECIMAL(10,4)) END AS high,
         CASE WHEN abs(round(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38,24)), 4)) <= 999999.9999 THEN CAST(round(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38,24)), 4) AS DECIMAL(10,4)) END AS low,
         CASE WHEN abs(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38,24)), 4)) <= 999999.9999 THEN CAST(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38,24)), 4) AS DECIMAL(10,4)) END AS close,
         CASE WHEN abs(round(TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,24)), 4)) <= 99999999999.9999 THEN CAST(round(TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,24)), 4) AS DECIMAL(15,4)) END AS volume
  FROM bars
),
new AS (
  SELECT * FROM stored
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND length(symbol) <= 50
)
SELECT coalesce(s."timestamp", n."timestamp") AS "timestamp", coalesce(s.symbol, n.symbol) AS symbol,
       CASE WHEN s.symbol IS NULL THEN 'missing' WHEN n.symbol IS NULL THEN 'stale' ELSE 'different' END AS status,
       s.volume AS stored_volume, n.volume AS new_volume
FROM bars_1min s FULL OUTER JOIN new n ON s."timestamp" = n."timestamp" AND s.symbol = n.symbol
WHERE s.symbol IS NULL OR n.symbol IS NULL
   OR s.open IS DISTINCT FROM n.open OR s.high IS DISTINCT FROM n.high OR s.low IS DISTINCT FROM n.low
   OR s.close IS DISTINCT FROM n.close OR s.volume IS DISTINCT FROM n.volume

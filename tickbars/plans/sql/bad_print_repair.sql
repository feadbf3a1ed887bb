-- Minutes with prices beyond twice or below half the day's lower median, and their bars without these trades.
WITH trades AS (
  SELECT seq, s, t, t // 86400000 - (t % 86400000 < 0)::INT AS day, t - ((t % 60000) + 60000) % 60000 AS minute,
         CASE WHEN isnan(p) THEN NULL ELSE p END AS p, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM trade_ticks WHERE s IS NOT NULL AND t IS NOT NULL
),
days AS (SELECT s, day, quantile_disc(p, 0.5) AS day_price FROM trades WHERE p IS NOT NULL GROUP BY s, day),
marked AS (
  SELECT trades.*, coalesce(p > 2 * day_price OR p < day_price / 2, false) AS bad
  FROM trades LEFT JOIN days USING (s, day)
)
SELECT s AS symbol, to_timestamp(minute // 1000) AS "timestamp", count(*) FILTER (bad) AS bad_prints,
       arg_min(p, (t, seq)) FILTER (NOT bad AND p IS NOT NULL) AS open, max(p) FILTER (NOT bad) AS high,
       min(p) FILTER (NOT bad) AS low, arg_max(p, (t, seq)) FILTER (NOT bad AND p IS NOT NULL) AS close,
       CASE WHEN count(p) FILTER (NOT bad) > 0
            THEN coalesce(sum(v::VARCHAR::DECIMAL(38, 18)) FILTER (NOT bad), 0)::DOUBLE END AS volume
FROM marked GROUP BY s, minute HAVING count(*) FILTER (bad) > 0

-- Each watched symbol's trades in every session of its asset classes, and the last price before it opened.
WITH trades AS (
  SELECT seq, s, t, CASE WHEN isnan(p) THEN NULL ELSE p END AS p, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM trade_ticks WHERE s IS NOT NULL AND t IS NOT NULL
),
sessions AS (
  SELECT DISTINCT symbol, opens_at, closes_at FROM watchlist JOIN trading_hours USING (asset_class) WHERE active
),
report AS (
  SELECT symbol, opens_at, closes_at, arg_min(p, (t, seq)) FILTER (p IS NOT NULL) AS open, max(p) AS high, min(p) AS low,
         arg_max(p, (t, seq)) FILTER (p IS NOT NULL) AS close, coalesce(sum(v::VARCHAR::DECIMAL(38, 18)), 0)::DOUBLE AS volume,
         count(*) AS trades, sum(p * v) AS worth, sum(v) FILTER (p IS NOT NULL) AS weight
  FROM sessions JOIN trades ON s = symbol AND t * 1000 >= epoch_us(opens_at) AND t * 1000 < epoch_us(closes_at)
  GROUP BY symbol, opens_at, closes_at HAVING max(p) IS NOT NULL
),
before AS (
  SELECT symbol, opens_at, arg_max(p, (t, seq)) AS prev_close
  FROM (SELECT DISTINCT symbol, opens_at FROM sessions) JOIN trades ON s = symbol AND t * 1000 < epoch_us(opens_at)
  WHERE p IS NOT NULL GROUP BY ALL
)
SELECT report.* EXCLUDE (worth, weight), worth / nullif(weight, 0) AS vwap, prev_close,
       close / nullif(prev_close, 0) - 1 AS change
FROM report LEFT JOIN before USING (symbol, opens_at)

-- Symbol-minutes with trades but no usable (non-null, non-NaN) price.
SELECT s AS symbol,
       to_timestamp((t - (((t % 60000) + 60000) % 60000)) / 1000) AS "timestamp",
       count(*) AS trades
FROM trade_ticks
WHERE s IS NOT NULL AND t IS NOT NULL
GROUP BY s, t - (((t % 60000) + 60000) % 60000)
HAVING count(CASE WHEN p IS NOT NULL AND NOT isnan(p) THEN 1 END) = 0

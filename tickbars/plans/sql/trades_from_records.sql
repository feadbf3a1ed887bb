-- Trade records typed, NaN price and volume as null, nothing dropped.
SELECT seq, s AS symbol,
       CASE WHEN isnan(p) THEN NULL ELSE p END AS price,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS volume,
       t,
       CASE WHEN t IS NOT NULL THEN to_timestamp(t / 1000) END AS event_time
FROM trade_ticks

-- Five-minute, hourly and daily bars from the stored one-minute bars.
WITH widths(width, seconds) AS (VALUES ('5m', 300), ('1h', 3600), ('1d', 86400))
SELECT width, symbol, to_timestamp(epoch_us("timestamp") // 1000000 // seconds * seconds) AS "timestamp",
       arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max(close, "timestamp") AS close, sum(volume) AS volume, count(*) AS bars
FROM bars_1min, widths
GROUP BY ALL

-- Every trading minute of watched symbols from their first bar on, quiet ones at the last close.
WITH trading AS (
  SELECT DISTINCT symbol,
         to_timestamp(60 * unnest(range((epoch_us(opens_at) + 59999999) // 60000000,
                                        (epoch_us(closes_at) + 59999999) // 60000000))) AS "timestamp"
  FROM watchlist JOIN trading_hours USING (asset_class)
  WHERE active
)
SELECT t.symbol, t."timestamp",
       CASE WHEN b."timestamp" = t."timestamp" THEN b.open ELSE b.close END AS open,
       CASE WHEN b."timestamp" = t."timestamp" THEN b.high ELSE b.close END AS high,
       CASE WHEN b."timestamp" = t."timestamp" THEN b.low ELSE b.close END AS low,
       b.close,
       CASE WHEN b."timestamp" = t."timestamp" THEN b.volume ELSE 0 END AS volume,
       b."timestamp" <> t."timestamp" AS filled
FROM trading t ASOF JOIN bars_1min b ON t.symbol = b.symbol AND t."timestamp" >= b."timestamp"

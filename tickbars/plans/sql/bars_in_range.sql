-- Stored bars of the default range [2026-02-03 12:00, 2026-02-05 00:00) UTC.
SELECT "timestamp", symbol, open, high, low, close, volume, bar_date
FROM bars_1min
WHERE "timestamp" >= TIMESTAMPTZ '2026-02-03 12:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-02-05 00:00:00+00'

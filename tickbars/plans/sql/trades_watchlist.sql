-- Trade records of symbols with an active watchlist row, matched exactly.
SELECT seq, s, p, t, v, c
FROM trade_ticks
WHERE s IN (SELECT symbol FROM watchlist WHERE active AND symbol IS NOT NULL)

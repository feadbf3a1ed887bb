"""Gaps and gap filling on a few bars made up for the test."""

import datetime as dt
from decimal import Decimal

from tickbars import schemas
from tickbars.operators import reads, sessions

DAY = dt.datetime(2026, 2, 3)


def at(minute):
    return DAY + dt.timedelta(minutes=minute)


def tables(spark, bars, hours, watched=(("A", "stock", True),)):
    rows = [(at(m), s, *[Decimal(c)] * 4, Decimal(2), at(m).date()) for s, m, c in bars]
    return (spark.createDataFrame(rows, schemas.BARS_1MIN),
            spark.createDataFrame([(s, c, None, a, None) for s, c, a in watched], schemas.WATCHLIST),
            spark.createDataFrame([(c, at(a), at(b)) for c, a, b in hours], schemas.TRADING_HOURS))


def gaps(*args, **kwargs):
    return sorted((r.symbol, (r.gap_start - DAY) // dt.timedelta(minutes=1), (r.gap_end - DAY) // dt.timedelta(minutes=1),
                   r.minutes, r.feed_bars) for r in sessions.bar_gaps(*tables(*args, **kwargs)).collect())


def test_gaps_cross_adjoining_sessions_and_stop_at_closing_time(spark):
    hours = [("stock", 10, 20), ("stock", 20, 30), ("stock", 10, 20), ("stock", 15, 18), ("stock", 40, 45), ("stock", 50, 50)]
    bars = [("A", 12, 1), ("A", 35, 1), ("B", 13, 1), ("B", 25, 1), ("B", 30, 1), ("A", 44, 1)]
    assert gaps(spark, bars, hours) == [("A", 10, 12, 2, 0), ("A", 13, 30, 17, 2), ("A", 40, 44, 4, 0)]


def test_gaps_of_silent_unwatched_and_twice_listed_symbols(spark):
    watched = [("A", "stock", True), ("A", "crypto", True), ("B", "stock", False), ("a", "stock", True), (None, "stock", True)]
    hours = [("stock", 0, 5), ("crypto", 4, 8), (None, 0, 9), ("stock", 9, None)][:3]
    assert gaps(spark, [("B", 2, 1)], hours, watched) == [("A", 0, 8, 8, 1), ("a", 0, 5, 5, 1)]
    assert gaps(spark, [], [], watched) == []


def test_partial_minutes_count_from_the_next_start(spark):
    bars, watchlist, _ = tables(spark, [], [])
    half = dt.timedelta(seconds=30)
    hours = spark.createDataFrame([("stock", at(0) + half, at(3) + half)], schemas.TRADING_HOURS)
    assert [(r.gap_start, r.gap_end) for r in sessions.bar_gaps(bars, watchlist, hours).collect()] == [(at(1), at(4))]


def test_filled_minutes_repeat_the_last_close(spark):
    bars = [("A", 5, 3), ("A", 11, 4), ("B", 1, 9)]
    got = sorted(((r.timestamp - DAY) // dt.timedelta(minutes=1), int(r.open), int(r.close), int(r.volume), r.filled)
                 for r in sessions.fill_gaps(*tables(spark, bars, [("stock", 4, 6), ("stock", 10, 13)])).collect())
    assert got == [(5, 3, 3, 2, False), (10, 3, 3, 0, True), (11, 4, 4, 2, False), (12, 4, 4, 0, True)]


def test_fill_covers_runs_of_many_days(spark):
    filled = sessions.fill_gaps(*tables(spark, [("A", 0, 1)], [("stock", 0, 5000)]))
    assert filled.count() == filled.select("timestamp").distinct().count() == 5000


def test_roll_up_starts_days_at_midnight(spark):
    bars = tables(spark, [("A", -1, 1), ("A", 0, 2), ("A", 4, 5), ("A", 5, 3)], [])[0]
    got = {(r.width, r.timestamp): (int(r.open), int(r.high), int(r.low), int(r.close), int(r.volume), r.bars)
           for r in reads.roll_up(bars).collect()}
    assert got["1d", at(-1440)] == (1, 1, 1, 1, 2, 1)
    assert got["1d", at(0)] == got["1h", at(0)] == (2, 5, 2, 3, 6, 3)
    assert got["5m", at(0)] == (2, 5, 2, 5, 4, 2) and len(got) == 7

"""Reads of the stored bar table on small built bars (made up for the test)."""

import datetime as dt
from decimal import Decimal

from tickbars import schemas
from tickbars.operators import reads

UTC = dt.timezone.utc
T = dt.datetime(2026, 2, 3, 0, 0)


def table(spark, rows):
    d = Decimal("1.0000")
    return spark.createDataFrame([(ts, sym, d, d, d, d, d, ts.date()) for sym, ts in rows], schemas.BARS_1MIN)


def test_range_keeps_start_and_leaves_out_end(spark):
    bars = table(spark, [("A", T), ("A", T + dt.timedelta(hours=23, minutes=59)), ("A", T + dt.timedelta(days=1)),
                         ("B", T - dt.timedelta(minutes=1))])
    got = sorted((r.symbol, r.timestamp) for r in
                 reads.bars_in_range(bars, T.replace(tzinfo=UTC), (T + dt.timedelta(days=1)).replace(tzinfo=UTC)).collect())
    assert got == [("A", T), ("A", T + dt.timedelta(hours=23, minutes=59))]
    naive = reads.bars_in_range(bars, T, T + dt.timedelta(days=1)).count()
    assert naive == 2


def test_latest_orders_ties_by_binary_symbol(spark):
    bars = table(spark, [("b", T), ("B", T), ("a", T), (" A", T), ("Z", T - dt.timedelta(minutes=1))])
    got = [(r.symbol, r.timestamp) for r in reads.latest_bars(bars, 4).collect()]
    assert got == [(" A", T), ("B", T), ("a", T), ("b", T)]


def test_latest_for_unknown_symbol_is_empty_and_ranks_count_from_one(spark):
    bars = table(spark, [("A", T + dt.timedelta(minutes=i)) for i in range(7)] + [("a", T)])
    assert reads.latest_bars_for_symbol(bars, "Q").count() == 0
    assert [r.timestamp.minute for r in reads.latest_bars_for_symbol(bars, "A", 5).collect()] == [6, 5, 4, 3, 2]
    ranks = sorted((r.symbol, r.rank) for r in reads.latest_bars_per_symbol(bars, 5).collect())
    assert ranks == [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("A", 5), ("a", 1)]

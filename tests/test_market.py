"""Correlations of hourly returns on a few bars made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tickbars import schemas
from tickbars.operators import market

DAY = dt.datetime(2026, 2, 3)


def correlations(spark, closes):
    rows = [(at, symbol, *[Decimal(price)] * 4, Decimal(1), at.date())
            for symbol, prices in closes.items()
            for at, price in ((DAY + dt.timedelta(hours=h), p) for h, p in enumerate(prices)) if price is not None]
    found = market.return_correlations(spark.createDataFrame(rows, schemas.BARS_1MIN)).collect()
    return {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in found}


def test_equal_returns_have_no_correlation(spark):
    got = correlations(spark, {"flat": ["5"] * 4, "up": ["1", "2", "3", "5"], "with": ["2", "4", "6", "10"], "down": ["9", "3", "2", "1"]})
    assert {got[pair] for pair in [("down", "flat"), ("flat", "up"), ("flat", "with")]} == {(3, None)}
    assert got["up", "with"] == (3, pytest.approx(1))
    # Returns of 1, 1/2, 2/3 and of -2/3, -1/3, -1/2.
    assert got["down", "up"] == (3, pytest.approx(-0.9819805061))


def test_equal_returns_at_unlike_prices(spark):
    got = correlations(spark, {"tripled": ["0.0001", "0.0003", None, "1", "3"], "other": ["1", "2", None, "1", "5"]})
    assert got == {("other", "tripled"): (2, None)}

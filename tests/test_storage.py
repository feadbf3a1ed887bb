"""Storage rounding, constraint checks and the replacing upsert (bars made up for the test)."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from tickbars import schemas
from tickbars.operators import bars as bar_ops

T = dt.datetime(2023, 3, 15, 13, 20)


def bars(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR)


def test_rounding_and_limits(spark):
    rows = [("A", T, 150.12345, 999999.9999, 999999.99996, 1000000.0, 0.00008),
            ("B", T, 0.00015, -0.00015, float("inf"), 1.0, 1e11),
            ("C", T, 150.12346, 1.0, 1.0, 1.0, 99999999999.9999)]
    got = {r.symbol: r for r in bar_ops.to_storage(bars(spark, rows)).collect()}
    assert got["A"].open == Decimal("150.1235") and got["A"].high == Decimal("999999.9999")
    assert got["A"].low is None and got["A"].close is None and got["A"].volume == Decimal("0.0001")
    assert not got["A"].fits
    assert got["B"].open == Decimal("0.0002") and got["B"].high == Decimal("-0.0002")
    assert got["B"].low is None and got["B"].volume is None
    assert got["C"].fits and got["C"].open == Decimal("150.1235")


def test_volume_rounds_after_summing(spark):
    ticks = spark.createDataFrame([(1, "A", 1.0, 1678886401000, 0.00004), (2, "A", 1.0, 1678886402000, 0.00004)],
                                  "seq bigint, s string, p double, t bigint, v double")
    got = bar_ops.to_storage(bar_ops.ohlcv(ticks)).collect()
    assert got[0].volume == Decimal("0.0001")


def test_constraint_reasons(spark):
    long_symbol = "X" * 51
    rows = [("OK", T, 1.0, 1.0, 1.0, 1.0, 1.0), (long_symbol, T, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("BIG", T, 2e6, 1.0, 1.0, 1.0, 1.0), (None, T, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("DUP", T, 1.0, 1.0, 1.0, 1.0, 1.0), ("DUP", T, 2.0, 2.0, 2.0, 2.0, 2.0),
            ("dup", T, 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = sorted((r.symbol or "", r.reason or "") for r in bar_ops.check_bars(bar_ops.to_storage(bars(spark, rows))).collect())
    assert got == sorted([("OK", ""), (long_symbol, "symbol_too_long"), ("BIG", "out_of_range"),
                          ("", "null_value"), ("DUP", "duplicate_key"), ("DUP", "duplicate_key"), ("dup", "")])

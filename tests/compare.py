"""Compare Spark results with DuckDB results row by row.

Timestamps are compared as UTC instants, floats with a relative tolerance (sums
of fractional volumes depend on addition order), binary values as bytes.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["feed_frames", "trade_messages", "trade_ticks", "consumer_offsets", "bars_1min",
          "watchlist", "trading_hours", "events"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def diff(spark_rows, duck_rows, ordered: bool = False) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in DuckDB's (in order when ``ordered``)."""
    a, b = _rows(spark_rows), _rows(duck_rows)
    if ordered:
        bad = [(x, y) for x, y in zip(a, b) if x != y]
        if len(a) != len(b) or bad:
            return a, b
        return [], []
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())


def run_duck(con, sql: str, columns: list[str]):
    res = con.sql(sql)
    names = res.columns
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]

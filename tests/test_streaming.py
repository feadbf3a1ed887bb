"""Streaming jobs over small landed files, one file per micro-batch.

Trades and frames below are made up for the test.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import  strategies as st

from tickbars import schemas
from tickbars.streaming.ingest import start_ingest, watched_messages

T0 = 1678886400000  # 2023-03-15 13:20:00 UTC
DRAIN = {"availableNow": True}
SPLIT = [(1000, 10, 1), (2000, 12, 2), (600000, 5, 1), (601000, 6, 1), (3000, 99, 4)]

MESSAGE_ARROW = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                           ("key", pa.binary()), ("value", pa.binary()),
                           ("timestamp", pa.timestamp("us", tz="UTC")), ("poll_id", pa.int64())])


def land(folder: str, index: int, table: pa.Table) -> None:
    """Write one landed file and give it a modification time that fixes its batch order."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{index:05d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def land_messages(folder: str, batches) -> None:
    offset = 0
    for poll, batch in enumerate(batches):
        rows = []
        for value in batch:
            rows.append({"topic": "raw_trades", "partition": 0, "offset": offset, "key": b"X",
                         "value": value, "timestamp": dt.datetime(2023, 3, 15, tzinfo=dt.timezone.utc),
                         "poll_id": poll})
            offset += 1
        land(folder, poll, pa.Table.from_pylist(rows, schema=MESSAGE_ARROW))


def trade(off, p, v, s="X"):
    return json.dumps({"s": s, "p": p, "t": T0 + off, "v": v}).encode()


def dec(*values):
    return tuple(Decimal(str(v)).quantize(Decimal("0.0001")) for v in values)


M0 = dt.datetime(2023, 3, 15, 13, 20)
M10 = dt.datetime(2023, 3, 15, 13, 30)


FRAME_ARROW = pa.schema([("frame_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                         ("value", pa.string())])


def test_ingest_resume_publishes_each_trade_once(spark, scratch):
    values = [
        json.dumps({"type": "trade", "data": [{"s": "AAPL", "p": 1, "t": T0, "v": 1, "c": [1, 2]},
                                              {"s": "aapl", "p": 1, "t": T0, "v": 1}]}),
        json.dumps({"type": "ping"}),
        "{truncated",
        json.dumps({"data": [], "type": "trade"}),
        json.dumps({"type": "trade", "data": [{"s": "MSFT", "p": "2", "t": T0, "v": 1}, 7,
                                              {"s": "AAPL", "p": 3, "t": T0 + 1, "v": 1}]}),
        json.dumps({"type": "trade", "data": {"s": "AAPL"}}),
    ]
    watchlist = spark.createDataFrame([("AAPL", "stock", None, True, None), ("MSFT", "stock", None, False, None),
                                       ("MSFT", "stock", None, True, None), ("AAPL ", "stock", None, True, None)],
                                      schemas.WATCHLIST)
    folder = f"{scratch}/frames"

    def run():
        start_ingest(spark, folder, watchlist, f"{scratch}/topic", f"{scratch}/rejects", f"{scratch}/ckpt",
                     trigger=DRAIN, max_files_per_trigger=1).await_all()

    for i, chunk in enumerate([values[:2], values[2:4], values[4:]]):
        rows = [{"frame_id": 10 * i + j, "received_at": None, "value": v} for j, v in enumerate(chunk)]
        land(folder, i, pa.Table.from_pylist(rows, schema=FRAME_ARROW))
        run()
    got = sorted((r.frame_id, r.pos, r.symbol, json.loads(bytes(r.payload))) for r in spark.read.parquet(f"{scratch}/topic").collect())
    assert got == [(0, 0, "AAPL", {"s": "AAPL", "p": 1, "t": T0, "v": 1, "c": [1, 2]}),
                   (20, 0, "MSFT", {"s": "MSFT", "p": "2", "t": T0, "v": 1}),
                   (20, 2, "AAPL", {"s": "AAPL", "p": 3, "t": T0 + 1, "v": 1})]
    rejects = sorted((r.frame_id, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == [(10, "malformed"), (21, "invalid")]
    batch = watched_messages(spark.read.schema(schemas.FEED_FRAMES).parquet(folder), watchlist)
    assert batch.count() == len(got)


trade_rows = st.lists(
    st.tuples(st.sampled_from(["X", "Y"]), st.integers(min_value=0, max_value=4 * 60000),
              st.one_of(st.none(), st.integers(min_value=1, max_value=50)),
              st.integers(min_value=0, max_value=9)),
    min_size=1, max_size=30)

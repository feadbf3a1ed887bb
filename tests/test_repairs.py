"""Wrong prices and repairable rejects, on a few trades made up for the test."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

from tests import brute_force
from tickbars import schemas
from tickbars.operators import bars as bar_ops
from tickbars.operators import prints
from tickbars.operators import trades as trade_ops

T0 = 1770042600000  # 2026-02-02 14:30:00 UTC
TICKS = "seq bigint, s string, p double, t bigint, v double"


def test_bars_without_bad_prints(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["A", "a", None]), pick.choice([10.0, 10.5, 11.0, 20.5, 4.9, 99.0, None, float("nan")]),
             T0 + pick.randrange(0, 86_400_000, 7000), pick.choice([1.0, 2.5, None])) for i in range(600)]
    rows += [(1000, "ONE", 5.0, T0, 1.0), (1001, "TWO", 1.0, T0, 1.0), (1002, "TWO", 3.0, T0, 1.0), (1003, "TWO", 2.0, T0 + 60_000, 1.0)]
    day = defaultdict(list)
    usable = [(i, s, None if p != p else p, t, v) for i, s, p, t, v in rows if s is not None]
    for _, s, p, t, _ in usable:
        if p is not None:
            day[s, t // 86_400_000].append(p)
    price = {k: sorted(v)[(len(v) - 1) // 2] for k, v in day.items()}
    bad = {i for i, s, p, t, _ in usable if p is not None and not price[s, t // 86_400_000] / 2 <= p <= 2 * price[s, t // 86_400_000]}
    left = brute_force.bars([(s, t, i, p, v) for i, s, p, t, v in usable if i not in bad])
    expected = defaultdict(int)
    for i, s, _, t, _ in usable:
        expected[s, brute_force.minute(t)] += i in bad
    expected = {k: (n, *left.get(k, (None,) * 5)) for k, n in expected.items() if n}
    trades = spark.createDataFrame(rows, TICKS).repartition(3)
    found = prints.bad_prints(trades)
    assert {r.seq for r in found.collect()} == bad and 1002 not in bad
    got = {(r.symbol, int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): (r.bad_prints, r.open, r.high, r.low, r.close, r.volume)
           for r in prints.repaired_bars(trades, found).collect()}
    assert got == expected and any(r[1] is None for r in got.values())


def message(**members):
    return json.dumps(members).encode()


CASES = [  # key, value, what the repaired trade is, or the reason that stays
    (b"K", message(p=1, t=T0, v=1), ("K", 1.0, T0, 1.0)),
    (b"K", message(s=None, p=2, t=T0, v=1), ("K", 2.0, T0, 1.0)),
    (None, message(p=1, t=T0, v=1), "no_symbol"),
    (b"\xff", message(p=1, t=T0, v=1), "no_symbol"),
    (b"K", message(s="A", p=3, t=T0 * 1_000_000 + 999_999, v=1), ("A", 3.0, T0, 1.0)),
    (b"K", message(s="A", p=3, t=-(10 ** 13), v=1), ("A", 3.0, -(10 ** 7), 1.0)),
    (b"K", message(s="A", p=3, t=T0 + 0.5, v=1), "bad_time"),
    (b"K", message(s="A", p="1,250.5", t=T0, v="1,000,000"), ("A", 1250.5, T0, 1e6)),
    (b"K", message(s="A", p="12,50", t=T0, v=1), "bad_number"),
    (b"K", message(s="A", p=",250", t=T0, v=1), "bad_number"),
    (b"K", message(p="1,000", t=T0 * 1_000_000, v="N/A"), "bad_number"),
    (b"K", b"not json", "malformed"),
]


def test_rejects_are_repaired_or_keep_a_reason(spark):
    rows = [("t", 0, i, key, value, None, 0) for i, (key, value, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, schemas.TRADE_MESSAGES)
    assert trade_ops.accepted(trade_ops.normalize_messages(messages)).count() == 0
    got = {r.offset: r.reason or (r.s, r.p, r.t, r.v) for r in trade_ops.repair_messages(messages).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(CASES)}


def test_bars_with_added_trades(spark):
    schema = TICKS.replace("seq", "offset")
    trades = spark.createDataFrame([(1, "A", 5.0, T0, 1.0), (2, "A", 6.0, T0 + 1, 1.0), (3, "A", 7.0, T0 + 60_000, 1.0)], schema)
    added = spark.createDataFrame([(4, "A", 9.0, T0 + 2, 2.0), (5, "A", None, T0 + 3, 4.0), (6, "B", None, T0, 1.0)], schema)
    got = bar_ops.storable(bar_ops.with_added_trades(trades, added, ["offset"]), keep=["replayed"]).collect()
    assert [(r.symbol, r.replayed, r.open, r.high, r.low, r.close, r.volume) for r in got] == [
        ("A", 2, *map(Decimal, (5, 9, 5, 9, 8)))]

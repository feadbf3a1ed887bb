"""Topic and frame jobs over the sf0.01 tables against brute-force Python."""

from collections import Counter, defaultdict

import duckdb
import pytest

from tests import brute_force as ref, compare
from tickbars.plans import batch

COLS = ["timestamp", "symbol", "open", "high", "low", "close", "volume", "bar_date"]


@pytest.fixture(scope="module")
def landed(sf001):
    con = duckdb.connect()
    msgs = con.sql(f"SELECT topic, \"partition\", \"offset\", value, poll_id "
                   f"FROM '{sf001}/trade_messages.parquet'").fetchall()
    norm = {}
    for topic, part, off, value, poll in msgs:
        norm[(topic, part, off)] = ref.normalize(value) + (poll,)
    frames = con.sql(f"SELECT frame_id, value FROM '{sf001}/feed_frames.parquet'").fetchall()
    stored = {(r[1], int(r[0].timestamp() * 1000)): tuple(r[2:7])
              for r in con.sql(f"SELECT * FROM '{sf001}/bars_1min.parquet'").fetchall()}
    offsets = con.sql(f"SELECT group_id, \"partition\", \"offset\", committed_at "
                      f"FROM '{sf001}/consumer_offsets.parquet'").fetchall()
    return norm, frames, stored, offsets


def accepted(norm):
    return {k: v for k, v in norm.items() if v[0] is None}


def check(df, cols, expected):
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    only_spark, only_ref = compare.diff(got, expected)
    assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])


def final_table(stored, new):
    table = dict(stored)
    table.update(new)
    return [(ref.instant(m), s) + vals + (ref.instant(m).date(),) for (s, m), vals in table.items()]


def test_normalize(spark, sf001, landed):
    norm = landed[0]
    check(batch.trades_normalized(spark, sf001), ["topic", "partition", "offset", "reason", "s", "p", "t", "v"],
          [k + v[:5] for k, v in norm.items()])


def test_route(spark, sf001, landed):
    check(batch.frames_routed(spark, sf001), ["frame_id", "kind", "n_trades"],
          [(fid,) + ref.frame_kind(v) for fid, v in landed[1]])


def test_reject_summary(spark, sf001, landed):
    norm, frames = landed[0], landed[1]
    counts = Counter(("feed_frames", ref.frame_kind(v)[0]) for _, v in frames
                     if ref.frame_kind(v)[0] in ("malformed", "invalid"))
    counts.update(("trade_messages", v[0]) for v in norm.values() if v[0])
    check(batch.reject_summary(spark, sf001), ["source", "reason", "rows"], [k + (n,) for k, n in counts.items()])


def test_storage_jobs_over_trade_records(spark, sf001, landed):
    from decimal import Decimal
    stored = landed[2]
    ticks = duckdb.sql(f"SELECT seq, s, p, t, v FROM '{sf001}/trade_ticks.parquet'").fetchall()
    computed = ref.bars([(s, t, seq, p, v) for seq, s, p, t, v in ticks])
    keep = ref.storable(computed)
    check(batch.ticks_backfill(spark, sf001), COLS, final_table(stored, keep))

    def rounded(x, limit):
        return ref.stored_value(x, limit)
    as_stored = []
    for (s, m), (o, h, lo, c, v) in computed.items():
        prices = [rounded(x, ref.PRICE_LIMIT) for x in (o, h, lo, c)]
        vol = rounded(v, ref.VOLUME_LIMIT)
        as_stored.append((s, ref.instant(m), *prices, vol, None not in prices and vol is not None))
    check(batch.bars_as_stored(spark, sf001), ["symbol", "timestamp", "open", "high", "low", "close", "volume", "fits"],
          as_stored)
    reasons = []
    for s, ts, o, h, lo, c, v, fits in as_stored:
        reason = "out_of_range" if not fits else ("symbol_too_long" if len(s) > 50 else None)
        reasons.append((s, ts, reason))
    check(batch.bars_checked(spark, sf001), ["symbol", "timestamp", "reason"], reasons)
    recon = []
    for key in set(stored) | set(keep):
        s, m = key
        if key not in stored:
            recon.append((ref.instant(m), s, "missing", None, keep[key][4]))
        elif key not in keep:
            recon.append((ref.instant(m), s, "stale", stored[key][4], None))
        elif tuple(Decimal(x) for x in stored[key]) != keep[key]:
            recon.append((ref.instant(m), s, "different", stored[key][4], keep[key][4]))
    check(batch.bars_reconcile(spark, sf001), ["timestamp", "symbol", "status", "stored_volume", "new_volume"], recon)


def test_symbol_activity(spark, sf001, landed):
    import datetime as dt
    import decimal
    days = defaultdict(lambda: {"n": 0, "np": 0, "minutes": set(), "vol": decimal.Decimal(0), "ts": []})
    for (tp, pa, of), (r, s, p, t, v, poll) in accepted(landed[0]).items():
        day = days[(s, ref.instant(t).date())]
        day["n"] += 1
        day["ts"].append(t)
        if p is not None:
            day["np"] += 1
            day["minutes"].add(ref.minute(t))
        if v is not None:
            day["vol"] += decimal.Decimal(repr(v))
    expected = [(s, d, e["n"], e["np"], len(e["minutes"]), float(e["vol"]),
                 ref.instant(min(e["ts"])), ref.instant(max(e["ts"]))) for (s, d), e in days.items()]
    check(batch.symbol_activity(spark, sf001),
          ["symbol", "day", "trades", "priced_trades", "bars", "volume", "first_trade", "last_trade"], expected)


def test_frames_to_bars(spark, sf001, landed):
    import json
    watch = {r[0] for r in duckdb.sql(f"SELECT symbol FROM '{sf001}/watchlist.parquet' WHERE active").fetchall()}
    trades = []
    for frame_id, value in landed[1]:
        if ref.frame_kind(value)[0] != "trade":
            continue
        for pos, item in enumerate(json.loads(value)["data"]):
            if not isinstance(item, dict) or not isinstance(item.get("s"), str) or item["s"] not in watch:
                continue
            reason, s, p, t, v = ref.normalize(json.dumps(item).encode())
            if reason is None:
                trades.append((s, t, (frame_id, pos), p, v))
    expected = [(s, ref.instant(m)) + b for (s, m), b in ref.bars(trades).items()]
    check(batch.frames_to_bars(spark, sf001), ["symbol", "timestamp", "open", "high", "low", "close", "volume"],
          expected)


def test_trade_delays(spark, sf001, landed):
    appended = {(t, p, o): ms for t, p, o, ms in duckdb.connect().sql(
        f"SELECT topic, \"partition\", \"offset\", epoch_ms(\"timestamp\") FROM '{sf001}/trade_messages.parquet'").fetchall()}
    hours = defaultdict(list)
    for key, trade in accepted(landed[0]).items():
        hours[appended[key] // 3_600_000].append(appended[key] - trade[3])
    expected = []
    for hour, delays in hours.items():
        delays.sort()
        n = len(delays)
        expected.append((ref.instant(hour * 3_600_000), n, *(delays[-(-n * q // 100) - 1] for q in (50, 95, 99)),
                         delays[-1], sum(d > 120_000 for d in delays)))
    check(batch.trade_delays(spark, sf001), ["hour", "trades", "p50", "p95", "p99", "max_delay", "over_bound"], expected)


def test_resent_trades(spark, sf001, landed):
    values = {(t, p, o): v for t, p, o, v in duckdb.connect().sql(
        f"SELECT topic, \"partition\", \"offset\", value FROM '{sf001}/trade_messages.parquet'").fetchall()}
    minutes = defaultdict(list)
    for key, (_, s, p, t, v, _poll) in accepted(landed[0]).items():
        minutes[(s, ref.minute(t))].append((values[key], v or 0.0))
    expected = [(s, ref.instant(m), len(sent) - len(set(sent)), sum(v for _, v in sent), sum(v for _, v in set(sent)))
                for (s, m), sent in minutes.items() if len(set(sent)) < len(sent)]
    assert expected
    check(batch.resent_trades(spark, sf001), ["symbol", "timestamp", "resends", "volume", "clean_volume"], expected)

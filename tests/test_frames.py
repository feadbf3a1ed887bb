"""Feed-frame parsing, routing and flattening (frames below are made up for the test)."""

import json

from pyspark.sql import functions as F

from tests import brute_force
from tickbars.functions import jsontext
from tickbars.operators import frames as frame_ops

FRAMES = [
    '{"type":"trade","data":[{"s":"QXR","p":71.25,"t":1770042600500,"v":4},'
    '{"s":"NOVEX:KLMUSDT","p":"0.5125","t":1770042601750,"v":1800,"x":[1]}]}',
    '{"type":"ping"}',
    '{"type":"news"}',
    '{bad',
    '{"data":[]}',
    '{"type":"trade"}',
    '{"type":"trade","data":[]}',
    '{"type":null}',
    '[1]',
    '',
    '{"type":"Trade","data":[{"s":"A"}]}',
    '{"type":"trade","data":{"s":"A"}}',
    '{"type":"trade","data":null}',
    '{"data":[{"s":"A","t":1,"p":1,"v":1}, 5, "x"],\n "type":"trade"}',
    '{"type":"trade","data":[]} junk',
]
KINDS = ["trade", "ping", "unknown", "malformed", "invalid", "invalid", "trade", "unknown", "invalid",
         "malformed", "unknown", "invalid", "invalid", "trade", "malformed"]


def frames(spark):
    return spark.createDataFrame([(i, None, v) for i, v in enumerate(FRAMES)],
                                 "frame_id bigint, received_at timestamp, value string")


def test_route_every_branch(spark):
    got = {r.frame_id: (r.kind, r.n_trades) for r in frame_ops.route_frames(frames(spark)).collect()}
    assert [got[i][0] for i in range(len(FRAMES))] == KINDS
    for i, value in enumerate(FRAMES):
        assert got[i] == brute_force.frame_kind(value), value


def test_rejects_keep_value_and_reason(spark):
    got = {r.frame_id: (r.reason, r.value) for r in frame_ops.reject_frames(frames(spark)).collect()}
    assert got == {i: (k, FRAMES[i]) for i, k in enumerate(KINDS) if k in ("malformed", "invalid")}


def test_parse_envelope(spark):
    got = {r.frame_id: (r.type, r.data) for r in frame_ops.parse_frames(frames(spark)).collect()}
    assert got[0][0] == "trade" and [json.loads(x) for x in got[0][1]] == json.loads(FRAMES[0])["data"]
    assert got[6] == ("trade", [])
    assert got[7] == (None, None) and got[3] == (None, None) and got[9] == (None, None)
    assert got[11] == ("trade", None)


def test_explode_keeps_order_and_extra_members(spark):
    got = sorted((r.frame_id, r.pos, json.loads(r.trade)) for r in frame_ops.trade_elements(frames(spark)).collect())
    assert got == [(0, 0, json.loads(FRAMES[0])["data"][0]), (0, 1, json.loads(FRAMES[0])["data"][1]),
                   (13, 0, {"s": "A", "t": 1, "p": 1, "v": 1}), (13, 1, 5), (13, 2, "x")]


def test_kind_counts(spark):
    got = {r.kind: (r.frames, r.trades) for r in frame_ops.frame_kind_counts(frames(spark)).collect()}
    assert got == {"trade": (3, 5), "ping": (1, 0), "unknown": (3, 0), "malformed": (3, 0), "invalid": (5, 0)}


def test_only_whole_json_texts_are_frames(spark):
    # Broken messages made up for the test.
    broken = ['{"type":"ping"}}', '{"type":"ping"}{"type":"x"}', '{"type":"ping"} junk }', '1 2', '1],[2', '', '{"type":']
    whole = ['{"type":"ping"}', ' {"type":"ping", "a":[1,2]} ', '[1]', '1', 'null', '"x"']
    df = spark.createDataFrame([(t,) for t in broken + whole], "text string")
    parsed = jsontext.first_of_pair(F.col("text"), jsontext.parse_pair(F.col("text")))
    rows = df.select("text", parsed.isNotNull().alias("ok")).collect()
    assert {r.text for r in rows if r.ok} == set(whole)

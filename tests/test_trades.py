"""Decoding and typing of trade-topic messages (values below are made up for the test)."""

from pyspark.sql import functions as F

from tests import brute_force
from tickbars.operators import trades as trade_ops

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, value binary, poll_id bigint"

VALUES = [
    b'{"s":"A","p":1.5,"t":1678886401000,"v":2}',
    b'{"s":"A","p":"1.5","t":1678886401000,"v":"2"}',
    b'{"s":"A","t":1678886401000,"v":2}',
    b'{"s":"A","p":"abc","t":1678886401000,"v":2}',
    b'{"p":1.5,"t":1678886401000,"v":2}',
    b'{"s":"A","p":1.5,"v":2}',
    b'{"s":"A","p":1.5,"t":1678886401000000000,"v":2}',
    b"not json",
    b"",
    b"\xed\xb3\xbf\x00{",
    b'[{"s":"A"}]',
    b'{"s":null,"p":1,"t":1,"v":1}',
    b'{"s":"A","p":" 2.5e1 ","t":"1.770049505061e+12","v":"  "}',
    b'{"s":"A","p":"NaN","t":" 1678886401000 ","v":"N/A"}',
    b'{"s":"A","p":"1,250.5","t":1678886401000,"v":1}',
    b'{"s":"A","p":150.0,"t":1.5,"v":1}',
    b'{"s":"A","p":150.0,"t":-9223372036854,"v":9.8e-05}',
    b'{"s":"A","p":150.0,"t":9223372036855,"v":1}',
    b'{"s":"A","p":true,"t":1,"v":1}',
    b'{"s":"A","p":{"x":1},"t":1,"v":1}',
    b'{"s":"x","p":1,"t":1,"v":1} trailing',
    b'{"v":5,"t":"1678886401000","s":"lower ","p":5}',
    b'{"s":"A","p":"\\tNaN ","t":1678886401000,"v":"\\n1e-3\\t"}',
]


def messages(spark, values=VALUES):
    rows = [("raw_trades", 0, i, v, i // 4) for i, v in enumerate(values)]
    rows.append(rows[0])  # the same message landed twice
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_normalize_matches_brute_force(spark):
    got = {r.offset: (r.reason, r.s, r.p, r.t, r.v)
           for r in trade_ops.normalize_messages(messages(spark)).dropDuplicates(trade_ops.MESSAGE_KEY).collect()}
    expected = {i: brute_force.normalize(v) for i, v in enumerate(VALUES)}
    assert got == expected


def test_documented_reasons(spark):
    got = {r.offset: r.reason for r in trade_ops.normalize_messages(messages(spark)).collect()}
    assert [got[i] for i in range(10)] == [None, None, None, "bad_number", "no_symbol", "bad_time",
                                           "bad_time", "malformed", "malformed", "malformed"]


def test_decode_keeps_number_text(spark):
    got = {r.offset: (r.malformed, r.s, r.p, r.t, r.v)
           for r in trade_ops.decode_messages(messages(spark)).collect()}
    for i, value in enumerate(VALUES):
        ok, s, p, t, v = brute_force.decode(value)
        assert got[i] == (not ok, s, p, t, v), value
    assert got[12][3] == "1.770049505061e+12"
    assert got[16][4] == "9.8e-05"


def test_event_time_and_numbers_cover_json_objects_only(spark):
    times = {r.offset: (r.event_time, r.reason) for r in trade_ops.event_times(messages(spark)).collect()}
    nums = {r.offset: r.reason for r in trade_ops.numeric_fields(messages(spark)).collect()}
    assert 7 not in times and 10 not in times and 20 not in times
    assert times[15][1] == "bad_time" and times[17][1] == "bad_time" and times[16][1] is None
    assert nums[3] == "bad_number" and nums[13] == "bad_number" and nums[14] == "bad_number"
    assert nums[12] is None


def test_encode_round_trip(spark):
    rows = [(1, "A", 1.5, 1678886401000, 2.0), (2, None, None, None, None), (3, "B", float("nan"), 5, float("nan"))]
    df = spark.createDataFrame(rows, "seq bigint, s string, p double, t bigint, v double")
    enc = trade_ops.encode_trades(df)
    parsed = enc.select("seq", F.from_json(F.col("value").cast("string"),
                                           "s string, p double, t bigint, v double").alias("j"),
                        F.json_object_keys(F.col("value").cast("string")).alias("keys"))
    got = {r.seq: (r.j.s, r.j.p, r.j.t, r.j.v, sorted(r.keys)) for r in parsed.collect()}
    assert got[1] == ("A", 1.5, 1678886401000, 2.0, ["p", "s", "t", "v"])
    assert got[2] == (None, None, None, None, ["p", "s", "t", "v"])
    assert got[3] == ("B", None, 5, None, ["p", "s", "t", "v"])
    msgs = {r.seq: r.key for r in trade_ops.topic_messages(df).collect()}
    assert msgs[1] == bytearray(b"A") and msgs[2] is None


def test_clean_records_turn_nan_into_null(spark):
    df = spark.createDataFrame([(1, "A", float("nan"), 5, float("nan")), (2, None, None, None, None)],
                               "seq bigint, s string, p double, t bigint, v double")
    got = {r.seq: tuple(r) for r in trade_ops.clean_records(df).collect()}
    assert got[1][2] is None and got[1][3] is None and got[1][5] is not None
    assert got[2][5] is None


def test_publish_keeps_each_symbol_in_one_partition_in_order(spark, scratch):
    from tickbars.sources import topic
    rows = [(i, ["A", "B", None, "C"][i % 4], float(i), 1678886400000 + i, 1.0) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, s string, p double, t bigint, v double")
    topic.publish_to_files(df, f"{scratch}/topic", partitions=3, files=4)
    out = spark.read.parquet(f"{scratch}/topic")
    got = out.collect()
    assert len(got) == 200
    by_key = {}
    for r in got:
        by_key.setdefault(None if r.key is None else bytes(r.key), set()).add(r.partition)
    assert all(len(parts) == 1 for key, parts in by_key.items() if key is not None)
    for r in out.select("partition").distinct().collect():
        part = r.partition
        files = sorted(out.where(F.col("partition") == part).select(F.input_file_name().alias("f"), "seq")
                       .groupBy("f").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect(),
                       key=lambda x: x.lo)
        assert all(a.hi < b.lo for a, b in zip(files, files[1:]))


def test_decode_leaves_strings_and_outer_members_alone(spark):
    # Messages with look-alike members, made up for the test.
    got = {r.offset: r.p for r in trade_ops.decode_messages(messages(spark, [
        b'{"x":{"p":1.50},"s":"A","p":"1.5"}', b'{"x":{"p":1.50},"s":"A","p":1.5}', b'{"s":"A","p":1.50}',
        b'{"s":"A","p":1,"p":2}'])).collect()}
    assert list(got.values()) == ["1.5", "1.5", "1.50", "2"]

"""Trades: topic messages decoded and typed, typed records cleaned, trades encoded.

Decoding and typing are narrow projections: they run in the stage that scans
the messages and work the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import jsontext, numbers, timecols
from tickbars.operators.fence import computed_once

MESSAGE_KEY = ["topic", "partition", "offset"]

def each_once(rows: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, for rows derived only from the message.

    Landing can repeat a message, and its copies are identical rows, so they
    are removed with a DISTINCT over whole rows: a hash aggregate with a
    map-side partial step, so even a message landed very many times collapses
    before the shuffle. (Keeping one row per key with other columns carried
    would need a sort aggregate.)
    """
    return rows.distinct()


def consume_messages(messages: DataFrame) -> DataFrame:
    """The landed topic with each (topic, partition, offset) once."""
    return each_once(messages)


def _decoded(messages: DataFrame, keep, value: str = "value", as_written: bool = False) -> DataFrame:
    """``keep`` columns plus _obj (UTF-8 JSON object?) and the text of members
    s, p, t and v. Parsing happens once per message: each step is its own
    projection, so the parsed VARIANT is computed once and then only read.
    ``as_written`` keeps numbers in the form they were written, not only their value."""
    keep = list(keep)
    text = messages.select(*keep, F.col(value).cast("string").alias("_text"))
    pairs = text.select(*keep, "_text", F.when(F.coalesce(F.is_valid_utf8("_text"), F.lit(False)),
                                               jsontext.parse_pair(F.col("_text"))).alias("_pair"))
    parsed = pairs.select(*keep, "_text", jsontext.first_of_pair(F.col("_text"), F.col("_pair")).alias("_json"))
    fields = ("s", "p", "t", "v")
    pieces = parsed.select(
        *keep, jsontext.is_object(F.col("_text"), F.col("_json")).alias("_obj"),
        *[F.variant_get("_json", f"$.{n}", "string").alias(f"_vs_{n}") for n in fields],
        *[jsontext.raw_number(F.col("_text"), n).alias(f"_raw_{n}") for n in fields if as_written])

    def member(name: str) -> Column:
        parsed = F.col(f"_vs_{name}")
        return jsontext.written_form(F.col(f"_raw_{name}"), parsed) if as_written else parsed

    return pieces.select(*keep, "_obj", *[F.when(F.col("_obj"), member(n)).alias(f"_{n}") for n in fields])


def _typed(decoded: DataFrame, keep) -> DataFrame:
    """Typed values and refusal flags from decoded member texts."""
    keep = list(keep)
    nums = ("p", "t", "v")
    cores = decoded.select(
        *keep, "_obj", "_s",
        *[numbers.number_core(F.col(f"_{n}")).alias(f"_core_{n}") for n in nums],
        *[numbers.is_missing_number(F.col(f"_{n}")).alias(f"_miss_{n}") for n in nums])
    values = cores.select(
        *keep, "_obj", "_s",
        numbers.exact_number(F.col("_core_t")).alias("_t_exact"),
        *[F.when(~F.col(f"_miss_{n}"), F.col(f"_core_{n}").try_cast("double")).alias(f"_{n}_num")
          for n in ("p", "v")],
        ((~F.col("_miss_p") & F.col("_core_p").isNull())
         | (~F.col("_miss_v") & F.col("_core_v").isNull())).alias("_bad_number"))
    return values.select(
        *keep, "_obj", "_s", numbers.epoch_ms_from_exact(F.col("_t_exact")).alias("_t_ms"),
        "_p_num", "_v_num", "_bad_number")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message bytes to trade fields kept as text.

    ``malformed`` is true when the value is not valid UTF-8 or not a JSON
    object; otherwise s, p, t and v hold their members as text (numbers in the
    form they were written), null when missing or JSON null.
    """
    decoded = _decoded(messages, MESSAGE_KEY, as_written=True)
    return decoded.select(*MESSAGE_KEY, *[F.col(f"_{n}").alias(n) for n in ("s", "p", "t", "v")],
                          (~F.col("_obj")).alias("malformed"))


def normalize_messages(messages: DataFrame, keep=(), key=tuple(MESSAGE_KEY),
                       value: str = "value") -> DataFrame:
    """Every message to one typed trade or one reject with its reason.

    Columns: ``key``, ``keep``, then s, p, t, v, event_time and reason.
    reason is the first of malformed, no_symbol, bad_time, bad_number that
    applies, null for an accepted trade; typed columns are null on rejects.
    Numeric strings are numbers; null, missing, blank or NaN prices and volumes
    are null. ``value`` may be UTF-8 bytes or text.
    """
    cols = list(key) + list(keep)
    return normalize_texts(_decoded(messages, cols, value), cols)


def normalize_texts(decoded: DataFrame, cols) -> DataFrame:
    """The typing and rejection rules of ``normalize_messages`` applied to
    decoded member texts: ``cols`` plus _obj and _s, _p, _t, _v."""
    return _normalize(decoded, list(cols))


def _normalize(decoded: DataFrame, cols) -> DataFrame:
    typed = _typed(decoded, cols)
    reason = (
        F.when(~F.col("_obj"), F.lit("malformed"))
        .when(F.col("_s").isNull(), F.lit("no_symbol"))
        .when(F.col("_t_ms").isNull(), F.lit("bad_time"))
        .when(F.col("_bad_number"), F.lit("bad_number"))
    )
    judged = typed.select(*cols, "_s", "_t_ms", "_p_num", "_v_num", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return computed_once(judged.select(
        *cols,
        F.when(ok, F.col("_s")).alias("s"),
        F.when(ok, F.col("_p_num")).alias("p"),
        F.when(ok, F.col("_t_ms")).alias("t"),
        F.when(ok, F.col("_v_num")).alias("v"),
        F.when(ok, timecols.instant_from_ms(F.col("_t_ms"))).alias("event_time"),
        "reason",
    ))


# A number whose integer digits are grouped in threes by commas.
_GROUPED = r"^[ \t\r\n]*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?[ \t\r\n]*$"


def repair_messages(rejects: DataFrame, keep=()) -> DataFrame:
    """Rejected messages typed again, as ``normalize_messages`` does, after three repairs.

    A missing symbol is taken from the message ``key``; a whole time beyond the
    accepted range is in nanoseconds; commas that group a number's digits go.
    What has another fault keeps a reason.
    """
    cols = [*MESSAGE_KEY, *keep]
    texts = _decoded(rejects, [*cols, "key"])
    key = F.when(F.is_valid_utf8(F.col("key").cast("string")), F.col("key").cast("string"))
    time = numbers.exact_number(numbers.number_core(F.col("_t")))
    is_nanos = (time == F.floor(time)) & (F.abs(time) > numbers.MAX_EPOCH_MS)
    repaired = texts.withColumns({
        "_s": F.coalesce("_s", key),
        "_t": F.when(is_nanos, F.floor(time / 1_000_000).cast("string")).otherwise(F.col("_t")),
        **{n: F.when(F.col(n).rlike(_GROUPED), F.replace(n, F.lit(","), F.lit(""))).otherwise(F.col(n)) for n in ("_p", "_v")}})
    return normalize_texts(repaired, cols)


def event_times(messages: DataFrame) -> DataFrame:
    """Epoch-millisecond member t of each JSON-object message as a UTC instant.

    Messages that are not JSON objects give no row; a refused time gives a null
    event_time and reason 'bad_time'.
    """
    typed = computed_once(_typed(_decoded(messages, MESSAGE_KEY), MESSAGE_KEY)).where("_obj")
    return typed.select(*MESSAGE_KEY, timecols.instant_from_ms(F.col("_t_ms")).alias("event_time"),
                        F.when(F.col("_t_ms").isNull(), F.lit("bad_time")).alias("reason"))


def numeric_fields(messages: DataFrame) -> DataFrame:
    """Price and volume of each JSON-object message as DOUBLE, with 'bad_number'
    when either is text that is not a number."""
    typed = computed_once(_typed(_decoded(messages, MESSAGE_KEY), MESSAGE_KEY)).where("_obj")
    return typed.select(*MESSAGE_KEY, F.col("_p_num").alias("price"), F.col("_v_num").alias("volume"),
                        F.when(F.col("_bad_number"), F.lit("bad_number")).alias("reason"))


def accepted(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("reason").isNull())


def rejected(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("reason").isNotNull())


def clean_records(ticks: DataFrame) -> DataFrame:
    """Typed trade records with NaN prices and volumes as nulls, nothing dropped."""
    return ticks.select(
        "seq",
        F.col("s").alias("symbol"),
        numbers.nan_to_null(F.col("p")).alias("price"),
        numbers.nan_to_null(F.col("v")).alias("volume"),
        "t",
        timecols.instant_from_ms(F.col("t")).alias("event_time"),
    )


def _payload() -> Column:
    """UTF-8 JSON of s, p, t, v with nulls (and NaN) written as JSON null."""
    body = F.struct(
        F.col("s").alias("s"),
        numbers.nan_to_null(F.col("p")).alias("p"),
        F.col("t").alias("t"),
        numbers.nan_to_null(F.col("v")).alias("v"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def encode_trades(trades: DataFrame, key: str = "seq") -> DataFrame:
    """Trades to UTF-8 JSON message bytes with exactly the members s, p, t, v.

    Null and NaN values are written as JSON null, never omitted; extra columns
    such as the condition codes are not written.
    """
    return trades.select(key, _payload().alias("value"))


def topic_messages(trades: DataFrame) -> DataFrame:
    """One topic message per trade: key is the symbol's UTF-8 bytes (null for a
    null symbol), value the encoded trade. Keeps ``seq`` for ordering."""
    return trades.select("seq", F.encode(F.col("s"), "UTF-8").alias("key"), _payload().alias("value"))

"""Feed frames: parse the JSON envelope, route by kind, set bad frames aside,
flatten trade frames into one row per trade.

Kinds, tested in this order:

* ``malformed`` -- the value is not JSON (empty text included);
* ``invalid``   -- JSON but not an object, an object without member ``type``,
  or ``type`` exactly 'trade' with ``data`` missing, null or not an array;
* ``trade``     -- ``type`` exactly 'trade' and ``data`` an array (even empty);
* ``ping``      -- ``type`` exactly 'ping';
* ``unknown``   -- any other type, JSON null and other letter case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import jsontext
from tickbars.operators.fence import computed_once

KINDS = ["trade", "ping", "unknown", "malformed", "invalid"]


def _envelope(frames: DataFrame, *keep) -> DataFrame:
    """``keep`` plus kind, type and _items (the data elements as VARIANTs when
    data is an array). The frame is parsed once; later filters on kind read
    the computed column (see ``fence``)."""
    pairs = frames.select("frame_id", *keep, "value", jsontext.parse_pair(F.col("value")).alias("_pair"))
    parsed = pairs.select("frame_id", *keep, "value", jsontext.first_of_pair(F.col("value"), F.col("_pair")).alias("_v"))
    typed = parsed.select(
        "frame_id", *keep,
        F.col("_v").isNotNull().alias("_json"),
        jsontext.is_object(F.col("value"), F.col("_v")).alias("_object"),
        jsontext.member(F.col("_v"), "type").alias("_type"),
        F.try_variant_get("_v", "$.data", "array<variant>").alias("_items"))
    env = typed.select(
        "frame_id", *keep, "_json", "_object", F.col("_type").isNotNull().alias("_has_type"),
        F.when(jsontext.is_string(F.col("_type")), F.variant_get("_type", "$", "string")).alias("type"),
        "_items")
    return computed_once(env.select("frame_id", *keep, _kind().alias("kind"), "type", "_object", "_items"))


def _kind() -> F.Column:
    is_trade = F.coalesce(F.col("type") == F.lit("trade"), F.lit(False))
    return (
        F.when(~F.col("_json"), F.lit("malformed"))
        .when(~F.col("_object") | ~F.col("_has_type"), F.lit("invalid"))
        .when(is_trade & F.col("_items").isNull(), F.lit("invalid"))
        .when(is_trade, F.lit("trade"))
        .when(F.coalesce(F.col("type") == F.lit("ping"), F.lit(False)), F.lit("ping"))
        .otherwise(F.lit("unknown"))
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """frame_id, type (member type when it is a string) and data (elements of
    member data as JSON texts, in order, when it is an array)."""
    env = _envelope(frames)
    data = F.when(F.col("_object"), F.transform("_items", lambda item: F.to_json(item)))
    return env.select("frame_id", F.when(F.col("_object"), F.col("type")).alias("type"),
                      data.alias("data"))


def route_frames(frames: DataFrame, *keep) -> DataFrame:
    """frame_id, ``keep`` columns, kind and n_trades (length of data for trade frames)."""
    env = _envelope(frames, *keep)
    n = F.when(F.col("kind") == F.lit("trade"), F.size("_items")).otherwise(F.lit(0))
    return env.select("frame_id", *keep, "kind", n.cast("int").alias("n_trades"))


def reject_frames(frames: DataFrame) -> DataFrame:
    """Frames that cannot be handled: frame_id, reason (malformed or invalid), value."""
    return (route_frames(frames, "value")
            .where(F.col("kind").isin("malformed", "invalid"))
            .select("frame_id", F.col("kind").alias("reason"), "value"))


def explode_trades(frames: DataFrame, *keep) -> DataFrame:
    """One row per element of data in trade frames: frame_id, ``keep``, pos and
    the element as a VARIANT (``item``). (frame_id, pos) is the arrival order."""
    env = _envelope(frames, *keep)
    items = F.when(F.col("kind") == F.lit("trade"), F.col("_items"))
    return (env.select("frame_id", *keep, F.posexplode(items).alias("pos", "item"))
            .withColumn("pos", F.col("pos").cast("int")))


def trade_elements(frames: DataFrame) -> DataFrame:
    """frame_id, pos and trade: each trade element's JSON text, all members kept."""
    return explode_trades(frames).select("frame_id", "pos", F.to_json("item").alias("trade"))


def element_texts(items: DataFrame, *keep) -> DataFrame:
    """Trade elements (VARIANT ``item``) as _obj and member texts _s, _p, _t, _v,
    ready for the trade typing rules (``trades.normalize_texts``)."""
    fields = F.try_variant_get("item", "$", "struct<s:variant,p:variant,t:variant,v:variant>")
    with_fields = items.select(*keep, fields.alias("_f"))
    is_obj = F.col("_f").isNotNull()
    return with_fields.select(
        *keep, is_obj.alias("_obj"),
        *[F.when(is_obj, F.variant_get(F.col("_f")[n], "$", "string")).alias(f"_{n}")
          for n in ("s", "p", "t", "v")])


def element_fields(items: DataFrame) -> DataFrame:
    """Adds the element's symbol (member s when the element is an object and s a
    string) and its UTF-8 JSON payload with every member kept."""
    s = F.try_variant_get("item", "$", "struct<s:variant>")["s"]
    symbol = F.when(jsontext.is_string(s), F.variant_get(s, "$", "string"))
    return items.withColumn("symbol", symbol).withColumn("payload", F.encode(F.to_json("item"), "UTF-8"))


def frame_kind_counts(frames: DataFrame) -> DataFrame:
    """Frames and the trades they carry per kind."""
    return (route_frames(frames)
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("n_trades").cast("bigint").alias("trades")))


def typed_elements(items: DataFrame, *keep) -> DataFrame:
    """Trade elements (VARIANT ``item``) decoded to s STRING, p DOUBLE, t BIGINT,
    v DOUBLE; members that are absent, JSON null or of another type give null."""
    item = F.col("item")
    return items.select(
        *keep,
        jsontext.string_member(item, "s").alias("s"),
        F.try_variant_get(item, "$.p", "double").alias("p"),
        F.try_variant_get(item, "$.t", "bigint").alias("t"),
        F.try_variant_get(item, "$.v", "double").alias("v"),
    )

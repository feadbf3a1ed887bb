"""Declared schemas of every table the jobs read or write.

Nothing is ever inferred: batch and streaming readers use these schemas, so a
stream can start on an empty folder and a dirty file cannot change a type.
"""

from pyspark.sql import types as T

FEED_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TRADE_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("poll_id", T.LongType()),
])

TRADE_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("s", T.StringType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("t", T.LongType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("c", T.ArrayType(T.IntegerType())),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

TRADING_HOURS = T.StructType([
    T.StructField("asset_class", T.StringType()),
    T.StructField("opens_at", T.TimestampType()),
    T.StructField("closes_at", T.TimestampType()),
])

# Storage types of the bar table: prices NUMERIC(10,4), volume NUMERIC(15,4).
PRICE_TYPE = T.DecimalType(10, 4)
VOLUME_TYPE = T.DecimalType(15, 4)

BARS_1MIN = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", PRICE_TYPE),
    T.StructField("high", PRICE_TYPE),
    T.StructField("low", PRICE_TYPE),
    T.StructField("close", PRICE_TYPE),
    T.StructField("volume", VOLUME_TYPE),
    T.StructField("bar_date", T.DateType()),
])

# Bars as computed, before storage rounding.
BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

BAR_KEY = ["timestamp", "symbol"]
MEASURES = ["open", "high", "low", "close", "volume"]
STORED_COLUMNS = ["timestamp", "symbol", "open", "high", "low", "close", "volume"]

TABLES = {
    "feed_frames": FEED_FRAMES,
    "trade_messages": TRADE_MESSAGES,
    "trade_ticks": TRADE_TICKS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "watchlist": WATCHLIST,
    "bars_1min": BARS_1MIN,
    "trading_hours": TRADING_HOURS,
}

"""Questions asked of the stored bar table.

Top-k reads plan as ``TakeOrderedAndProject``: each task keeps its own best n
rows and only those are merged, so no step sorts the table. Symbol and time
predicates reach the Parquet scan; time ranges also prune ``bar_date`` folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STORED = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]


def _since(bars: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Bars at or after ``since``, pruning older ``bar_date`` folders."""
    if since is None:
        return bars
    since = _utc(since)
    return bars.where((F.col("bar_date") >= F.lit(since.date())) & (F.col("timestamp") >= F.lit(since)))


def latest_bars(bars: DataFrame, n: int = 10, since: dt.datetime | None = None) -> DataFrame:
    """The n newest bars over all symbols; equal timestamps by symbol ascending.

    ``since`` bounds the search to recent dates, so a large table is read only
    from there on; give it only when the n newest bars are known to be newer."""
    return (_since(bars, since).select(*STORED)
            .orderBy(F.col("timestamp").desc(), F.col("symbol").asc()).limit(n))


def bars_for_symbol(bars: DataFrame, symbol: str) -> DataFrame:
    """All bars of one symbol, matched exactly."""
    return bars.where(F.col("symbol") == F.lit(symbol))


def latest_bars_for_symbol(bars: DataFrame, symbol: str, n: int = 5,
                           since: dt.datetime | None = None) -> DataFrame:
    """The n newest bars of one symbol, newest first (``since`` as in ``latest_bars``)."""
    return (bars_for_symbol(_since(bars, since), symbol)
            .select("timestamp", "symbol", "open", "high", "low", "close", "volume")
            .orderBy(F.col("timestamp").desc()).limit(n))


def latest_bars_per_symbol(bars: DataFrame, n: int = 5) -> DataFrame:
    """The n newest bars of every symbol, with rank 1 for the newest.

    The rank filter is pushed below the window's shuffle as a per-partition
    group limit, so each task ships at most n rows per symbol.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    return (bars.select(*STORED).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("symbol", "timestamp", F.col("rank").cast("int").alias("rank"),
                    "open", "high", "low", "close", "volume"))


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def bars_in_range(bars: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bars with start <= timestamp < end (UTC instants; naive values are UTC).

    Adds the ``bar_date`` bounds the range implies, so a partitioned table reads
    only the dates the range overlaps.
    """
    start, end = _utc(start), _utc(end)
    if not start < end:
        raise ValueError("start must be before end")
    first_day = start.date()
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return bars.where(
        (F.col("bar_date") >= F.lit(first_day)) & (F.col("bar_date") <= F.lit(last_day))
        & (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


WIDTHS_SECONDS = {"5m": 300, "1h": 3600, "1d": 86_400}


def roll_up(bars: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Wider bars from one-minute bars, for all ``widths`` (name: seconds) at once.

    Buckets start at whole multiples of their width since 1970-01-01 00:00 UTC.
    One aggregate with a map-side step serves all widths, so the table is read
    and shuffled once.
    """
    widths = widths or WIDTHS_SECONDS
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("width"), F.lit(s).cast("long").alias("seconds"))
                               for n, s in widths.items()]))
    seconds = F.unix_seconds("timestamp")
    return (bars.select("*", each.alias("_w"))
            .groupBy(F.col("_w.width").alias("width"), "symbol",
                     F.timestamp_seconds(seconds - F.pmod(seconds, F.col("_w.seconds"))).alias("_start"))
            .agg(F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("bars"))
            .select("width", "symbol", F.col("_start").alias("timestamp"), "open", "high", "low", "close", "volume", "bars"))


def sorted_bars(bars: DataFrame) -> DataFrame:
    """All bars in one total order: symbol ascending (binary), then timestamp."""
    return bars.select(*STORED).orderBy("symbol", "timestamp")

"""Alerts on sharp price moves, kept right while bars still change.

A bar's alert depends on the closes of the five minutes before it. When a
micro-batch changes bars, only these and the bars up to five minutes after them are
judged again. Every judged bar has one row in the alert table, laid out by date like
the bar table; a move that no longer holds is null there, so nothing has to be
deleted and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickbars.functions import timecols
from tickbars.schemas import BAR_KEY
from tickbars.sources import bar_table

#: How many minutes an alert looks back, and from which change in percent on it is one.
LOOK_BACK, PERCENT = 5, 1
MOVES = (T.StructType().add("timestamp", T.TimestampType()).add("symbol", T.StringType()).add("up_from", T.DoubleType())
         .add("down_from", T.DoubleType()).add("close", T.DoubleType()).add("bar_date", T.DateType()))


def _reaches(price: Column, percent: int, other: Column, sign: int) -> Column:
    """Whether ``price`` is at least (``sign`` 1) or at most (-1) so many hundredths of ``other``.

    Compares the prices as they are written, 40.4 with 40; those with more digits than a
    decimal holds are compared as numbers.
    """
    exact = [p.try_cast("decimal(34,15)") for p in (price, other)]
    written = F.lit(True)
    for p, e in zip((price, other), exact):
        written = written & F.coalesce(e.cast("double") == p, F.lit(False))
    difference = F.when(written, F.signum(exact[0] * 100 - exact[1] * percent)).otherwise(F.signum(price * 100 - other * percent))
    return difference * sign >= 0


def price_moves(bars: DataFrame) -> DataFrame:
    """Each bar with the earlier close it moved up or down from by ``PERCENT`` or more (``up_from``, ``down_from``), if any.

    Compared are the least and the greatest close of the ``LOOK_BACK`` minutes before;
    bars that close at 0 or less don't count.
    """
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    before = Window.partitionBy("symbol").orderBy("_minute").rangeBetween(-LOOK_BACK, -1)
    counted = F.when(F.col("close") > 0, F.col("close"))
    seen = (bars.withColumns({"_minute": minute, "_counted": counted})
            .withColumns({"_least": F.min("_counted").over(before), "_most": F.max("_counted").over(before)}))
    return seen.select(
        *BAR_KEY, F.when(_reaches(F.col("_counted"), 100 + PERCENT, F.col("_least"), 1), F.col("_least")).alias("up_from"),
        F.when(_reaches(F.col("_counted"), 100 - PERCENT, F.col("_most"), -1), F.col("_most")).alias("down_from"), "close", "bar_date")


def _around(changed: DataFrame, first: int, last: int) -> DataFrame:
    """The keys of bars from ``first`` to ``last`` minutes after ``changed`` ones."""
    seconds = F.explode(F.sequence(F.lit(60 * first), F.lit(60 * last), F.lit(60)))
    near = changed.select("symbol", "timestamp", seconds.alias("_s"))
    stamp = F.timestamp_seconds(F.unix_seconds("timestamp") + F.col("_s"))
    return near.select(stamp.alias("timestamp"), "symbol").withColumn("bar_date", timecols.utc_date(F.col("timestamp"))).distinct()


def keep_alerts(spark: SparkSession, bars_path: str, alerts_path: str):
    """What to do after each micro-batch of running bars: bring the alert table up to date with ``changed`` bars."""
    key = [*BAR_KEY, "bar_date"]

    def update(changed: DataFrame) -> None:
        needed = _around(changed, -LOOK_BACK, LOOK_BACK)
        # One row per touched UTC day: bounded by the calendar, not by the data.
        days = [r.bar_date for r in needed.select("bar_date").distinct().collect()]
        bars = bar_table.read_bar_table(spark, bars_path, bar_table.RUNNING_BARS).where(F.col("bar_date").isin(days))
        moves = price_moves(bars.join(needed, key, "left_semi"))
        bar_table.upsert_bars(spark, alerts_path, moves.join(_around(changed, 0, LOOK_BACK), key, "left_semi"), MOVES, withdrawn=True)
    return update


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """``symbol, timestamp, direction, from_close, close`` of every alert that holds."""
    moves = spark.read.schema(MOVES).parquet(alerts_path)
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(f"{d}_from").alias("from_close")) for d in ("up", "down")]))
    return (moves.select("symbol", "timestamp", "close", each.alias("_a")).where(F.col("_a.from_close").isNotNull())
            .select("symbol", "timestamp", "_a.direction", "_a.from_close", "close"))

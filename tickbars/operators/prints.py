"""Trades whose price is plainly wrong, and the bars without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbars.functions import numbers, timecols
from tickbars.operators import bars as bar_ops
from tickbars.schemas import MEASURES

DAY_MS = 86_400_000
#: A price beyond so many times the day's price, or below that part of it, is wrong.
FACTOR = 2


def _priced(trades: DataFrame) -> DataFrame:
    """Trades of a symbol and time, with ``_day`` and their usable price."""
    return (trades.where(F.col("s").isNotNull() & F.col("t").isNotNull())
            .withColumns({"_day": F.floor(F.col("t") / DAY_MS), "_price": numbers.nan_to_null(F.col("p"))}))


def day_prices(trades: DataFrame) -> DataFrame:
    """``s, _day, day_price``: the lower median of each symbol's usable prices on a UTC day.

    Equal prices are counted first, so what meets in one task is a symbol's different
    prices of one day, not its trades.
    """
    counts = _priced(trades).where(F.col("_price").isNotNull()).groupBy("s", "_day", "_price").count()
    day = Window.partitionBy("s", "_day")
    up_to = F.sum("count").over(day.orderBy("_price").rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumns({"_up_to": up_to, "_all": F.sum("count").over(day)})
            .where(2 * F.col("_up_to") >= F.col("_all")).groupBy("s", "_day").agg(F.min("_price").alias("day_price")))


def bad_prints(trades: DataFrame) -> DataFrame:
    """The trades priced at more than twice or less than half their symbol's ``day_price``, which is added."""
    found = _priced(trades).join(day_prices(trades), ["s", "_day"])
    wrong = (F.col("_price") > FACTOR * F.col("day_price")) | (FACTOR * F.col("_price") < F.col("day_price"))
    return found.where(wrong).select(*trades.columns, "day_price")


def repaired_bars(trades: DataFrame, bad: DataFrame) -> DataFrame:
    """The bar of every minute that has ``bad`` prints, without them, and how many there were.

    ``seq`` tells trades apart. A minute without another usable price has a null bar.
    """
    minute = timecols.minute_start_ms(F.col("t"))
    spoilt = bad.groupBy("s", minute.alias("_minute")).agg(F.count("*").alias("bad_prints"))
    near = trades.withColumn("_minute", minute).join(spoilt.select("s", "_minute"), ["s", "_minute"], "left_semi")
    good = near.join(bad.select("seq"), "seq", "left_anti")
    spoilt = spoilt.select(F.col("s").alias("symbol"), timecols.instant_from_ms(F.col("_minute")).alias("timestamp"), "bad_prints")
    return (spoilt.join(bar_ops.ohlcv(good, order_by=["seq"]), ["symbol", "timestamp"], "left")
            .select("symbol", "timestamp", "bad_prints", *MEASURES))

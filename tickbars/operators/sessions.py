"""Bars against trading hours: minutes without a bar, and series without gaps.

A symbol's trading minutes are kept as few, disjoint stretches, never as one row
per minute. Stretches and bars are put in one order per symbol; each of them is
then followed by a run of quiet minutes up to the next bar or the end of trading.
A symbol has one bar a minute at most, so its share of that order is bounded by
the calendar, however many trades it has.

Times are counted in minutes since 1970-01-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbars.functions import timecols
from tickbars.operators.watchlist import keep_watched

MINUTE_US = 60_000_000
DAY_MINUTES = 1440
PRICES = ["open", "high", "low", "close"]


def _first_minute(ts: Column) -> Column:
    """The first minute that starts at or after an instant."""
    us = F.unix_micros(ts)
    return ((us + F.pmod(-us, F.lit(MINUTE_US))) / MINUTE_US).cast("long")


def _minute(ts: Column) -> Column:
    """The minute that holds an instant."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(MINUTE_US))) / MINUTE_US).cast("long")


def _instant(minute: Column) -> Column:
    return timecols.instant_from_ms(minute * timecols.MINUTE_MS)


def trading_stretches(watchlist: DataFrame, hours: DataFrame) -> DataFrame:
    """``symbol, start, end``: when each watched symbol trades, ``end`` excluded.

    Sessions of one symbol that overlap or adjoin become one stretch.
    """
    watched = watchlist.where(F.col("active") & F.col("symbol").isNotNull()).select("symbol", "asset_class").distinct()
    sessions = (watched.join(hours, "asset_class")
                .select("symbol", _first_minute(F.col("opens_at")).alias("start"), _first_minute(F.col("closes_at")).alias("end"))
                .where(F.col("start") < F.col("end")).distinct())
    by_start = Window.partitionBy("symbol").orderBy("start", "end")
    earlier_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > earlier_end, F.lit(True))
    return (sessions.withColumn("opens", opens.cast("int"))
            .withColumn("stretch", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("symbol", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch"))


def _quiet_runs(bars: DataFrame, watchlist: DataFrame, stretches: DataFrame) -> DataFrame:
    """Every bar and start of trading of the watched symbols with the quiet run after it.

    The run is ``[quiet_from, quiet_to)``, empty unless the first is less than the
    second. ``trading`` says whether the bar's own minute is a trading minute, and
    ``last_close`` is the close of the latest bar so far.
    """
    starts = stretches.select("symbol", F.col("start").alias("at"), F.lit(0).alias("is_bar"), "end")
    points = starts.unionByName(
        keep_watched(bars, watchlist, "symbol")
        .select("symbol", _minute(F.col("timestamp")).alias("at"), F.lit(1).alias("is_bar"), *PRICES, "volume"),
        allowMissingColumns=True)
    order = Window.partitionBy("symbol").orderBy("at", "is_bar")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    closes = F.last("end", ignorenulls=True).over(so_far)
    return (points.withColumns({"closes": closes, "next_at": F.lead("at").over(order),
                                "last_close": F.last("close", ignorenulls=True).over(so_far)})
            .withColumns({"trading": (F.col("is_bar") == 1) & (F.col("at") < F.col("closes")),
                          "quiet_from": F.col("at") + F.col("is_bar"),
                          "quiet_to": F.when(F.col("closes").isNotNull(), F.least("next_at", "closes"))}))


def _bars_before(bars: DataFrame, stretches: DataFrame) -> DataFrame:
    """``minute, before``: how many bars of any symbol are older, for every minute at which a gap can start or end.

    Counts run within each day; only the days' totals are summed in one order.
    """
    counts = bars.groupBy(_minute(F.col("timestamp")).alias("minute")).agg(F.count("*").alias("n"))
    edges = F.explode(F.array(F.struct(F.col("minute"), F.col("n")),
                              F.struct((F.col("minute") + 1).alias("minute"), F.lit(0).cast("long").alias("n"))))
    sessions = stretches.select(F.explode(F.array("start", "end")).alias("minute"), F.lit(0).cast("long").alias("n")).distinct()
    minutes = (counts.select(edges.alias("edge")).select("edge.*").unionByName(sessions)
               .groupBy("minute").agg(F.sum("n").alias("n"))
               .withColumn("day", F.floor(F.col("minute") / DAY_MINUTES)))
    earlier = (Window.unboundedPreceding, -1)
    days = (minutes.groupBy("day").agg(F.sum("n").alias("n"))
            .select("day", F.sum("n").over(Window.orderBy("day").rowsBetween(*earlier)).alias("days_before")))
    today = F.sum("n").over(Window.partitionBy("day").orderBy("minute").rowsBetween(*earlier))
    return (minutes.withColumn("today", today).join(days, "day")
            .select("minute", (F.coalesce("today", F.lit(0)) + F.coalesce("days_before", F.lit(0))).alias("before")))


def bar_gaps(bars: DataFrame, watchlist: DataFrame, hours: DataFrame) -> DataFrame:
    """The longest runs of trading minutes without a bar, for each watched symbol.

    ``feed_bars`` counts the bars of all symbols during the gap: with none, the
    feed was silent; otherwise only this symbol was. A symbol without any bar has
    gaps over all its trading minutes.
    """
    stretches = trading_stretches(watchlist, hours)
    gaps = (_quiet_runs(bars, watchlist, stretches).where(F.col("quiet_from") < F.col("quiet_to"))
            .select("symbol", "quiet_from", "quiet_to"))
    before = _bars_before(bars, stretches)
    return (gaps.join(before.toDF("quiet_from", "_at_start"), "quiet_from").join(before.toDF("quiet_to", "_at_end"), "quiet_to")
            .select("symbol", _instant(F.col("quiet_from")).alias("gap_start"), _instant(F.col("quiet_to")).alias("gap_end"),
                    (F.col("quiet_to") - F.col("quiet_from")).alias("minutes"),
                    (F.col("_at_end") - F.col("_at_start")).alias("feed_bars")))


def fill_gaps(bars: DataFrame, watchlist: DataFrame, hours: DataFrame) -> DataFrame:
    """One bar for every trading minute of each watched symbol, from its first bar on.

    Quiet minutes repeat the close of the latest bar, also one from outside
    trading hours, with volume 0 and ``filled`` true.
    """
    runs = _quiet_runs(bars, watchlist, trading_stretches(watchlist, hours))
    own = runs.where("trading").select("symbol", _instant(F.col("at")).alias("timestamp"), *PRICES, "volume",
                                       F.lit(False).alias("filled"))
    # A long run is first cut into days, so no row ever holds more than a day of minutes.
    days = F.sequence("quiet_from", F.col("quiet_to") - 1, F.lit(DAY_MINUTES).cast("long"))
    day_end = F.least(F.col("from") + DAY_MINUTES, F.col("quiet_to")) - 1
    filled = (runs.where((F.col("quiet_from") < F.col("quiet_to")) & F.col("last_close").isNotNull())
              .select("symbol", "last_close", "quiet_to", F.explode(days).alias("from"))
              .select("symbol", "last_close", F.explode(F.sequence("from", day_end)).alias("at"))
              .select("symbol", _instant(F.col("at")).alias("timestamp"), *[F.col("last_close").alias(c) for c in PRICES],
                      F.lit(0).cast(bars.schema["volume"].dataType).alias("volume"), F.lit(True).alias("filled")))
    return own.unionByName(filled)

"""Market reports: trading sessions of each symbol, and how symbols move together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbars.functions import numbers

#: Event times further from 1970, some ten million years, count as equally far.
_FURTHEST_MS = 4 * 10 ** 17
_HOUR = 3600
#: Steps of a stored price in one unit of money: prices have four decimals.
_STEPS = 10_000


def _arrival(t: Column, seq: Column) -> Column:
    """One number that orders trades by event time, then ``seq``; it keeps ``max_by`` on the hash aggregate."""
    whole = "decimal(38,0)"
    time = F.greatest(F.least(t, F.lit(_FURTHEST_MS)), F.lit(-_FURTHEST_MS)) + F.lit(_FURTHEST_MS)
    return (time.cast("decimal(18,0)") * F.lit(Decimal(10 ** 19)) + seq.cast("decimal(19,0)")).cast(whole)


def _first_ms(ts: Column) -> Column:
    """The first whole millisecond at or after an instant."""
    us = F.unix_micros(ts)
    return ((us + F.pmod(-us, F.lit(1000))) / 1000).cast("long")


def symbol_sessions(watchlist: DataFrame, hours: DataFrame) -> DataFrame:
    """``symbol, sessions``: the distinct trading sessions of each watched symbol, in order."""
    watched = watchlist.where(F.col("active") & F.col("symbol").isNotNull()).select("symbol", "asset_class").distinct()
    session = F.struct(_first_ms(F.col("opens_at")).alias("opens"), _first_ms(F.col("closes_at")).alias("closes"), "opens_at", "closes_at")
    return (watched.join(hours, "asset_class").groupBy("symbol")
            .agg(F.array_sort(F.collect_set(session)).alias("sessions")))


def session_report(trades: DataFrame, watchlist: DataFrame, hours: DataFrame) -> DataFrame:
    """Prices, volume and change of every watched symbol in each of its trading sessions.

    A trade counts in every session that holds its time. ``prev_close`` is the last
    usable price before the session opened, whenever that was. Sessions without a
    usable price give no row. Trades meet the few sessions of their symbol, so each
    aggregate has a map-side step and a busy symbol is one row a task after it.
    """
    priced = trades.select(F.col("s").alias("symbol"), "t", numbers.nan_to_null(F.col("p")).alias("p"),
                           numbers.nan_to_null(F.col("v")).alias("v"), _arrival(F.col("t"), F.col("seq")).alias("arrival"))
    placed = priced.where(F.col("t").isNotNull()).join(symbol_sessions(watchlist, hours), "symbol")
    has_price = F.col("p").isNotNull()
    key = F.when(has_price, F.col("arrival"))
    held = F.filter("sessions", lambda s: (s["opens"] <= F.col("t")) & (F.col("t") < s["closes"]))
    worth = F.when(has_price & F.col("v").isNotNull(), F.col("p") * F.col("v"))
    in_session = (placed.select("symbol", "p", "v", key.alias("key"), worth.alias("worth"), F.explode(held).alias("session"))
                  .groupBy("symbol", "session.opens_at", "session.closes_at")
                  .agg(F.min_by("p", "key").alias("open"), F.max("p").alias("high"), F.min("p").alias("low"),
                       F.max_by("p", "key").alias("close"), F.coalesce(numbers.exact_sum(F.col("v")), F.lit(0.0)).alias("volume"),
                       F.count("*").alias("trades"), numbers.exact_sum(F.col("worth")).alias("_worth"),
                       numbers.exact_sum(F.when(F.col("worth").isNotNull(), F.col("v"))).alias("_weight"))
                  .where(F.col("high").isNotNull()))
    # The last price between one opening and the next; sessions then look back over these few rows.
    later = F.filter("sessions", lambda s: s["opens"] > F.col("t"))
    between = (placed.where(has_price).select("symbol", "p", "arrival", F.get(later, F.lit(0))["opens_at"].alias("opens_at"))
               .where(F.col("opens_at").isNotNull())
               .groupBy("symbol", "opens_at").agg(F.max_by("p", "arrival").alias("_last")))
    back = Window.partitionBy("symbol").orderBy("opens_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    openings = in_session.join(between, ["symbol", "opens_at"], "full")
    report = openings.withColumn("prev_close", F.last("_last", ignorenulls=True).over(back)).where(F.col("high").isNotNull())
    return report.select(
        "symbol", "opens_at", "closes_at", "open", "high", "low", "close", "volume", "trades",
        (F.col("_worth") / F.nullif("_weight", F.lit(0.0))).alias("vwap"), "prev_close",
        (F.col("close") / F.nullif("prev_close", F.lit(0.0)) - 1).alias("change"))


def hourly_returns(bars: DataFrame) -> DataFrame:
    """``symbol, hour, change`` of each symbol's hourly close against the hour just before; gaps give none.

    Closes are taken in whole price steps, so that equal changes are equal at every price.
    """
    hour = F.floor(F.unix_seconds("timestamp") / _HOUR)
    steps = (F.max_by("close", "timestamp") * _STEPS).cast("double")
    closes = bars.groupBy("symbol", hour.alias("hour")).agg(steps.alias("close"))
    before = Window.partitionBy("symbol").orderBy("hour")
    follows = F.lag("hour").over(before) == F.col("hour") - 1
    last = F.when(follows, F.nullif(F.lag("close").over(before), F.lit(0.0)))
    return closes.select("symbol", "hour", (F.col("close") / last - 1).alias("change")).where(F.col("change").isNotNull())


def return_correlations(bars: DataFrame) -> DataFrame:
    """Pearson correlation of the hourly returns of every two symbols, over the hours that both have.

    It is null where the returns of either symbol are all equal. The result has a row for
    each pair of symbols, whatever the length of the series: pairs are summed within each
    task before they are shuffled.
    """
    returns = hourly_returns(bars)
    a, b = returns.toDF("symbol_a", "hour", "_a"), returns.toDF("symbol_b", "hour", "_b")
    # Not corr(), which divides by zero for equal returns before any condition on its result applies.
    spread = F.stddev_pop("_a") * F.stddev_pop("_b")
    varies = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    return (a.join(b, "hour").where(F.col("symbol_a") < F.col("symbol_b")).groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("hours"), F.when(varies, F.covar_pop("_a", "_b") / F.nullif(spread, F.lit(0.0))).alias("correlation")))

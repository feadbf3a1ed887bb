"""The one-minute OHLCV aggregate and the storage rules of the bar table.

``ohlcv`` is a single grouped aggregate on (symbol, minute): a map-side partial
aggregate, one hash exchange on the bar key, then the final aggregate. Groups
are symbol-minutes, so even a symbol that carries a third of all trades spreads
over as many groups as it has busy minutes.

Open and close depend on order, and rows have none, so callers name the
columns that order trades (event time first, then an arrival key). When those
columns are integers they are packed into one DECIMAL(38,0) key, which keeps
``min_by``/``max_by`` on the hash aggregate instead of a sort aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from decimal import Decimal

from tickbars.functions import numbers, storage, timecols
from tickbars.schemas import BAR_KEY, MEASURES

_MAX_DIGITS = 38
# Digits and offset that map each integer type onto non-negative numbers.
_PACKING = {
    T.LongType(): (20, 2 ** 63),
    T.IntegerType(): (10, 2 ** 31),
    T.ShortType(): (5, 2 ** 15),
}


def _packed_key(df: DataFrame, minute_ms: Column, time_col: str, order_cols) -> Column | None:
    """One DECIMAL(38,0) that orders rows like (time, *order_cols) within a minute.

    The time enters as its offset inside the minute (five digits), each
    arrival column as a shifted non-negative integer. None when a column is not
    an integer or the digits would not fit.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [((F.col(time_col) - minute_ms).cast("decimal(38,0)"), 5)]
    for name in order_cols:
        packing = _PACKING.get(types.get(name))
        if packing is None:
            return None
        digits, shift = packing
        parts.append(((F.col(name).cast("decimal(38,0)") + F.lit(Decimal(shift)).cast("decimal(38,0)")), digits))
    if sum(d for _, d in parts) > _MAX_DIGITS:
        return None
    key = None
    for value, digits in parts:
        if key is None:
            key = value
        else:
            key = (key * F.lit(Decimal(10) ** digits).cast("decimal(38,0)") + value).cast("decimal(38,0)")
    return key.cast("decimal(38,0)")


def ohlcv(trades: DataFrame, order_by=("seq",), *, symbol: str = "s", price: str = "p",
          time: str = "t", volume: str = "v", unique_order: bool = True,
          ntz: bool = False, extra_keys=(), event_time: str | None = None) -> DataFrame:
    """One bar per symbol and UTC minute of trades.

    * trades with a null symbol or time are left out; repeated trades count;
    * a price is usable when neither null nor NaN; NaN volume is null;
    * open/close: usable price of the trade with the least/greatest
      (time, *order_by); if those can tie (``unique_order=False``), open takes
      the smallest and close the largest tied price;
    * high/low: extreme usable price; volume: sum of non-null volumes, 0 when
      none, unpriced trades included, summed exactly (``numbers.exact_sum``);
    * groups without a usable price and quiet minutes give no row.

    ``extra_keys`` are grouped on as well (a poll or batch number).
    Output: *extra_keys, symbol, timestamp, open, high, low, close, volume;
    timestamp is an instant, or UTC wall time as TIMESTAMP_NTZ with ``ntz``.

    On a stream, pass the TIMESTAMP column ``event_time`` (the instant of
    ``time``): groups are then one-minute event-time windows, so a watermark
    on that column bounds the state and drops late trades.
    """
    order_by = list(order_by)
    base = trades.where(F.col(symbol).isNotNull() & F.col(time).isNotNull())
    minute = timecols.minute_start_ms(F.col(time))
    p = numbers.nan_to_null(F.col(price))
    v = numbers.nan_to_null(F.col(volume))
    packed = _packed_key(base, minute, time, order_by) if unique_order else None
    cols = [F.col(k) for k in extra_keys] + [
        F.col(symbol).alias("_sym"), minute.alias("_minute"), p.alias("_p"), v.alias("_v")]
    if packed is not None:
        cols.append(F.when(p.isNotNull(), packed).alias("_key"))
        opening = F.min_by("_p", "_key")
        closing = F.max_by("_p", "_key")
    else:
        cols.append(F.when(p.isNotNull(), F.struct(*[F.col(c) for c in [time, *order_by]],
                                                    p.alias("p"))).alias("_key"))
        opening = F.min("_key")["p"]
        closing = F.max("_key")["p"]
    stamp = timecols.ntz_from_ms(F.col("_minute")) if ntz else timecols.instant_from_ms(F.col("_minute"))
    if event_time is not None:
        cols.append(F.col(event_time))
        bucket = F.window(event_time, "1 minute").alias("_window")
        stamp = F.col("_window.start")
    else:
        bucket = F.col("_minute")
    return (base.select(*cols)
            .groupBy(*extra_keys, "_sym", bucket)
            .agg(opening.alias("open"), F.max("_p").alias("high"), F.min("_p").alias("low"),
                 closing.alias("close"), F.coalesce(numbers.exact_sum(F.col("_v")), F.lit(0.0)).alias("volume"))
            .where(F.col("high").isNotNull())
            .select(*extra_keys, F.col("_sym").alias("symbol"), stamp.alias("timestamp"), *MEASURES))


def with_added_trades(trades: DataFrame, added: DataFrame, order_by) -> DataFrame:
    """Bars of the minutes that ``added`` trades fall in, from these and all ``trades`` together.

    ``replayed`` counts the added trades of each minute, priced or not.
    """
    minute = timecols.minute_start_ms(F.col("t")).alias("_minute")
    counts = added.groupBy("s", minute).agg(F.count("*").alias("replayed"))
    near = trades.withColumn("_minute", minute).join(counts.select("s", "_minute"), ["s", "_minute"], "left_semi")
    columns = ["s", "p", "t", "v", *order_by]
    bars = ohlcv(near.select(*columns).unionByName(added.select(*columns)), order_by=order_by)
    counts = counts.select(F.col("s").alias("symbol"), timecols.instant_from_ms(F.col("_minute")).alias("timestamp"), "replayed")
    return bars.join(counts, BAR_KEY)


def empty_groups(trades: DataFrame, *, symbol: str = "s", price: str = "p", time: str = "t") -> DataFrame:
    """Symbol-minutes that had trades but give no bar: every price null or NaN.

    Columns: symbol, timestamp (minute start), trades (rows in the group).
    """
    base = trades.where(F.col(symbol).isNotNull() & F.col(time).isNotNull())
    usable = numbers.nan_to_null(F.col(price)).isNotNull().cast("int")
    return (base.select(F.col(symbol).alias("symbol"),
                        timecols.minute_start_ms(F.col(time)).alias("_minute"),
                        usable.alias("_usable"))
            .groupBy("symbol", "_minute")
            .agg(F.count(F.lit(1)).alias("trades"), F.max("_usable").alias("_any"))
            .where(F.col("_any") == 0)
            .select("symbol", timecols.instant_from_ms(F.col("_minute")).alias("timestamp"), "trades"))


def to_storage(bars: DataFrame, keep=()) -> DataFrame:
    """Bars in the stored number types, rounded after aggregation.

    Prices become DECIMAL(10,4) and volume DECIMAL(15,4), rounded half away
    from zero; a value that does not fit becomes null and ``fits`` is false.
    ``keep`` columns are carried in front.
    """
    out = bars.select(
        *keep, "symbol", "timestamp",
        *[storage.price(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        storage.volume(F.col("volume")).alias("volume"),
    )
    fits = F.lit(True)
    for c in MEASURES:
        fits = fits & F.col(c).isNotNull()
    return out.withColumn("fits", fits)


def check_bars(candidates: DataFrame, keep=(), unique: bool = False) -> DataFrame:
    """Give each candidate bar the first storage rule it breaks, or null.

    Reasons: out_of_range (a value does not fit), null_value (null symbol or
    timestamp), symbol_too_long (over 50 characters), duplicate_key (another
    candidate has the same timestamp and symbol; every such row is refused).
    ``keep`` columns (a poll number) are carried in front; candidates that
    differ in them are not duplicates. Bars of one aggregate have ``unique`` keys,
    which saves looking for duplicates.
    """
    dup = F.lit(False) if unique else F.count(F.lit(1)).over(Window.partitionBy(*keep, *BAR_KEY)) > 1
    reason = (
        F.when(~F.col("fits"), F.lit("out_of_range"))
        .when(F.col("symbol").isNull() | F.col("timestamp").isNull(), F.lit("null_value"))
        .when(F.length("symbol") > storage.MAX_SYMBOL_LENGTH, F.lit("symbol_too_long"))
        .when(dup, F.lit("duplicate_key"))
    )
    return candidates.select(*keep, "symbol", "timestamp", *MEASURES, reason.alias("reason"))


def storable(bars: DataFrame, keep=()) -> DataFrame:
    """Rounded bars that satisfy the storage rules, with their UTC ``bar_date``.

    Bars from one aggregate have unique keys, so only the value rules apply.
    ``keep`` columns (a poll number) are carried in front.
    """
    stored = to_storage(bars, keep)
    ok = (F.col("fits") & F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
          & (F.length("symbol") <= storage.MAX_SYMBOL_LENGTH))
    return stored.where(ok).select(
        *keep, *BAR_KEY, "open", "high", "low", "close", "volume",
        timecols.utc_date(F.col("timestamp")).alias("bar_date"))

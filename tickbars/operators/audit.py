"""Counts and checks that replace the log lines of a per-message pipeline:
per-poll counts, consumer lag, rejects by reason, split minutes, and the
reconciliation of stored bars against recomputed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickbars.functions import numbers, timecols
from tickbars.operators import bars as bar_ops
from tickbars.operators.watchlist import bounded_broadcast
from tickbars.schemas import BAR_KEY, MEASURES


def batch_counts(normalized: DataFrame) -> DataFrame:
    """Per poll: messages read, trades accepted, messages rejected and bars built
    from the poll's accepted trades alone (symbol-minutes with a priced trade).

    ``normalized`` holds each message once, with poll_id, s, p, t and reason.
    """
    minutes = (normalized.groupBy("poll_id", "s", timecols.minute_start_ms(F.col("t")).alias("_m"))
               .agg(F.count("*").alias("_messages"), F.count(F.when(F.col("reason").isNull(), 1)).alias("_trades"),
                    F.count(F.when(F.col("reason").isNull(), F.col("p"))).alias("_priced")))
    return (minutes.groupBy("poll_id")
            .agg(F.sum("_messages").alias("messages"), F.sum("_trades").alias("trades"),
                 F.sum(F.col("_messages") - F.col("_trades")).alias("rejects"),
                 F.count(F.when(F.col("_priced") > 0, 1)).alias("bars")))


def partial_bar_audit(trades: DataFrame) -> DataFrame:
    """Symbol-minutes whose priced trades came in two or more polls.

    whole_volume sums every trade's volume; last_volume sums those of the
    greatest poll holding a priced trade -- the bar per-poll loading keeps.
    Null volumes count as 0. ``trades`` are accepted trades, each message once.
    """
    per_poll = (trades.select("poll_id", F.col("s").alias("symbol"),
                              timecols.minute_start_ms(F.col("t")).alias("_m"),
                              F.coalesce(F.col("v"), F.lit(0.0)).alias("_v"),
                              F.col("p").isNotNull().cast("int").alias("_priced"))
                .groupBy("symbol", "_m", "poll_id")
                .agg(numbers.exact_sum(F.col("_v")).alias("_vol"), F.max("_priced").alias("_priced")))
    priced_poll = F.when(F.col("_priced") == 1, F.col("poll_id"))
    return (per_poll.groupBy("symbol", "_m")
            .agg(F.count(priced_poll).cast("int").alias("polls"),
                 numbers.exact_sum(F.col("_vol")).alias("whole_volume"),
                 F.max_by("_vol", priced_poll).alias("last_volume"))
            .where(F.col("polls") >= 2)
            .select("symbol", timecols.instant_from_ms(F.col("_m")).alias("timestamp"),
                    "polls", "whole_volume", "last_volume"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per partition: the commit with the latest
    committed_at, ties to the greatest offset. Repeated commits change nothing."""
    order = F.struct("committed_at", "offset")
    return (commits.groupBy("group_id", "partition")
            .agg(F.max_by("offset", order).alias("committed")))


def partition_ends(messages: DataFrame) -> DataFrame:
    """Smallest offset and end offset (greatest plus one) of every partition."""
    return (messages.groupBy("partition")
            .agg(F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")))


def offsets_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's committed position trails each partition's end.

    One row per group and partition; a partition the group never committed lags
    from its smallest offset. Every group meets every partition, which is the
    result itself, so the two short lists are joined on a constant.
    """
    groups = commits.select("group_id").distinct().withColumn("_all", F.lit(0))
    grid = partition_ends(messages).withColumn("_all", F.lit(0)).join(groups, "_all").drop("_all")
    current = latest_commits(commits)
    return (grid.join(current, ["group_id", "partition"], "left")
            .select("group_id", "partition", "committed", "end_offset",
                    (F.col("end_offset") - F.coalesce(F.col("committed"), F.col("start_offset")))
                    .alias("lag")))


def resume_positions(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """partition and resume offset for one group: its last commit, or the
    partition's smallest offset when it never committed."""
    current = latest_commits(commits.where(F.col("group_id") == F.lit(group_id)))
    return (partition_ends(messages).join(current, "partition", "left")
            .select("partition", F.coalesce(F.col("committed"), F.col("start_offset")).alias("resume_offset")))


def unconsumed(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Messages that a group has not consumed: those at or after its last commit
    in their partition, or all where it never committed. Reads the topic once."""
    current = latest_commits(commits.where(F.col("group_id") == F.lit(group_id))).select("partition", "committed")
    return (messages.join(bounded_broadcast(current), "partition", "left")
            .where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).drop("committed"))


def reject_summary(frame_kinds: DataFrame, normalized: DataFrame) -> DataFrame:
    """Rows set aside, by source and reason, for feed frames and topic messages."""
    frames = (frame_kinds.where(F.col("kind").isin("malformed", "invalid"))
              .groupBy(F.col("kind").alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("feed_frames").alias("source"), "reason", "rows"))
    messages = (normalized.where(F.col("reason").isNotNull())
                .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("trade_messages").alias("source"), "reason", "rows"))
    return frames.unionByName(messages)


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys where stored and recomputed bars disagree.

    status: 'missing' (only recomputed), 'stale' (only stored), 'different'
    (both, some measure differs). Equal keys give no row. A full outer join on
    the bar key: one shuffle of each side.
    """
    s = stored.select(*BAR_KEY, *[F.col(c).alias(f"s_{c}") for c in MEASURES], F.lit(True).alias("_s"))
    r = recomputed.select(*BAR_KEY, *[F.col(c).alias(f"r_{c}") for c in MEASURES], F.lit(True).alias("_r"))
    both = s.join(r, BAR_KEY, "full_outer")
    differs = F.lit(False)
    for c in MEASURES:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (F.when(F.col("_s").isNull(), F.lit("missing"))
              .when(F.col("_r").isNull(), F.lit("stale"))
              .when(differs, F.lit("different")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*BAR_KEY, "status", F.col("s_volume").alias("stored_volume"),
                    F.col("r_volume").alias("new_volume")))


def recompute_storable(trades: DataFrame) -> DataFrame:
    """Storable bars of typed trade records, as a backfill would store them."""
    return bar_ops.storable(bar_ops.ohlcv(trades, order_by=["seq"]))


def symbol_activity(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day of event time: accepted trades, priced trades,
    bars (minutes with a priced trade), exact volume and the first and last
    trade time. ``trades`` are accepted trades, each message once.

    Two aggregates: per symbol-minute, then per symbol-day, each with a
    map-side partial step.
    """
    minutes = (trades.select(F.col("s").alias("symbol"), "t", "v",
                             timecols.minute_start_ms(F.col("t")).alias("_m"),
                             F.col("p").isNotNull().cast("int").alias("_priced"))
               .groupBy("symbol", "_m")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("_priced").alias("_np"),
                    numbers.exact_sum(F.col("v")).alias("_vol"),
                    F.min("t").alias("_first"), F.max("t").alias("_last")))
    day = timecols.utc_date(timecols.instant_from_ms(F.col("_m")))
    return (minutes.groupBy("symbol", day.alias("day"))
            .agg(F.sum("_n").alias("trades"), F.sum("_np").alias("priced_trades"),
                 F.count(F.when(F.col("_np") > 0, 1)).alias("bars"),
                 F.coalesce(numbers.exact_sum(F.col("_vol")), F.lit(0.0)).alias("volume"),
                 timecols.instant_from_ms(F.min("_first")).alias("first_trade"),
                 timecols.instant_from_ms(F.max("_last")).alias("last_trade")))


def append_delays(trades: DataFrame) -> DataFrame:
    """``hour, delay, n``: how many trades of an hour reached the topic ``delay`` ms after they happened.

    ``trades`` are accepted trades, each message once, with the topic's append
    time in ``timestamp``; the hour is that of the append time, in UTC.
    """
    appended = F.unix_millis("timestamp")
    return (trades.groupBy((appended - F.pmod(appended, F.lit(3_600_000))).alias("hour"),
                           (appended - F.col("t")).alias("delay")).agg(F.count("*").alias("n")))


def delay_report(delays: DataFrame, bound_ms: int = 120_000) -> DataFrame:
    """Exact delay percentiles of every hour of ``delays`` (see ``append_delays``).

    A percentile is the least delay that occurs and that at least so many percent
    of the hour's trades do not exceed. Delays are ranked within each minute of
    delay and the minutes within the hour, so a busy hour is spread over tasks.
    """
    delays = delays.withColumn("_band", F.floor(F.col("delay") / 60_000))
    in_hour = Window.partitionBy("hour")
    bands = (delays.groupBy("hour", "_band").agg(F.sum("n").alias("_in_band"))
             .select("hour", "_band", F.sum("_in_band").over(in_hour).alias("_all"),
                     (F.sum("_in_band").over(in_hour.orderBy("_band")) - F.col("_in_band")).alias("_before")))
    rank = F.col("_before") + F.sum("n").over(Window.partitionBy("hour", "_band").orderBy("delay"))
    return (delays.join(bands, ["hour", "_band"]).withColumn("_rank", rank)
            .groupBy("hour")
            .agg(F.sum("n").alias("trades"),
                 *[F.min(F.when(100 * F.col("_rank") >= q * F.col("_all"), F.col("delay"))).alias(f"p{q}") for q in (50, 95, 99)],
                 F.max("delay").alias("max_delay"),
                 F.sum(F.when(F.col("delay") > bound_ms, F.col("n")).otherwise(0)).alias("over_bound"))
            .withColumn("hour", timecols.instant_from_ms(F.col("hour"))))


def resent_trades(trades: DataFrame) -> DataFrame:
    """Symbol-minutes with a trade that was sent more than once, and what that adds to their volume.

    ``trades`` are accepted trades, each message once; those with equal
    ``payload`` (the message's bytes or a digest of them) are one trade and its
    resends. Null volumes count as 0.
    """
    volume = F.coalesce(F.col("v"), F.lit(0.0))
    sent = (trades.groupBy(F.col("s").alias("symbol"), timecols.minute_start_ms(F.col("t")).alias("_m"), "payload")
            .agg(F.count("*").alias("_n"), numbers.exact_sum(volume).alias("_all"), F.max(volume).alias("_once")))
    return (sent.groupBy("symbol", "_m")
            .agg((F.sum("_n") - F.count("*")).alias("resends"), numbers.exact_sum(F.col("_all")).alias("volume"),
                 numbers.exact_sum(F.col("_once")).alias("clean_volume"))
            .where(F.col("resends") > 0)
            .select("symbol", timecols.instant_from_ms(F.col("_m")).alias("timestamp"), "resends", "volume", "clean_volume"))

"""Batch jobs over the landed tables of a data folder.

Topic jobs read ``trade_messages``: every landed message with its partition,
offset, broker time and the consumer poll that read it. Landing may repeat a
message; jobs count each (topic, partition, offset) once. Jobs that replay
the streaming worker poll by poll use the recorded ``poll_id`` as a grouping
key, which gives the streaming result for every poll in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import audit, frames as frame_ops, market, polls, prints, reads, sessions, trades as trade_ops
from tickbars.operators import bars as bar_ops
from tickbars.operators.watchlist import keep_watched
from tickbars.sources import bar_table, topic
from tickbars.sources.tables import read_frames, read_table, spread, table_path
from tickbars.session import new_work_dir
from tickbars.sources.staging import stage

DEFAULT_SYMBOL = "VANTRA:FFFHUSDT"
DEFAULT_RANGE = (dt.datetime(2026, 2, 3, 12, 0, tzinfo=dt.timezone.utc),
                 dt.datetime(2026, 2, 5, 0, 0, tzinfo=dt.timezone.utc))
MESSAGE_ORDER = ["partition", "offset"]
FRAME_ORDER = ["frame_id", "pos"]


# ----------------------------------------------------------------- feed frames

def frames_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed frames under the declared schema, rows exactly as stored."""
    return read_frames(spark, table_path(data_dir, "feed_frames"))


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed frames, spread over the cluster for parsing."""
    return spread(frames_source(spark, data_dir))


def frames_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame's envelope: its type and its data elements as JSON texts."""
    return frame_ops.parse_frames(frames(spark, data_dir))


def frames_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame's kind (trade, ping, unknown, malformed, invalid) and trade count."""
    return frame_ops.route_frames(frames(spark, data_dir))


def frames_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that cannot be handled, with the reason, value unchanged, written to a table of their own."""
    return stage(frame_ops.reject_frames(frames(spark, data_dir)), "frame-rejects")


def frame_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trade element of trade frames, keyed by (frame_id, pos)."""
    return frame_ops.trade_elements(frames(spark, data_dir))


def frame_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and carried trades per frame kind."""
    return frame_ops.frame_kind_counts(frames(spark, data_dir))


def frames_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed frames straight to one-minute bars: watched trade elements, typed
    like topic messages (rejects dropped), ordered by (t, frame_id, pos)."""
    items = frame_ops.explode_trades(frames(spark, data_dir))
    texts = frame_ops.element_texts(items, *FRAME_ORDER)
    watched = keep_watched(texts.withColumn("_symbol", F.when(F.col("_obj"), F.col("_s"))),
                           read_table(spark, data_dir, "watchlist"), "_symbol").drop("_symbol")
    typed = trade_ops.accepted(trade_ops.normalize_texts(watched, FRAME_ORDER))
    return bar_ops.ohlcv(typed, order_by=FRAME_ORDER)


# ----------------------------------------------------------------- trade records

def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade records as landed."""
    return spread(read_table(spark, data_dir, "trade_ticks"))


def trades_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade records with NaN as missing, nothing dropped."""
    return trade_ops.clean_records(ticks(spark, data_dir))


def trades_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade records of actively watched symbols, all columns unchanged."""
    return keep_watched(ticks(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def trades_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade records as UTF-8 JSON message bytes."""
    return trade_ops.encode_trades(ticks(spark, data_dir))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trade record as a topic message (a Parquet topic under the
    checkpoint folder) and return the published key and value."""
    path = new_work_dir(spark, "topic")
    topic.publish_to_files(ticks(spark, data_dir), path)
    return spark.read.parquet(path).select("key", "value")


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of the trade records, ordered by (t, seq)."""
    return bar_ops.ohlcv(ticks(spark, data_dir), order_by=["seq"])


def empty_bar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-minutes of trade records that give no bar for lack of a usable price."""
    return bar_ops.empty_groups(ticks(spark, data_dir))


def bars_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the trade records in the stored number types, with ``fits``."""
    return bar_ops.to_storage(ohlcv_bars(spark, data_dir))


def bars_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate bars with the first storage rule each one breaks; refused ones are also written to a table of their own."""
    checked = stage(bar_ops.check_bars(bars_as_stored(spark, data_dir)), "checked-bars")
    stage(checked.where(F.col("reason").isNotNull()), "refused-bars")
    return checked


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched symbol's prices, volume and change in every trading session."""
    return market.session_report(ticks(spark, data_dir), read_table(spark, data_dir, "watchlist"),
                                 read_table(spark, data_dir, "trading_hours"))


# ----------------------------------------------------------------- trade topic

def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed trade topic as stored, copies included."""
    return spread(read_table(spark, data_dir, "trade_messages"))


def topic_consumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic, each (topic, partition, offset) once, nothing decoded."""
    return trade_ops.consume_messages(messages(spark, data_dir)).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def normalized_messages(spark: SparkSession, data_dir: str, keep=("poll_id",)) -> DataFrame:
    """Each message once as a typed trade or a reject.

    Normalising is a narrow projection, so it runs before the de-duplication
    and the shuffle carries typed columns instead of raw payloads.
    """
    typed = trade_ops.normalize_messages(messages(spark, data_dir), keep=keep)
    return trade_ops.each_once(typed)


def accepted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades of the topic, each message once, rejects left out."""
    return trade_ops.accepted(normalized_messages(spark, data_dir))


def trades_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message fields as text, numbers in the form they were written."""
    return trade_ops.decode_messages(trade_ops.consume_messages(messages(spark, data_dir)))


def trades_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every JSON-object message, or reason 'bad_time'."""
    return trade_ops.event_times(trade_ops.consume_messages(messages(spark, data_dir)))


def trades_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and volume of every JSON-object message, or reason 'bad_number'."""
    return trade_ops.numeric_fields(trade_ops.consume_messages(messages(spark, data_dir)))


def trades_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as one typed trade or one reject with its reason."""
    return normalized_messages(spark, data_dir, keep=())


def topic_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole one-minute bars of all accepted trades, ordered by (t, partition, offset)."""
    return bar_ops.ohlcv(accepted_trades(spark, data_dir), order_by=MESSAGE_ORDER)


def poll_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of every poll built from that poll's accepted trades alone."""
    return polls.poll_bars(accepted_trades(spark, data_dir))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: messages, accepted trades, rejects and bars."""
    return audit.batch_counts(normalized_messages(spark, data_dir))


def partial_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose priced trades were split over several polls."""
    return audit.partial_bar_audit(accepted_trades(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str, delay_ms: int = 120_000) -> DataFrame:
    """Trades a two-minute lateness bound drops, with the watermark they met."""
    marked = polls.late_trades(stage(accepted_trades(spark, data_dir), "accepted"), delay_ms)
    return (marked.where("late")
            .select("topic", "partition", "offset", "poll_id", F.col("s").alias("symbol"), "t",
                    F.timestamp_millis("watermark_ms").alias("watermark")))


def symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health per symbol: trades, priced trades, bars, volume, first and last trade."""
    return audit.symbol_activity(accepted_trades(spark, data_dir))


def late_trades_per_poll(spark: SparkSession, data_dir: str, delay_ms: int = 120_000) -> DataFrame:
    """Per poll with accepted trades: how many there were and how many a
    lateness bound of ``delay_ms`` drops (the watermarked worker's count)."""
    marked = polls.late_trades(stage(accepted_trades(spark, data_dir), "accepted"), delay_ms)
    return (marked.groupBy("poll_id")
            .agg(F.count(F.lit(1)).alias("trades"), F.count(F.when(F.col("late"), 1)).alias("late"),
                 F.max("watermark_ms").alias("watermark_ms"))
            .select("poll_id", "trades", "late", F.timestamp_millis("watermark_ms").alias("watermark")))


def trade_delays(spark: SparkSession, data_dir: str, bound_ms: int = 120_000) -> DataFrame:
    """Per hour: how long trades took to reach the topic, and how many took longer than ``bound_ms``."""
    trades = trade_ops.accepted(normalized_messages(spark, data_dir, keep=("timestamp",)))
    return audit.delay_report(stage(audit.append_delays(trades), "delays"), bound_ms)


def resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose volume is inflated by trades that were sent more than once."""
    typed = trade_ops.accepted(trade_ops.normalize_messages(messages(spark, data_dir), keep=("value",)))
    digest = F.unhex(F.sha2("value", 256))
    return audit.resent_trades(trade_ops.each_once(typed.withColumn("payload", digest).drop("value")))


def bars_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the trade topic that the storage rules refuse, with the reason."""
    checked = bar_ops.check_bars(bar_ops.to_storage(topic_bars(spark, data_dir)))
    return checked.where(F.col("reason").isNotNull())


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with reason and value unchanged, each once."""
    typed = trade_ops.normalize_messages(messages(spark, data_dir), keep=("poll_id", "value"))
    return trade_ops.each_once(trade_ops.rejected(typed).select(
        "topic", "partition", "offset", "poll_id", "reason", "value"))


def offsets_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of every consumer group on every topic partition."""
    return audit.offsets_lag(messages(spark, data_dir), read_table(spark, data_dir, "consumer_offsets"))


def resumed_bars(spark: SparkSession, data_dir: str, group_id: str = "bar-builder") -> DataFrame:
    """Bars of the messages a restarted worker of ``group_id`` has not consumed."""
    pending = audit.unconsumed(messages(spark, data_dir),
                               read_table(spark, data_dir, "consumer_offsets"), group_id)
    typed = trade_ops.each_once(trade_ops.normalize_messages(pending))
    return bar_ops.ohlcv(trade_ops.accepted(typed), order_by=MESSAGE_ORDER)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-aside frames and messages by source and reason."""
    return audit.reject_summary(frame_ops.route_frames(frames(spark, data_dir)),
                                normalized_messages(spark, data_dir, keep=()))


# ----------------------------------------------------------------- stored bars

def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bar table."""
    return read_table(spark, data_dir, "bars_1min")


def bars_latest(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n newest stored bars over all symbols."""
    return reads.latest_bars(bar_table.newest_bars(spark, table_path(data_dir, "bars_1min"), n), n)


def bars_latest_for_symbol(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL,
                           n: int = 5) -> DataFrame:
    """The n newest stored bars of one symbol."""
    newest = bar_table.newest_bars(spark, table_path(data_dir, "bars_1min"), n, symbol)
    return reads.latest_bars_for_symbol(newest, symbol, n)


def bars_for_symbol(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """All stored bars of one symbol."""
    return reads.bars_for_symbol(stored_bars(spark, data_dir), symbol)


def bars_in_range(spark: SparkSession, data_dir: str, start: dt.datetime = DEFAULT_RANGE[0],
                  end: dt.datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """Stored bars with start <= timestamp < end."""
    return reads.bars_in_range(stored_bars(spark, data_dir), start, end)


def latest_bars_per_symbol(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n newest stored bars of every symbol, ranked."""
    return reads.latest_bars_per_symbol(stored_bars(spark, data_dir), n)


def bars_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored bars by symbol, then time."""
    return reads.sorted_bars(stored_bars(spark, data_dir))


def bars_rolled_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute, hourly and daily bars from the stored bars."""
    return reads.roll_up(stored_bars(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches without bars of watched symbols inside their trading hours."""
    return sessions.bar_gaps(stored_bars(spark, data_dir), read_table(spark, data_dir, "watchlist"),
                             read_table(spark, data_dir, "trading_hours"))


def bars_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bar for every trading minute of watched symbols, quiet ones at the last close."""
    return sessions.fill_gaps(stored_bars(spark, data_dir), read_table(spark, data_dir, "watchlist"),
                              read_table(spark, data_dir, "trading_hours"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely every two symbols move together, from their hourly returns."""
    return market.return_correlations(stored_bars(spark, data_dir))


def bars_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where stored bars and bars recomputed from trade records disagree."""
    recomputed = audit.recompute_storable(ticks(spark, data_dir))
    return audit.reconcile(stored_bars(spark, data_dir), recomputed)


# ----------------------------------------------------------------- loading

def seeded_bar_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new working copy of the stored bar table under the checkpoint folder."""
    path = f"{new_work_dir(spark, name)}/bars"
    bar_table.create_bar_table(spark, path, seed=stored_bars(spark, data_dir))
    return path


def upsert_and_read(spark: SparkSession, data_dir: str, new_bars: DataFrame, name: str) -> DataFrame:
    path = seeded_bar_table(spark, data_dir, name)
    bar_table.upsert_bars(spark, path, new_bars)
    return bar_table.read_bar_table(spark, path)


def ticks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: whole bars of the trade records upserted into the bar table.

    Bars that the storage rules refuse are written apart, with the reason.
    """
    bars = stage(ohlcv_bars(spark, data_dir), "backfill-bars")
    stage(bar_ops.check_bars(bar_ops.to_storage(bars), unique=True).where(F.col("reason").isNotNull()), "backfill-refused")
    return upsert_and_read(spark, data_dir, bar_ops.storable(bars), "backfill")


def rejects_replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that gain trades once repairable rejects are replayed; they are upserted into the bar table.

    Messages that stay rejected are written apart with their reason.
    """
    typed = trade_ops.normalize_messages(messages(spark, data_dir), keep=("key", "value"))
    faulty = F.col("reason").isNotNull()
    typed = stage(trade_ops.each_once(typed.withColumns({c: F.when(faulty, F.col(c)) for c in ("key", "value")})), "typed")
    repaired = stage(trade_ops.repair_messages(trade_ops.rejected(typed), keep=("value",)), "repaired")
    stage(trade_ops.rejected(repaired).select(*trade_ops.MESSAGE_KEY, "reason", "value"), "still-rejected")
    bars = bar_ops.storable(bar_ops.with_added_trades(trade_ops.accepted(typed), trade_ops.accepted(repaired), MESSAGE_ORDER), keep=["replayed"])
    bars = stage(bars, "replayed-bars")
    bar_table.upsert_bars(spark, seeded_bar_table(spark, data_dir, "replay"), bars)
    return bars.select("timestamp", "symbol", "replayed", "open", "high", "low", "close", "volume")


def bad_prints_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes with plainly wrong prices, and their bars without them; the wrong prints are written apart."""
    trades = ticks(spark, data_dir)
    return prints.repaired_bars(trades, stage(prints.bad_prints(trades), "bad-prints"))


def bars_etl_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic-to-table job over the whole landed topic: whole bars upserted."""
    return upsert_and_read(spark, data_dir, bar_ops.storable(topic_bars(spark, data_dir)), "etl")


def bars_etl_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-poll loading replayed: each poll's storable bar replaces the stored
    one, so the last poll that produced a storable bar for a key wins."""
    per_poll = polls.poll_bars(accepted_trades(spark, data_dir))
    stored = bar_ops.storable(per_poll, keep=["poll_id"])
    final = polls.last_poll_wins(stored, carry=["open", "high", "low", "close", "volume", "bar_date"])
    return upsert_and_read(spark, data_dir, final.drop("poll_id"), "per-batch")


def bars_etl_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 120_000) -> DataFrame:
    """The topic-to-table job under a lateness bound, replayed poll by poll:
    late trades are left out and every other accepted trade folds into its bar."""
    marked = polls.late_trades(stage(accepted_trades(spark, data_dir), "accepted"), delay_ms)
    on_time = marked.where(~F.col("late"))
    new = bar_ops.storable(bar_ops.ohlcv(on_time, order_by=MESSAGE_ORDER))
    return upsert_and_read(spark, data_dir, new, "watermark")

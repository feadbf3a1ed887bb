"""Feed ingest: landed feed frames to trade-topic messages.

Frames are parsed, routed and flattened; elements whose symbol is actively
watched become one message each, keyed by symbol. Malformed and invalid frames
go to their own sink with the reason. Both outputs are separate streaming
queries with separate checkpoints over the same frame source.

Sinks: a Parquet folder (Spark's file sink commits each micro-batch exactly
once, so a restart neither loses nor repeats messages) or a Kafka topic (keyed
by symbol; Kafka then keeps each symbol's messages in one partition, and each
micro-batch is written in (frame_id, pos) order per symbol).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators import frames as frame_ops
from tickbars.operators.watchlist import keep_watched
from tickbars.sources.tables import read_frames


def watched_messages(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """frame_id, pos, symbol and payload of every watched trade element."""
    items = frame_ops.element_fields(frame_ops.explode_trades(frames))
    return keep_watched(items, watchlist, "symbol").select("frame_id", "pos", "symbol", "payload")


@dataclass
class IngestJob:
    messages: StreamingQuery
    rejects: StreamingQuery

    def await_all(self) -> None:
        for q in (self.messages, self.rejects):
            q.awaitTermination()

    def stop(self) -> None:
        for q in (self.messages, self.rejects):
            q.stop()

    def stop_after(self, batches: int) -> None:
        """Stop once so many micro-batches of messages are done, wherever both queries then are."""
        while self.messages.isActive and (self.messages.lastProgress or {"batchId": -1})["batchId"] + 1 < batches:
            time.sleep(0.05)
        self.stop()


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"}))


def _kafka_batch_writer(options: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.encode("symbol", "UTF-8").alias("key"), F.col("payload").alias("value"),
                      "symbol", "frame_id", "pos")
         .repartition("symbol").sortWithinPartitions("frame_id", "pos")
         .select("key", "value")
         .write.format("kafka").options(**options).save())
    return write


def start_ingest(spark: SparkSession, frames_path: str, watchlist: DataFrame, topic_path: str | None,
                 rejects_path: str, checkpoint_dir: str, *, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None, kafka_options: dict | None = None) -> IngestJob:
    """Start the ingest queries. ``trigger`` takes ``DataStreamWriter.trigger``
    arguments (default every 5 seconds; ``{"availableNow": True}`` drains what
    has landed and stops). Give ``kafka_options`` (with ``kafka.bootstrap.servers``
    and ``topic``) to publish to Kafka instead of ``topic_path``."""
    frames = read_frames(spark, frames_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    messages = watched_messages(frames, watchlist)
    writer = messages.writeStream.option("checkpointLocation", f"{checkpoint_dir}/messages")
    if kafka_options:
        writer = writer.foreachBatch(_kafka_batch_writer(kafka_options))
        msg_query = _trigger(writer, trigger).start()
    else:
        msg_query = _trigger(writer.format("parquet"), trigger).start(topic_path)
    rejects = frame_ops.reject_frames(frames)
    rej_query = _trigger(rejects.writeStream.format("parquet")
                         .option("checkpointLocation", f"{checkpoint_dir}/rejects"), trigger).start(rejects_path)
    return IngestJob(msg_query, rej_query)

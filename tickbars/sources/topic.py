"""Publishing trades to the trade topic.

Every trade becomes one message: key = the symbol's UTF-8 bytes (null for a
null symbol), value = the trade as UTF-8 JSON. A keyed message goes to the
partition its key hashes to, so each symbol's messages share one partition
and are written in ``seq`` order; messages without a key are spread by seq.

The Parquet landing writes one folder per topic partition. The rows are
range-partitioned on (partition, seq), so even a partition that holds a
third of all messages is written by several tasks, each a contiguous seq
range; readers order a partition by seq. Kafka instead needs one writer per
key to keep order, so the Kafka path repartitions by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.trades import topic_messages


def keyed_messages(trades: DataFrame, partitions: int) -> DataFrame:
    """seq, partition, key and value of every trade."""
    msgs = topic_messages(trades)
    slot = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))) \
        .otherwise(F.pmod(F.xxhash64("seq"), F.lit(partitions)))
    return msgs.withColumn("partition", slot.cast("int"))


def publish_to_files(trades: DataFrame, path: str, partitions: int = 16, files: int | None = None) -> None:
    """Append the trades' messages to a Parquet topic laid out by partition."""
    files = files or int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed_messages(trades, partitions)
     .repartitionByRange(files, "partition", "seq")
     .sortWithinPartitions("partition", "seq")
     .write.mode("append").partitionBy("partition").parquet(path))


def publish_to_kafka(trades: DataFrame, options: dict, partitions: int | None = None) -> None:
    """Send the trades' messages to Kafka (``kafka.bootstrap.servers`` and
    ``topic`` in ``options``); Kafka's partitioner places each key."""
    msgs = topic_messages(trades)
    if partitions:
        msgs = msgs.repartition(partitions, "key")
    else:
        msgs = msgs.repartition("key")
    (msgs.sortWithinPartitions("key", "seq").select("key", "value")
     .write.format("kafka").options(**options).save())


def read_kafka_topic(spark, servers: str, topic: str, starting_offsets: str = "earliest",
                     options: dict | None = None):
    """The trade topic as a stream from Kafka, with the columns of a landed
    topic (``topic, partition, offset, key, value, timestamp``).

    Reading starts at the earliest offset unless ``starting_offsets`` says
    otherwise (for example ``streaming.progress.kafka_starting_offsets`` for
    a consumer group's commits); afterwards the query's checkpoint holds the
    positions, so a restart resumes where it stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")

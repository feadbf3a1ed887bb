"""Declared-schema readers for the landed tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers never infer a schema, and each can serve a batch or a streaming read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.session import is_file


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over a single landed file (its
    folder, filtered to that file name). A single file makes micro-batches
    that one task reads, so its rows are dealt round-robin over the cluster's
    cores before any per-row work."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        # Spark remembers 10,000 files for later micro-batches; with fewer than one takes, every other one would fall short.
        reader = (reader.option("maxFilesPerTrigger", max_files_per_trigger)
                  .option("maxCachedFiles", max(10_000, max_files_per_trigger)))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def read_table(spark: SparkSession, base: str, name: str, *, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table under its declared schema, as a batch or a stream."""
    schema = schemas.TABLES[name]
    path = table_path(base, name)
    if stream:
        return stream_parquet(spark, path, schema, max_files_per_trigger)
    return spark.read.schema(schema).parquet(path)


def read_frames(spark: SparkSession, path: str, *, stream: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed frames (``frame_id, received_at, value``), rows exactly as stored.

    Works on a Parquet file or folder. As a stream, every file that lands in the
    folder is delivered once; the checkpoint of the consuming query records which.
    """
    if stream:
        return stream_parquet(spark, path, schemas.FEED_FRAMES, max_files_per_trigger)
    return spark.read.schema(schemas.FEED_FRAMES).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan that yields fewer splits than the cluster has cores.

    A small landed table in one file with one row group is read by one task;
    the per-row decoding that follows would then run on one core. Such a scan
    is dealt round-robin over ``defaultParallelism`` partitions. A scan of a
    large table already has more splits than cores and is left as it is;
    streams are left as they are.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

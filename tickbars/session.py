"""Spark session settings and the shared working folder.

Jobs that must cut lineage or stage data write under the folder the cluster
names in ``spark.checkpoint.dir``; it is read from the session, never invented.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Time zone matters only for display: every
# bar time is computed as an instant or with zone-free arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # JSON objects with a repeated member count as valid; the last copy wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Stream state (message keys for de-duplication, open bars) can outgrow
    # executor memory; RocksDB keeps it on local disk, checkpointed as usual.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickbars",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: staging on a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def file_names(spark: SparkSession, path: str, ending: str = "") -> list[str]:
    """Names of the files and folders in ``path`` that end in ``ending``; none if there is no such folder."""
    fs, jpath = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(n for n in names if n.endswith(ending))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath).close()


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that match a pattern with ``*``."""
    fs, jpattern = _fs(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(jpattern)]


def set_times(spark: SparkSession, milliseconds: dict[str, int]) -> None:
    """Set the modification times of some files of one file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = None
    for file, time in milliseconds.items():
        fs = fs or _fs(spark, file)[0]
        fs.setTimes(path(file), time, -1)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging output)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)

"""Reading the text tables and staging intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import new_work_dir, remove_own_dir

#: Shuffle files go as soon as a result is written, and Python workers hold few texts at a time.
_WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                  "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

#: Folders that this process staged results in and hasn't removed.
_made: list[str] = []


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then re-read rows instead of recomputing them when an executor
    is lost, and the shuffle files behind ``df`` are removed as soon as it is
    written, so a job of several steps needs the disk of its largest step.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    _made.append(path)
    before = {name: spark.conf.get(name, None) for name in _WHILE_WRITING}
    try:
        for name, value in _WHILE_WRITING.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def staged_alone(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``compute`` gives, and remove all that it staged on the way."""
    before = len(_made)
    result = staged(compute(), name)
    for path in _made[before:-1]:
        remove_own_dir(result.sparkSession, path)
    del _made[before:-1]
    return result

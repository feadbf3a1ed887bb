"""Write an intermediate result once and read it back.

Jobs whose plan reads one expensive intermediate (decoded trades) from
several branches stage it as Parquet under ``spark.checkpoint.dir``: it is
computed once, every branch reads the same rows, and a lost executor costs a
re-read instead of a re-decode. The staged folder belongs to the run that
made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickbars.session import new_work_dir, path_exists


def stage(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a complete write is already there.

    Streaming jobs write one folder per micro-batch; a replayed batch finds
    the folder of its earlier attempt. If that attempt committed (its
    ``_SUCCESS`` marker exists) the rows are already there and nothing is
    written; otherwise the output is appended. Spark's commit protocol makes a
    job's files visible only when it commits, so a failed attempt leaves no
    rows behind, and nothing is ever deleted.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("append").parquet(path)

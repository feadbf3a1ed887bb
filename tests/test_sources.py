"""Source helpers: spreading narrow scans and writing batch folders once."""

import os

from tickbars.sources.staging import stage, write_once
from tickbars.sources.tables import spread


def test_spread_only_widens_narrow_scans(spark, scratch):
    spark.range(10).coalesce(1).write.parquet(f"{scratch}/one")
    narrow = spark.read.parquet(f"{scratch}/one")
    assert narrow.rdd.getNumPartitions() == 1
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(10))


def test_write_once_keeps_a_committed_folder(spark, scratch):
    path = f"{scratch}/batch=0"
    write_once(spark.range(3), path)
    files = sorted(os.listdir(path))
    write_once(spark.range(5), path)  # a replay finds the committed write
    assert sorted(os.listdir(path)) == files
    assert spark.read.parquet(path).count() == 3


def test_write_once_appends_after_an_uncommitted_attempt(spark, scratch):
    path = f"{scratch}/batch=1"
    os.makedirs(f"{path}/_temporary/0")  # what a failed attempt leaves behind
    write_once(spark.range(4), path)
    assert spark.read.parquet(path).count() == 4


def test_stage_reads_back_the_same_rows(spark):
    df = spark.range(20).selectExpr("id", "id * 2 AS twice")
    staged = stage(df, "stage-test")
    assert sorted(tuple(r) for r in staged.collect()) == sorted(tuple(r) for r in df.collect())
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in df.schema]

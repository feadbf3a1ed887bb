"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import staged


def connected_components(links: DataFrame, name: str = "links") -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); a component is named by its smallest id.

    In each round every node joins the neighbour, or itself, that a fresh hash
    ranks lowest, and links are redrawn between the merged nodes. The hash makes
    long chains shrink by a constant share, a star vanishes in one round, and no
    step needs the neighbours of a node together. Links without two ids are
    left out.
    """
    open_links = staged(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), name)
    merged, turn = None, 0
    while not open_links.isEmpty():
        turn += 1

        def rank(node: str):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        both = open_links.unionAll(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = staged(both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a")))["node"].alias("to")), name)
        if merged is None:
            merged = step.withColumnRenamed("a", "id")
        else:
            merged = staged(merged.join(step, merged["to"] == step["a"], "left")
                            .select("id", F.coalesce(step["to"], merged["to"]).alias("to")), name)
        left, right = step.toDF("a", "_left"), step.toDF("b", "_right")
        open_links = staged(open_links.join(left, "a").join(right, "b").where(F.col("_left") != F.col("_right"))
                            .select(F.least("_left", "_right").alias("a"), F.greatest("_left", "_right").alias("b")).distinct(), name)
    if merged is None:
        return open_links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    names = merged.groupBy("to").agg(F.min("id").alias("component"))
    return merged.join(names, "to").select("id", "component")

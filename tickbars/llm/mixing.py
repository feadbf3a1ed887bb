"""Mix text sources to target weights.

Every source gets a budget of words. Documents are ordered by a hash, and those
below a threshold are taken. The threshold comes from histograms instead of a
sort: words are added up by source and leading hash bits, the bucket in which the
budget runs out is found, and only that bucket is split by the next bits, until
one hash value is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A document's place is a number of 60 bits, refined 12 bits at a time.
PLACE_BITS, STEP_BITS = 60, 12


def place(doc_id: Column, text: Column) -> Column:
    """A document's fixed pseudo-random place in its source."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - PLACE_BITS)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, place`` of each document; size is its number of words, 0 for null."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), place(F.col("doc_id"), F.col("text")).alias("place"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``source, source_size, target``: all words shared out by weight.

    The weights repeat over the sources in code point order, null last. No target
    exceeds ``most_copies`` times its source; what is cut off goes to the others
    by weight. The common level that results is the greatest one left when
    sources are capped in order of their room for each unit of weight. The two
    unpartitioned windows see one row for each source, not documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * most_copies
    room = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, rest = room.rowsBetween(Window.unboundedPreceding, -1), room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    return (sources.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("level", left / F.sum("weight").over(rest))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null equal to null; the column is kept once."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each target how its source is taken: ``copies, cut, cut_taken``.

    Every document is taken ``copies`` times, and once more if its place is below
    ``cut``; documents at the cut are too if that ends nearer the target.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("copies", copies.cast("long")).withColumns({
        "left": F.col("target") - F.col("copies") * F.col("source_size"), "cut": F.lit(0).cast("long")})
    for known in range(0, PLACE_BITS, STEP_BITS):
        low = PLACE_BITS - known - STEP_BITS
        bucket = F.shiftright("place", low)
        inside = sizes if not known else _same_source(sizes, cuts.select("source", "cut")).where(
            F.shiftright("place", low + STEP_BITS) == F.col("cut"))
        histogram = (inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
                     .withColumn("reached", F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))))
        cuts = (_same_source(cuts.drop("words", "cut"), histogram).where(F.col("reached") > F.col("left"))
                .groupBy("source", "source_size", "target", "copies", "left")
                .agg(F.min_by(F.struct("bucket", "words", "reached"), "bucket").alias("at"))
                .select("source", "source_size", "target", "copies", F.col("at.bucket").alias("cut"), F.col("at.words").alias("words"),
                        (F.col("left") - F.col("at.reached") + F.col("at.words")).alias("left")))
    return cuts.select("source", "source_size", "target", "copies", "cut",
                       (2 * F.col("left") >= F.col("words")).alias("cut_taken"))


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """How to take each source: ``source, source_size, target, copies, cut, cut_taken``.

    ``sizes`` comes from ``measured`` and should be staged, as it is read several
    times. Sources without words have null in the last three columns.
    """
    targets = source_targets(sizes, weights, most_copies)
    cuts = source_cuts(sizes, targets).select("source", "copies", "cut", "cut_taken")
    return staged(_same_source(targets, cuts, "left"), "mix-plan")


def times_taken() -> Column:
    """How often a document is taken, by its ``place`` and its source's plan."""
    more = (F.col("place") < F.col("cut")) | ((F.col("place") == F.col("cut")) & F.col("cut_taken"))
    return F.coalesce(F.col("copies") + more.cast("long"), F.lit(0).cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    ``docs`` has ``doc_id, text, source``. ``taken`` is the document's words times
    its copies in the mix, at most ``most_copies``; a source's taken words miss
    its target by at most half a document. Rows alike in id and text are taken
    alike. One row per input row; a second run gives the same mix.
    """
    sizes = staged(measured(docs), "mix-sizes")
    return _same_source(sizes, plan_mix(sizes, weights, most_copies)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """The documents in the mix, each once, with ``mix_copies``: how often to read it in training."""
    plan = plan_mix(staged(measured(docs), "mix-sizes"), weights, most_copies)
    plan = plan.select(F.struct("source", "copies", "cut", "cut_taken").alias("_plan"))
    of = F.col("_plan")
    at = place(docs["doc_id"], docs["text"])
    more = (at < of["cut"]) | ((at == of["cut"]) & of["cut_taken"])
    return (docs.join(plan, docs["source"].eqNullSafe(of["source"]))
            .select(*(docs[c] for c in docs.columns), (of["copies"] + more.cast("long")).alias("mix_copies"))
            .where(F.col("mix_copies") > 0))

"""Link documents whose sets of word shingles have a high Jaccard similarity.

Two such sets of about the same size differ in few shingles. All possible
shingles are dealt into segments, the same for all sets of a size band, and with
more segments than differences two linked sets agree in a whole segment. Where
segments would often be empty, fewer and larger ones are used, and a segment that
lacks one shingle also counts as agreement; the cheaper way is chosen by band.

Below a similarity of 0.9 segments are small, and matching them all would cost too
much. There a set must first show that other sets have enough of its leading
shingles, which sets without a near copy seldom do. Of its signatures it keeps only
the rarest, so that passages shared by many texts don't tie unlike texts together.

Sets that agree in a segment form candidate clusters, and only a cluster's texts
are brought together and compared exactly. Copies with equal sets are compared
once, and large clusters are compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.links import connected_components
from tickbars.llm.tables import staged, staged_alone
from tickbars.llm.texts import LOWER, one_by_one, steps

#: Words of a shingle, unless the caller says otherwise.
SHINGLE = 3
#: Two sets link if 100 times their intersection is at least this many times their union.
PERCENT = 90
#: One in so many shingles of a set, at least, leads both it and its near copy.
LEADING = 10
#: Segments for each difference that two linked sets may have, where only the rarest signatures are kept.
SPREAD = 2
#: Documents of a cluster that are compared with each other or another block at a time.
BLOCK = 500
#: Shingles of one call that compares clusters.
CALL_SHINGLES = 1_000_000

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[salt]
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes], shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of some texts as hashes, in order of text and hash, and how many each text has."""
    by_doc = [t.translate(LOWER).split() for t in texts]
    sizes = np.array([len(w) for w in by_doc], np.int64)
    words = np.empty(int(sizes.sum()) + shingle, object)
    words[:] = [w for doc in by_doc for w in doc] + [b""] * shingle
    codes = pd.util.hash_array(words, categorize=False)
    doc = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # A text with fewer words is one shingle; its missing words count as none.
    starts = np.flatnonzero(place <= np.maximum(sizes[doc] - shingle, 0))
    total = np.zeros(len(starts), np.uint64)
    for k in range(shingle):
        there = place[starts] + k < sizes[doc[starts]]
        total = np.where(there, _mixed(total + codes[starts + k]), total)
    doc = doc[starts]
    order = np.lexsort([total, doc])
    total, doc = total[order], doc[order]
    new = np.append(True, (np.diff(total) != 0) | (np.diff(doc) != 0))[:len(doc)]
    return total[new], np.bincount(doc[new], minlength=len(texts))


@cache
def band_edge(band: int, percent: int = PERCENT) -> int:
    """The smallest set size of a band. Linked sets lie in one band or in neighbouring ones."""
    if band == 0:
        return 1
    below = band_edge(band - 1, percent)
    return max(below + 1, -(-below * 100 // percent))


@cache
def band_edges(percent: int) -> np.ndarray:
    """Where all bands but the first start, up to sets larger than any text has."""
    edges = [band_edge(1, percent)]
    while edges[-1] < 1 << 40:
        edges.append(band_edge(len(edges) + 1, percent))
    return np.array(edges)


def differences(band: int, percent: int) -> int:
    """In how many shingles two linked sets differ at most, the smaller of which is in the band."""
    smaller = band_edge(band + 1, percent) - 1
    return (smaller + smaller * 100 // percent) * (100 - percent) // (100 + percent)


@cache
def segments(band: int, documents: int, percent: int = PERCENT) -> tuple[int, int]:
    """How many segments agree as a whole, and how many may lack one shingle, for linked sets of a band.

    The smaller of the two sets is in the band. Some segment agrees if the former
    count once, the latter twice, and together they exceed the ``differences``.
    Chosen is the cheapest split: a set writes one row for each signature, and meets
    others that merely lack the same segment. More than one such chance meeting for
    each set would tie all sets into one cluster, so that is avoided at any price.
    """
    most = differences(band, percent)

    def exact(loose: int) -> int:
        return max(most + 1 - 2 * loose, 0)

    def cost(loose: int) -> float:
        count = exact(loose) + loose
        size = band_edge(band, percent) / count
        meetings = documents / 40 * count * np.exp(-2 * size)
        return count + loose * size + meetings * (1 if meetings <= 1 else 1000)

    loose = min(range(most // 2 + 2), key=cost)
    return exact(loose), loose


def signatures(hashes: np.ndarray, sizes: np.ndarray, split: Callable[[int], tuple[int, int]],
               percent: int = PERCENT) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each set its signatures: of whole segments, and of segments less one shingle.

    ``split`` gives the ``segments`` of a band. A signature is odd if its band is.

    A segment's signature is a sum over its shingles, so leaving one out is a subtraction.
    """
    edges = band_edges(percent)
    found = []
    for own, size in zip(np.split(hashes, np.cumsum(sizes)[:-1]), sizes):
        whole, less = [], []
        band = int(np.searchsorted(edges, size, "right"))
        for b in {band, max(band - 1, 0)} if size else ():
            exact, loose = split(b)
            segment = (_mixed(own, 1) % np.uint64(exact + loose)).astype(np.int64)
            part = _mixed(own, 2)
            total = np.zeros(exact + loose, np.uint64)
            np.add.at(total, segment, part)
            name = np.arange(exact + loose, dtype=np.uint64) + np.uint64(b << 32)
            whole.append(_mixed(_mixed(total) + name) & ~np.uint64(1) | np.uint64(b % 2))
            if loose:
                inside = segment < loose
                less.append(_mixed(_mixed(total[segment[inside]] - part[inside]) + name[segment[inside]]) & ~np.uint64(1) | np.uint64(b % 2))
        found.append((np.concatenate([*whole, np.empty(0, np.uint64)]), np.concatenate([*less, np.empty(0, np.uint64)])))
    return found


def leading_shingles(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The lowest hashes of each set, in the form of ``signatures``.

    Of n shingles a near copy lacks at most those beyond ``percent``. With a
    ``LEADING``-th more than that, the first common shingles lead both sets.
    """
    none = np.empty(0, np.uint64)
    return [(own[:size + -(-size // LEADING) - -(-size * percent // 100)], none)
            for own, size in zip(np.split(hashes, np.cumsum(sizes)[:-1]), sizes)]


SKETCH = pa.schema({"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.binary(),
                    "whole": pa.list_(pa.int64()), "less": pa.list_(pa.int64())})


def _sketch(shingle: int, sign: Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch["doc_id"], 0
            for texts in steps(one_by_one(batch["text"])):
                hashes, sizes = shingle_sets(texts, shingle)
                found = sign(hashes, sizes)
                ends = np.cumsum(sizes)
                sums = [np.append(np.uint64(0), np.cumsum(_mixed(hashes, k))) for k in (1, 2)]
                keys = np.stack([s[ends] - s[ends - sizes] for s in sums], 1)
                yield pa.RecordBatch.from_arrays([
                    ids[done:done + len(texts)], pa.array(sizes), pa.array([k.tobytes() for k in keys]),
                    *(pa.array([f[i].view(np.int64) for f in found], pa.list_(pa.int64())) for i in (0, 1))], schema=SKETCH)
                done += len(texts)

    return work


def linked(hashes: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Which of some sets link, as a square of booleans."""
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    shingle, times = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    common = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[common] = np.arange(len(common))
    column = place[shingle]
    both = np.zeros((count, count))
    order = np.argsort(column, kind="stable")
    for start in range(0, len(common), 4096):
        rows = order[slice(*np.searchsorted(column, [start, start + 4096], sorter=order))]
        table = np.zeros((count, min(4096, len(common) - start)), np.float32)
        table[owner[rows], column[rows] - start] = 1
        both += table @ table.T
    return (100 * both >= percent * (sizes[:, None] + sizes - both)) & (both > 0)


def _first_links(ids: np.ndarray, link: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each document a link to the smallest id that it reaches."""
    waiting = np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if not waiting[start]:
            continue
        waiting[start], edge = False, [start]
        while len(edge):
            edge = np.flatnonzero(link[edge].any(0) & waiting)
            waiting[edge] = False
            yield from ((int(ids[start]), int(i)) for i in ids[edge])


def _compare(batch: pd.DataFrame, shingle: int, percent: int) -> pd.DataFrame:
    """Links within each cluster of a batch."""
    found = []
    for _, own in batch.groupby(["cluster", "block", "other"], sort=False):
        parts = [shingle_sets(texts, shingle) for texts in steps(own["text"])]
        hashes, sizes = (np.concatenate(x) for x in zip(*parts))
        found += _first_links(own["doc_id"].to_numpy(), linked(hashes, sizes, percent))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def with_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` of the sets of which other sets have as many leading shingles as a near copy would."""
    rows = sets.select("doc_id", "n_shingles", F.explode("whole").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("shingle")
    # A near copy may be smaller and then has fewer leading shingles.
    least = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) / LEADING)
    return (rows.join(shared, "shingle").groupBy("doc_id", "n_shingles").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least).select("doc_id", "n_shingles").distinct())


def _size_band(n_shingles: str, percent: int) -> Column:
    """The band of set sizes, as in ``band_edge``. Small numbers: even the largest texts give some 150 bands."""
    return F.size(F.filter(F.lit(band_edges(percent).tolist()), lambda edge: edge <= F.col(n_shingles))).cast("long")


def all_signatures(sets: DataFrame) -> DataFrame:
    """``doc_id, signature, whole``: every signature of every set."""
    return sets.select("doc_id", F.explode("whole").alias("signature"), F.lit(True).alias("whole")).unionAll(
        sets.select("doc_id", F.explode("less").alias("signature"), F.lit(False).alias("whole")))


def rarest_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, signature, whole``: of each set the signatures that the fewest sets have.

    Linked sets agree in all but so many segments as they have differences. If each
    keeps one more than that, the rarest first, both keep the rarest on which they
    agree. Passages that many texts contain make common signatures, which go unless a
    text consists of little else; they would tie unlike texts together.
    """
    # In two steps, so that the band is found once for each set.
    banded = sets.select("doc_id", _size_band("n_shingles", percent).alias("band"), "whole")
    rows = banded.select("doc_id", "band", F.explode("whole").alias("signature"))
    shared = rows.groupBy("signature").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    own = Window.partitionBy("doc_id", "band")
    most = F.lit([differences(band, percent) for band in range(len(band_edges(percent)) + 1)])
    of_band = F.col("band") - F.pmod(F.col("band") - F.col("signature"), F.lit(2))
    ranked = (rows.join(shared, "signature").withColumn("band", of_band)
              .withColumn("alone", SPREAD * (most[F.col("band").cast("int")] + 1) - F.count("*").over(own))
              .withColumn("place", F.row_number().over(own.orderBy("n", "signature"))))
    return ranked.where(F.col("alone") + F.col("place") <= most[F.col("band").cast("int")] + 1).select("doc_id", "signature", F.lit(True).alias("whole"))


def candidate_clusters(rows: DataFrame) -> DataFrame:
    """``id, component``: sets joined by signatures. Each signature ties its sets to the smallest one."""
    first = (rows.groupBy("signature").agg(F.count("*").alias("n"), F.min(F.when(F.col("whole"), F.col("doc_id"))).alias("first"))
             .where((F.col("n") > 1) & F.col("first").isNotNull()).select("signature", "first"))
    return connected_components(rows.join(first, "signature").select(F.col("first").alias("a"), F.col("doc_id").alias("b")), "candidates")


def comparisons(clusters: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Which documents meet: ``id, n_shingles, cluster, block, other``, and those with equal last three do.

    A cluster of up to ``BLOCK`` documents meets as a whole. A larger one is dealt into
    blocks by size, as linked sets lie in one band or in neighbouring ones, and each
    document meets its own block and all others of these bands.
    """
    crowd = clusters.groupBy("component").agg(F.count("*").alias("n"))
    placed = (clusters.join(crowd, "component").join(sizes, clusters["id"] == sizes["doc_id"])
              .select("id", "n_shingles", F.col("component").alias("cluster"),
                      F.when(F.col("n") > BLOCK, _size_band("n_shingles", percent)).otherwise(0).alias("band")))
    blocks = placed.groupBy("cluster", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    near = F.explode(F.array(*[F.col("band") + k for k in (-1, 0, 1)]))

    def block(band: str | Column, number: Column) -> Column:
        return F.shiftleft(band, 32) + number

    dealt = (placed.join(blocks, ["cluster", "band"])
             .select("id", "n_shingles", "cluster", block("band", F.pmod(F.xxhash64("id"), "blocks")).alias("mine"), near.alias("band"))
             .join(blocks, ["cluster", "band"])
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("with", block("band", F.col("with"))))
    return dealt.select("id", "n_shingles", "cluster", F.least("mine", "with").alias("block"), F.greatest("mine", "with").alias("other"))


def compared_links(docs: DataFrame, clusters: DataFrame, sizes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``a, b``: enough of the links in candidate clusters to connect all documents that links connect."""
    work = staged(comparisons(clusters, sizes, percent), "comparisons")
    calls = (work.agg(F.sum("n_shingles")).first()[0] or 0) // CALL_SHINGLES + 1
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # Clusters grow with the corpus, so they are not to be broadcast at any size.
    return (texts.join(work.hint("merge"), texts["doc_id"] == work["id"])
            .select(F.pmod(F.xxhash64("cluster", "block", "other"), F.lit(calls)).alias("call"), "cluster", "block", "other", "doc_id", "text")
            .groupBy("call").applyInPandas(lambda batch: _compare(batch, shingle, percent), "a long, b long"))


def near_copy_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link if their sets of runs of ``shingle`` words have a Jaccard
    similarity of ``percent`` hundredths or more. ``component_id`` is the smallest
    id that links lead to, the document's own if there is none. A text with fewer
    words than a shingle is one shingle; without words it has none and links to
    nothing. Rows without an id get no component and link nothing; ids should be
    unique, and rows that share one are linked.
    """
    # The sketches of all sets take much more room than the groups, which the caller may use for long.
    return staged_alone(lambda: _groups(docs, shingle, percent), "near-copy-groups")


def _groups(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def sketched(some: DataFrame, name: str, sign: Callable) -> DataFrame:
        return staged(some.mapInArrow(_sketch(shingle, sign), "doc_id long, n_shingles long, set_key binary, whole array<long>, less array<long>"), name)

    def signed(some: DataFrame, split: Callable[[int], tuple[int, int]]) -> DataFrame:
        return sketched(some, "shingles", lambda hashes, sizes: signatures(hashes, sizes, split, percent))

    def one_of_each(some: DataFrame) -> DataFrame:
        return some.join(firsts.select(F.col("first").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")

    few = percent < PERCENT
    sketch = (sketched(rows, "leading-shingles", lambda hashes, sizes: leading_shingles(hashes, sizes, percent)) if few
              else signed(rows, partial(segments, documents=docs.count(), percent=percent)))
    known = sketch.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    firsts = staged(known.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles")), "distinct-sets")
    if few:
        likely = staged(with_shared_shingles(one_of_each(known), percent), "likely-copies")
        rows = staged(rows.join(likely.hint("merge"), "doc_id", "left_semi"), "likely-texts")
        sets = one_of_each(signed(rows, lambda band: (SPREAD * (differences(band, percent) + 1), 0)))
        signed_sets = staged(rarest_signatures(sets, percent), "rarest-signatures")
    else:
        signed_sets = all_signatures(one_of_each(known))
    clusters = staged(candidate_clusters(signed_sets), "clusters")
    sizes = firsts.groupBy(F.col("first").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"))
    groups = staged(connected_components(compared_links(rows, clusters, sizes, shingle, percent), "near-copies"), "groups")
    named = (firsts.join(groups, firsts["first"] == groups["id"], "left")
             .select("set_key", F.coalesce("component", "first").alias("component_id")))
    return (sketch.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id"))
                                                   .otherwise(F.col("doc_id"))).alias("component_id")))

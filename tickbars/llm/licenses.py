"""Find licence notices in texts.

Windows of neighbouring five-word shingles are reduced to a few minima, one for
each band. A window that has a minimum in common with a window of a notice marks
a place where the notice may stand, and there the notice's shingles are counted
exactly. Everything is array functions on one row, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.license_texts import LICENSES

SHINGLE = 5
#: A shingle is in two windows of two and misses both minima of a band in one case of three:
#: with six bands even a notice of one shingle is met in 998 of 1000 cases, longer ones nearly always.
BANDS = 6
CONTAINED = 0.8


def with_shingles(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``s``: hashes of all runs of five words, lower-cased and without punctuation."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rows = rows.withColumn("words", words)
    # Shifted copies side by side: a lambda that looked into the words would split the text for every run.
    runs = F.greatest(F.size("words") - SHINGLE + 1, F.lit(0))
    side_by_side = F.arrays_zip(*(F.slice("words", k + 1, runs).alias(f"w{k}") for k in range(SHINGLE)))
    return rows.withColumn("s", F.transform(side_by_side, lambda run: F.xxhash64(run))).drop("text", "words")


def _ranks(shingle: Column) -> Column:
    """The shingle's rank in each band."""
    return F.array(*(F.xxhash64(shingle, F.lit(band)) for band in range(BANDS)))


def _notices(docs: DataFrame, texts: dict[str, list[str]]) -> tuple[list[tuple[str, list[int]]], list[list[int]]]:
    """Each notice's name and shingles, and for each band all minima that windows of notices can have."""
    rows = docs.sparkSession.createDataFrame([(n, t) for n, own in texts.items() for t in own], "name string, text string")
    known = with_shingles(rows).select("name", "s", F.transform("s", _ranks).alias("r")).where(F.size("s") > 0).collect()
    # At a notice's edge the window's other shingle is not the notice's, so each rank can also be the minimum by itself.
    minima = [sorted({min(x[band], y[band]) for n in known for x, y in zip(n.r, n.r[1:])} | {x[band] for n in known for x in n.r})
              for band in range(BANDS)]
    return [(n.name, list(dict.fromkeys(n.s))) for n in known], minima


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = LICENSES) -> DataFrame:
    """The licences each text names: ``doc_id, licenses, n_licenses``.

    ``licenses`` is a sorted list of names from ``notices`` (name to wordings of
    five words or more). A notice counts if four fifths of its shingles stand in
    a stretch of twice its length. One row per input row; null, empty and
    shorter texts have no licence.
    """
    known, minima = _notices(docs, notices)
    hashed = with_shingles(docs.select("doc_id", "text")).withColumn("r", F.transform("s", _ranks))

    def met(pair: Column) -> Column:
        return reduce(or_, (F.least(pair["a"][band], pair["b"][band]).isin(minima[band]) for band in range(BANDS)))

    following = F.concat(F.slice("r", 2, F.greatest(F.size("r"), F.lit(1))), F.slice("r", -1, 1))
    pairs = F.when(F.size("r") > 0, F.zip_with("r", following, lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    places = F.filter(F.transform(pairs, lambda pair, i: F.when(met(pair), i + 1)), lambda i: i.isNotNull())
    marked = hashed.select("doc_id", "s", F.coalesce(places, F.array().cast("array<int>")).alias("places"))

    def stands(own: list[int]) -> Column:
        notice, size = F.array(*map(F.lit, own)), len(own)
        return F.exists("places", lambda i: F.size(F.array_intersect(
            F.slice("s", F.greatest(i - size + 1, F.lit(1)), 2 * size), notice)) >= CONTAINED * size)

    found = F.array(*(F.when(stands(own), F.lit(name)) for name, own in known))
    licenses = F.when(F.size("places") > 0, F.array_sort(F.array_distinct(F.array_compact(found)))).otherwise(
        F.array().cast("array<string>"))
    return marked.select("doc_id", licenses.alias("licenses")).withColumn("n_licenses", F.size("licenses").cast("long"))

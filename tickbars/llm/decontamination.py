"""Find benchmark passages in training text with a positional inverted index.

The index is a table of segments. A segment covers some whole documents and holds
their terms and, for each term, the positions at which it stands. A phrase is
looked up from its rarest term: its positions, moved by the term's offset in the
phrase, are intersected with those of the next rarest term until none or all
terms are left. Each segment answers for its own documents, so that searching
needs no shuffle, and one index serves any number of benchmarks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import staged
from tickbars.llm.texts import WORDS, one_by_one, steps

#: Bytes of text in a segment of the index, which lists each of its words once.
SEGMENT_BYTES = 2_000_000
#: Characters of benchmark text that one search carries to every task; longer benchmarks take several.
BLOCK_CHARS = 8_000_000
INDEX = "doc_ids array<long>, sizes array<long>, terms binary, counts binary, postings binary"
HITS = "hits array<struct<item:string, first:int, last:int, near:boolean>>"


def _segment(ids: list[int | None], texts: list[bytes]) -> dict:
    """Index some documents. Between documents one position is left out, so no phrase spans two."""
    by_doc = [t.translate(WORDS).split() for t in texts]
    sizes = np.array([len(w) for w in by_doc], np.int64)
    words = np.empty(int(sizes.sum()), object)
    words[:] = [w for doc in by_doc for w in doc]
    codes, terms = pd.factorize(words)
    positions = np.arange(len(words)) + np.repeat(np.arange(len(by_doc)), sizes)
    postings = positions[np.argsort(codes, kind="stable")]
    # Differences are small numbers, which compress well.
    return {"doc_ids": ids, "sizes": sizes.tolist(), "terms": b" ".join(terms),
            "counts": np.bincount(codes, minlength=len(terms)).astype(np.int32).tobytes(),
            "postings": np.diff(postings, prepend=0).astype(np.int32).tobytes()}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch["doc_id"].to_pylist(), 0
        for texts in steps(one_by_one(batch["text"]), SEGMENT_BYTES):
            row = _segment(ids[done:done + len(texts)], texts)
            done += len(texts)
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema({
                "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
                "terms": pa.binary(), "counts": pa.binary(), "postings": pa.binary()}))


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of every word of ``doc_id, text`` rows, stored in the shared folder."""
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return staged(rows.mapInArrow(_index, INDEX), "word-index")


class Segment:
    """The postings of one segment of the index."""

    def __init__(self, sizes: list[int], terms: bytes, counts: bytes, postings: bytes):
        #: Where each document ends; the next one starts behind that position.
        self.borders = np.cumsum(np.array(sizes, np.int64) + 1) - 1
        self.term = {t: i for i, t in enumerate(terms.split(b" "))} if terms else {}
        self.counts = np.frombuffer(counts, np.int32)
        self.ends = np.cumsum(self.counts, dtype=np.int64)
        self.positions = np.cumsum(np.frombuffer(postings, np.int32), dtype=np.int64)

    def of(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term] - self.counts[term]:self.ends[term]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Where the terms stand one after another."""
        found = None
        for offset in np.argsort(self.counts[terms], kind="stable"):
            starts = self.of(terms[offset]) - offset
            found = starts if found is None else found[_holds(starts, found)]
            if not len(found):
                break
        return found

    def near(self, terms: np.ndarray, within: int) -> np.ndarray:
        """Places of the rarest term that have all others in the same document, at most ``within`` positions away."""
        terms = terms[np.argsort(self.counts[terms], kind="stable")]
        found = self.of(terms[0])
        doc = np.searchsorted(self.borders, found)
        low = np.maximum(found - within, np.append(-1, self.borders)[doc])
        high = np.minimum(found + within, self.borders[doc])
        for term in terms[1:]:
            if not len(found):
                break
            own = self.of(term)
            there = np.searchsorted(own, low) < np.searchsorted(own, high, "right")
            found, low, high = found[there], low[there], high[there]
        return found


def _holds(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return ordered[at] == wanted


def search_segment(segment: Segment, items: dict[str, list[bytes]], window: int) -> list[dict]:
    """Spans of positions that repeat ``window`` words of an item, and places that gather all of its words."""
    hits = []
    for item, words in items.items():
        terms = np.array([segment.term.get(w, -1) for w in words])
        size = min(window, len(terms))
        whole = np.lib.stride_tricks.sliding_window_view(terms, size)
        starts = [segment.phrase(w) for w in np.unique(whole[(whole >= 0).all(1)], axis=0)]
        starts = np.unique(np.concatenate([*starts, np.empty(0, np.int64)]))
        if len(starts):
            new = np.flatnonzero(np.diff(starts, prepend=-window - 1) > size)
            lasts = np.append(starts[new[1:] - 1], starts[-1]) + size
            hits += [{"item": item, "first": int(a), "last": int(b), "near": False} for a, b in zip(starts[new], lasts)]
        if (terms >= 0).all():
            hits += [{"item": item, "first": int(p), "last": int(p), "near": True}
                     for p in segment.near(np.unique(terms), len(terms))]
    return hits


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[dict[str, list[bytes]]]:
    """The items' words, in blocks of bounded size. Items without words are left out."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).select(
            F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
        block: dict[str, list[bytes]] = {}
        for item, text in rows:
            if words := bytes(text or b"").translate(WORDS).split():
                while str(item) in block and block[str(item)] != words:
                    item = f"{item} "  # another text under the same id
                block[str(item)] = words
        if block:
            yield block


def search_index(index: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Adds to each segment the ``hits`` of all ``item_id, text`` rows of the benchmark."""
    found = index.withColumn("hits", F.array().cast(HITS.removeprefix("hits ")))
    for block in _benchmark_blocks(benchmark):
        shared = index.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [old + search_segment(Segment(*parts), shared.value, window) for old, *parts in zip(
                    *(batch[c].to_pylist() for c in ("hits", "sizes", "terms", "counts", "postings")))]
                at = batch.schema.get_field_index("hits")
                yield batch.set_column(at, batch.schema.field(at), pa.array(hits, batch.schema.field(at).type))

        found = found.mapInArrow(search, f"{INDEX}, {HITS}")
    return found


def document_hits(ids: list[int | None], sizes: list[int], hits: list[dict]) -> dict:
    """Per document of a segment: words, words hit, items found as phrases and items found scattered."""
    sizes = np.array(sizes, np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    edges = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)
    items = [set() for _ in ids]
    near = [set() for _ in ids]
    for hit in hits:
        doc = int(np.searchsorted(starts, hit["first"], "right")) - 1
        (near if hit["near"] else items)[doc].add(hit["item"].rstrip())
        if not hit["near"]:
            edges[hit["first"]] += 1
            edges[hit["last"]] -= 1
    hit_before = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    return {"doc_id": ids, "n_words": sizes, "n_hit": hit_before[starts + sizes] - hit_before[starts],
            "items": [sorted(x) for x in items], "near_items": [sorted(x - y) for x, y in zip(near, items)]}


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, sizes, hits in zip(*(batch[c].to_pylist() for c in ("doc_ids", "sizes", "hits"))):
            found = document_hits(ids, sizes, hits)
            digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in found["items"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(found["doc_id"], pa.int64()), "n_words": found["n_words"], "n_hit": found["n_hit"],
                "items": pa.array(found["items"], pa.list_(pa.string())),
                "near_items": pa.array(found["near_items"], pa.list_(pa.string())), "items_sha256": digests})


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """How much of every document repeats benchmark items.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Words are
    lower-cased runs of ASCII letters and digits and of all other characters. A
    document word is hit if it lies in ``window`` consecutive words of an item (in
    a whole item, if that is shorter). Returns one row per document row:
    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items,
    near_items``. ``items`` are those found as phrases; ``near_items`` only have
    all of their words close together. A document is contaminated if at least a
    twentieth of its words are hit. Null texts have no words; items with a null
    id count as ``None``.
    """
    found = search_index(build_index(docs), benchmark, window).select("doc_ids", "sizes", "hits")
    rows = found.mapInArrow(_summary, "doc_id long, n_words long, n_hit long, items array<string>, "
                                      "near_items array<string>, items_sha256 string")
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
                       ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                       "items", "near_items")

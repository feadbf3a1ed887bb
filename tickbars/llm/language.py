"""Language identification by prediction by partial matching.

For every language a byte context tree counts which byte follows which one or
two bytes. A byte never seen after its context costs an escape and is then
predicted from the next shorter context. The counts are frozen after training;
a text belongs to the language whose tree encodes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import held_out, one_by_one, steps

UNKNOWN = "und"
#: Letters in one case, one symbol for all other ASCII, and every byte of non-ASCII characters.
SYMBOL = np.array([b - 127 + 26 if b >= 128 else b - 96 if 97 <= b < 123 else b - 64 if 65 <= b < 91 else 0
                   for b in range(256)], np.int32)
N_SYMBOLS = int(SYMBOL.max()) + 1
#: Bytes of text scored at a time; each takes some 30 bytes of arrays.
STEP = 250_000


def _trigrams(texts: list[bytes], symbol: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for each byte with the two before it, and where each text starts and ends among them.

    Texts are set apart by two spaces, so none is predicted from another.
    """
    codes = symbol[np.frombuffer(b"  " + b"  ".join(texts), np.uint8)]
    ends = np.cumsum([len(t) + 2 for t in texts]) - 2
    starts = ends - [len(t) for t in texts]
    return (codes[:-2] * size + codes[1:-1]) * size + codes[2:], np.stack([starts, ends], 1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of each language with their counts; only those seen are held."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            own = batch["text"].filter(pc.equal(batch["lang"], lang))
            for texts in steps(one_by_one(own), STEP):
                codes, spans = _trigrams(texts, SYMBOL, N_SYMBOLS)
                between = spans[:-1, 1]
                seen, n = np.unique(np.delete(codes, np.append(between, between + 1)), return_counts=True)
                if lang in counts:
                    before, total = counts[lang]
                    seen, place = np.unique(np.append(before, seen), return_inverse=True)
                    n = np.bincount(place, np.append(total, n)).astype(np.int64)
                counts[lang] = seen, n
    for lang, (seen, n) in counts.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "code": seen.astype(np.int64), "n": n})


def learn_counts(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Trigram codes and their counts for each language in ``docs``.

    Counts every labelled document that is not held out, so that rare languages
    are learnt too. What reaches the driver is bounded by the alphabet, not by the text.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counted = (labelled.select("lang", F.col("text").cast("binary").alias("text"))
               .mapInArrow(_count_trigrams, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    return {lang: (own["code"].to_numpy(), own["n"].to_numpy()) for lang, own in sorted(counted.groupby("lang"))}


class ContextTrees:
    """Code lengths in bits of every byte after every two bytes, by language."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        codes = np.unique(np.concatenate([c for c, _ in counts.values()]))
        seen = np.union1d(codes % N_SYMBOLS, [0])  # bytes that no language has share one symbol
        place = np.full(N_SYMBOLS, len(seen), np.int32)
        place[seen] = np.arange(len(seen))
        self.size, self.symbol = len(seen) + 1, place[SYMBOL]
        self.bits = []
        for lang in self.languages:
            code, n = counts[lang]
            dense = np.zeros([self.size] * 3)
            np.add.at(dense, (place[code // N_SYMBOLS ** 2], place[code // N_SYMBOLS % N_SYMBOLS],
                              place[code % N_SYMBOLS]), n)
            self.bits.append(self._bits(dense).ravel())

    def _bits(self, counts: np.ndarray) -> np.ndarray:
        """Code lengths from the longest context down, escaping where a byte has not been seen."""
        if counts.ndim > 1:
            shorter = self._bits(counts.sum(0))
        else:
            shorter = np.full(self.size, np.log2(self.size))
        total = counts.sum(-1, keepdims=True)
        distinct = (counts > 0).sum(-1, keepdims=True)
        both = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, np.log2(both) - np.log2(np.maximum(distinct, 1)), 0)
        return np.where(counts > 0, np.log2(both) - np.log2(np.maximum(counts, 1)), escape + shorter)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        codes, spans = _trigrams(texts, self.symbol, self.size)
        full = spans[:, 1] > spans[:, 0]
        lengths = np.zeros((len(texts), len(self.languages)))
        if full.any():
            edges = np.append(spans[full].ravel(), 0)[:-1]
            for k, bits in enumerate(self.bits):
                cost = np.append(bits[codes], 0)
                lengths[full, k] = np.add.reduceat(cost, edges)[::2]
        return lengths


def with_languages(docs: DataFrame) -> DataFrame:
    """Adds ``has_letter, lang_pred, score`` to every row of ``docs``, as ``identify_languages`` predicts them."""
    counts = learn_counts(docs)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not counts:
        return docs.withColumns({"has_letter": has_letter, "lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = ContextTrees(shared.value)
        languages = np.array(trees.languages, object)
        for batch in batches:
            best, score = [], []
            for texts in steps(one_by_one(batch), STEP):
                bits = trees.code_lengths(texts)
                best.append(bits.argmin(1))
                score.append(1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1))
            yield pa.StructArray.from_arrays([pa.array(languages[np.concatenate(best)], pa.string()),
                                              pa.array(np.concatenate(score).round(6))], ["lang", "score"])

    judged = docs.withColumns({"has_letter": has_letter, "_p": predict(F.col("text").cast("binary"))})
    return judged.withColumns({
        "lang_pred": F.when(F.col("has_letter"), F.col("_p.lang")).otherwise(UNKNOWN),
        "score": F.when(F.col("has_letter"), F.col("_p.score")).otherwise(0.0)}).drop("_p")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every text: ``doc_id, held_out, lang_pred, score``.

    Learns from ``text`` and ``lang`` of all rows that are not held out;
    predictions see the text alone. ``score`` is the share of the winning language
    in the texts' likelihood. Texts that are null or have no letter are ``und``
    with score 0, and so is everything if no row has a language to learn from.
    One row per input row.
    """
    return with_languages(docs.select("doc_id", "text", "lang")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

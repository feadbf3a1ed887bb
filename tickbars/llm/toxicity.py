"""Toxicity scores from positive and unlabelled text.

Only confirmed toxic documents and plain, unlabelled text are needed to train.
The classifier minimises an estimate of the risk that corrects for the share of
toxic documents hidden in the unlabelled text; the estimated risk of the clean
part is kept from turning negative, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import WORDS, held_out, sampled

BUCKETS = 1 << 18


def word_buckets(text: bytes) -> np.ndarray:
    """Hash buckets of the distinct words of a text."""
    return np.unique(np.fromiter((crc32(w) % BUCKETS for w in set(text.translate(WORDS).split())), np.int32))


def _buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([word_buckets(t or b"") for t in texts])


class Rows:
    """Documents as lists of features, for products with a weight vector and back."""

    def __init__(self, lists: list[np.ndarray], place: np.ndarray):
        kept = [place[x] for x in lists]
        kept = [x[x >= 0] for x in kept]
        self.features = np.concatenate([*kept, np.empty(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(kept)), [len(x) for x in kept])
        self.n = len(kept)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, weights[self.features], self.n) + bias

    def gradient(self, by_row: np.ndarray, n_weights: int) -> np.ndarray:
        """By weight, and last by bias; ``by_row`` is averaged over the documents."""
        own = np.bincount(self.features, by_row[self.row], n_weights)
        return np.append(own, by_row.sum()) / self.n


def telling_features(toxic: list[np.ndarray], other: list[np.ndarray], most: int) -> np.ndarray:
    """The buckets whose share of toxic documents stands out most from unlabelled ones."""
    p = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    u = np.bincount(np.concatenate([*other, np.empty(0, np.int32)]).astype(np.int64), minlength=BUCKETS)
    expected = (p + u) * len(toxic) / (len(toxic) + len(other))
    excess = (p - expected) / np.sqrt(expected + 1)
    order = np.argsort(-excess, kind="stable")[:most]
    return order[excess[order] > 2]


def train(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, features: int = 4096,
          rounds: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights by bucket and a bias that minimise the non-negative risk estimate with logistic loss."""
    chosen = telling_features(toxic, other, features)
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    positive, unlabelled = Rows(toxic, place), Rows(other, place)
    n = len(chosen)
    theta, first, second = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    theta[n] = np.log(prior / (1 - prior))
    for t in range(1, rounds + 1):
        p, u = (x.scores(theta[:n], theta[n]) for x in (positive, unlabelled))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        sigma_p, sigma_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        clean = unlabelled.gradient(sigma_u, n) - prior * positive.gradient(sigma_p, n)
        step = prior * positive.gradient(sigma_p - 1, n) + clean if clean_risk >= 0 else -clean
        step[:n] += decay * theta[:n]
        first, second = 0.9 * first + 0.1 * step, 0.999 * second + 0.001 * step ** 2
        theta -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[chosen] = theta[:n]
    return weights, float(theta[n])


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[np.ndarray, float]:
    """Train on about ``sample_rows`` toxic and as many unlabelled documents at most.

    Labels of held-out documents are never read. The share of toxic documents is
    taken from the labelled rows. Without a toxic label every score is 0.
    """
    doc_id = F.col("doc_id")
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(doc_id)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    open_docs = docs.where(~held_out(doc_id)).select("doc_id", "text")
    rows = open_docs.select("doc_id").count()
    if not n_toxic or not rows:
        return np.zeros(BUCKETS), -50.0
    # At most about sample_rows ids, whatever the size of the labels: small enough to broadcast.
    toxic = known.where((F.col("toxic") == 1) & sampled(doc_id, min(1.0, sample_rows / n_toxic))).select("doc_id", "toxic")
    chosen = (open_docs.join(F.broadcast(toxic), "doc_id", "left")
              .where(F.col("toxic").isNotNull() | sampled(doc_id, min(1.0, sample_rows / rows)))
              .select(F.col("toxic").isNotNull().alias("toxic"), sampled(doc_id, min(1.0, sample_rows / rows)).alias("plain"),
                      F.pandas_udf(_buckets, "array<int>")(F.col("text").cast("binary")).alias("words")).toPandas())
    prior = min(max(n_toxic / n_known, 1e-3), 0.9)
    positive = [np.asarray(x, np.int64) for x in chosen["words"][chosen["toxic"]]]
    if not positive:
        return np.zeros(BUCKETS), -50.0
    return train(positive, [np.asarray(x, np.int64) for x in chosen["words"][chosen["plain"]]], prior)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, threshold: float = 0.7) -> DataFrame:
    """Score every text: ``doc_id, held_out, score, predicted``.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (0, 1 or
    null). One row per document row; a null text scores as an empty one.
    """
    weights, bias = learn(docs, labels, sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast((weights, bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for texts in batches:
            total = np.array([weights[word_buckets(t or b"")].sum() + bias for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(F.col("text").cast("binary")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))

"""Find runs in which a text repeats the same words over and over.

Inside a run of period q, word i equals word i + q. Short periods are found by
comparing the text with itself at each lag. For longer ones every power of two is a
scale, for periods from there to its double. At a scale, stretches of words are
hashed, and the smallest hash of every window is kept as its minimizer. In a run
the minimizers repeat at the distance of the period, so neighbouring minimizers of
equal value give the period and a place from which the run is extended both ways.
That finds every run of four periods or more, as it holds each minimizer twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import steps, word_codes, words

#: A run has at least so many periods, and so many words.
PERIODS, WORDS_IN_RUN = 4, 6
#: Periods below this are found by comparing at each lag. A power of two.
FIRST_SCALE = 8
#: Bytes of text searched at a time; each takes some 20 bytes of arrays.
STEP = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    x = (left ^ (left >> np.uint64(31))) * _ODD + right
    return (x ^ (x >> np.uint64(29))) * _ODD


def _window(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.resize(values, -(-len(values) // width) * width).reshape(-1, width)
    blocks.flat[len(values):] = values[-1]
    to_end = best.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    from_start = best.accumulate(blocks, 1).ravel()
    return best(to_end[:count], from_start[width - 1:width - 1 + count])


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the smallest of some window of ``width`` values."""
    lowest = _window(values, width, np.minimum)
    around = np.concatenate([np.full(width - 1, lowest[0]), lowest, np.full(width - 1, lowest[-1])])
    return np.flatnonzero(values == _window(around, width, np.maximum))


def _reach(codes: np.ndarray, place: int, lag: int, step: int) -> int:
    """How far words from ``place`` on, forwards or backwards, equal those ``lag`` later."""
    size, found = 32, 0
    while True:
        start = place + step * found
        if step > 0:
            same = codes[start:start + size][:max(len(codes) - lag - start, 0)] == codes[start + lag:start + lag + size]
        else:
            low = max(start - size + 1, 0)
            same = (codes[low:start + 1] == codes[low + lag:start + lag + 1])[::-1]
        if not same.all() or len(same) < size:
            return found + (int(same.argmin()) if not same.all() else len(same))
        found, size = found + size, size * 2


def _seeds(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and lags at which runs of longer periods can be extended, at least one for each run."""
    width, hashes = FIRST_SCALE, codes
    for k in range(FIRST_SCALE.bit_length() - 1):
        hashes = _joined(hashes[:-1 << k], hashes[1 << k:])
    while len(codes) >= PERIODS * width:
        # Of twice the width, so that no two are equal within one period.
        hashes = _joined(hashes[:-width], hashes[width:])
        kept = minimizers(hashes, width)
        kept = kept[np.argsort(hashes[kept], kind="stable")]
        lag = np.diff(kept)
        near = (lag >= width) & (lag < 2 * width) & (hashes[kept[1:]] == hashes[kept[:-1]])
        place, lag = kept[:-1][near], lag[near]
        order = np.lexsort([place, lag])
        yield from zip(place[order].tolist(), lag[order].tolist())
        width *= 2


def find_runs(codes: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of codes, by start and period.

    A run is a stretch with smallest period q, at least ``PERIODS`` times q and
    ``WORDS_IN_RUN`` long, that no neighbour extends with the same period.
    """
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, min(FIRST_SCALE, len(codes) // PERIODS + 1)):
        same = np.concatenate([[False], codes[:-lag] == codes[lag:], [False]])
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - start + lag >= max(WORDS_IN_RUN, PERIODS * lag)
        found.append(np.stack([start, end - start + lag, np.full(len(start), lag)], 1)[long])
    last, reached = 0, 0
    for place, lag in _seeds(codes):
        if lag == last and place < reached:
            continue  # in the run extended last
        start = place + 1 - _reach(codes, place, lag, -1)
        last, reached = lag, place + _reach(codes, place, lag, 1)
        if reached - start + lag >= max(WORDS_IN_RUN, PERIODS * lag):
            found.append(np.array([[start, reached - start + lag, lag]]))
    runs = np.concatenate(found)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    # A stretch found with several periods has the smallest.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[:len(runs)]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def repeated_words(runs: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run behind its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def _collapsed(text: bytes, dropped: np.ndarray) -> bytes:
    """The words of a text that aren't dropped, one space apart."""
    kept = compress(words(text), (~dropped).tolist()) if dropped.any() else words(text)
    return b" ".join(b" ".join(some) for some in batched(kept, 4096))


def _search(texts: list[bytes]) -> Iterator[tuple[int, list[dict], bytes]]:
    codes, ends = word_codes(texts)
    # Each text ends with a code of its own, so that no run crosses from one to the next.
    codes[ends] = _joined(np.arange(len(ends), dtype=np.uint64), codes[ends])
    runs = find_runs(codes)
    dropped = repeated_words(runs, len(codes))
    starts = np.append(0, ends + 1)
    parts = np.searchsorted(runs[:, 0], starts)
    for text, start, end, a, b in zip(texts, starts, ends, parts, parts[1:]):
        own = [{"start": s - int(start), "length": n, "period": q} for s, n, q in runs[a:b].tolist()]
        yield int(end - start), own, _collapsed(text, dropped[start:end])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start, length, period``, counted in words from 0, by start and
    period. ``collapsed`` is the text, in bytes, with only the first period of each run
    and its words one space apart. Words are compared exactly as written. A text that
    is null or empty has no words and no runs. A repeated row gives a repeated
    result, a null id stays null, and other columns aren't read.
    """
    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for texts in steps(batch, STEP) for row in _search(texts)]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.select("doc_id", search(F.col("text").cast("binary")).alias("_s")).select("doc_id", "_s.*")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the run with most periods, and digests of all runs and the collapsed text.

    Among runs with equally many periods the one that starts first counts, then the
    one with the smaller period. Without runs its four columns are null.
    """
    def rank(run: Column) -> Column:
        return F.struct((run["length"] / run["period"]).alias("periods"), -run["start"], -run["period"], run.alias("run"))

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (find_periodic_runs(docs).withColumn("most", F.array_max(F.transform("runs", rank))["run"])
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))

"""Quality rules for documents and for the hosts they come from.

Every document is measured and judged by rules of its own. The rule failures of
each host are then added up, and the host's failure rate is shrunk towards the
rate of all hosts with a beta prior fitted to them, so that a few bad documents
do not condemn a small host. Documents of a rejected host are dropped too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import staged

#: Verdicts on so many hosts, a few megabytes, are sent to every task.
FEW_HOSTS = 100_000
#: Parts that each host's documents are dealt into where there are more hosts.
PARTS = 32
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_NOT_WORD_STARTS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(window):
        keys = (keys ^ (keys >> np.uint64(29))) * _MIX + codes[k:k + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_WORD_STARTS)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t or b"") for t in texts], columns=MEASURES, dtype="int64")


def fails_base() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def fails_any_rule() -> Column:
    """The base rules, and rules that only count against the host: many symbols, odd word lengths."""
    return (fails_base() | (10 * F.col("n_symbols") > F.col("n_words"))
            | ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")))


def host_verdicts(measured: DataFrame, most_failing: float) -> DataFrame:
    """One row per host: ``source, host_docs, host_failed, host_rate, host_kept``.

    ``host_rate`` is the mean of the host's beta posterior. The prior has the
    mean and spread of the failure rates of all hosts (method of moments); if
    they hardly differ, it outweighs any single host.
    """
    hosts = (measured.where(F.col("source").isNotNull()).groupBy("source")
             .agg(F.count("*").alias("host_docs"), F.sum(fails_any_rule().cast("long")).alias("host_failed")))
    rate = F.col("host_failed") / F.col("host_docs")
    mean, spread, noise = hosts.agg(
        F.sum("host_failed") / F.sum("host_docs"), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    between = max((spread or 0.0) - mean * (1 - mean) * (noise or 0.0), mean * (1 - mean) / 1e6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    return (hosts.withColumn("host_rate", (F.col("host_failed") + mean * weight) / (F.col("host_docs") + weight))
            .withColumn("host_kept", F.col("host_rate") <= most_failing))


def _with_verdicts(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each document with its host's verdict, without bringing a busy host's documents together."""
    if hosts.count() <= FEW_HOSTS:
        return measured.join(F.broadcast(hosts), "source", "left")
    parts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = measured.withColumn("part", F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(PARTS)).cast("int"))
    return dealt.join(parts, ["source", "part"], "left")


def judge_documents(docs: DataFrame, most_failing: float = 0.5) -> DataFrame:
    """Measure ``doc_id, text, source`` rows and decide which to keep.

    Returns one row per input row: ``doc_id``, the five measures,
    ``base_failed``, ``kept`` and ``host_rate``. A document is kept if it passes
    the base rules and its host's shrunken failure rate is at most
    ``most_failing``. A null text has no words and fails; documents without a
    host are judged on their own.
    """
    m = F.pandas_udf(_measured, ", ".join(f"{name} long" for name in MEASURES))(F.col("text").cast("binary"))
    measured = staged(docs.select("doc_id", "source", m.alias("m")).select("doc_id", "source", "m.*"), "quality")
    judged = _with_verdicts(measured, staged(host_verdicts(measured, most_failing), "hosts"))
    return judged.select(
        "doc_id", *MEASURES,
        fails_base().alias("base_failed"),
        (~fails_base() & F.coalesce("host_kept", F.lit(True))).alias("kept"), "host_rate")

"""Corpus jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm import (decontamination, fill_middle, host_quality, language, licenses, mixing, near_copies, repeats,
                          token_counts, toxicity, warc)
from tickbars.llm.tables import read_texts


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the lower-case word vocabulary, to plan context lengths."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(read_texts(spark, folder), os.path.join(tokenizers, "word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(read_texts(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(read_texts(spark, folder), read_texts(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of every document and its host."""
    return host_quality.judge_documents(read_texts(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return decontamination.find_contamination(read_texts(spark, folder), read_texts(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_sources(read_texts(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    return repeats.removal_report(read_texts(spark, folder))


def near_copies_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near copies of each other."""
    return near_copies.near_copy_groups(read_texts(spark, folder))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives and read back."""
    return warc.archive_round_trip(read_texts(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.scan_licenses(read_texts(spark, folder))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for learning to fill in a middle, and restored."""
    return fill_middle.rearrangement_report(read_texts(spark, folder))

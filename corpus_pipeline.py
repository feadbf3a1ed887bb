"""Prepare a corpus for training: identify languages, drop copies and repeated
passages, remove benchmark text and mix the sources.

Each stage takes the documents its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickbars.llm import decontamination, language, mixing, near_copies, repeats
from tickbars.llm.tables import read_texts, staged

#: Holds a table's own columns while an operator adds columns, whose names they may have.
OWN = "own"


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def _with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart in the order of ids, and its name.

    That is the id itself, unless ids are null or repeat; then rows are numbered, null ids last.
    """
    row = _unused("row", docs)
    ids = docs.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType) and ids.isEmpty():
        return docs.withColumn(row, F.col("doc_id").cast("long")), row
    # The second column parts rows without an id, or with the same one, over several tasks.
    placed = docs.withColumn(row, F.monotonically_increasing_id()).sort(F.col("doc_id").asc_nulls_last(), row)
    return staged(placed.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


def _packed(docs: DataFrame, *read: str, doc_id: str = "doc_id") -> DataFrame:
    """What an operator is to judge: ``doc_id`` and the columns it reads, and all own columns but the text in ``OWN``."""
    return docs.select(_col(doc_id).alias("doc_id"), "text", *read, F.struct(*(_col(c) for c in docs.columns if c != "text")).alias(OWN))


def _unpacked(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` as they were before ``_packed``, but for those ``changed``."""
    own = {c: F.col(OWN)[c] for c in docs.columns} | {"text": F.col("text")} | changed
    return [own[c].alias(c) for c in docs.columns]


def _without(docs: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose number ``rejected`` doesn't name as its ``doc_id``."""
    return docs.join(rejected.select(F.col("doc_id").alias(row)), row, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter, and give texts without a ``lang`` the predicted one.

    Where no text has a language to learn from, ``lang`` stays null.
    """
    judged = language.with_languages(_packed(docs, "lang")).where("has_letter")
    known = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return judged.select(*_unpacked(docs, lang=F.coalesce("lang", known)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies have four fifths of their runs of five words in common.
    """
    rows, row = _with_rows(docs)
    groups = near_copies.near_copy_groups(_packed(rows, doc_id=row), shingle=5, percent=80)
    return _without(rows, row, groups.where(F.col("component_id") != F.col("doc_id"))).select(*map(_col, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go.

    A character of which a cut took some bytes is dropped whole.
    """
    rows, row = _with_rows(docs)
    cut = repeats.without_repeats(_packed(rows, doc_id=row))
    text = F.when(F.col("n_spans") > 0, F.try_validate_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    text = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    kept = cut.withColumn("text", text).where((F.col("n_spans") == 0) | (F.length(F.trim("text")) > 0))
    size = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return kept.select(*_unpacked(docs, **size))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    rows, row = _with_rows(docs)
    found = decontamination.find_contamination(_packed(rows, doc_id=row), read_texts(spark, sf_dir, "benchmark"))
    return _without(rows, row, found.where("contaminated")).select(*map(_col, docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the mix, with ``mix_copies``: how often each is to be read in training.

    If the table has a column of that name, the new one gets a longer name.
    """
    mixed = mixing.mixed_documents(_packed(docs, "source"))
    return mixed.select(*_unpacked(docs), F.col("mix_copies").alias(_unused("mix_copies", docs)))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs

"""Pipeline stages on small tables made up for the tests, with null and repeated ids."""

import random

import pytest

import corpus_pipeline
from tickbars.llm.tables import staged

DOCS = "doc_id long, text string, lang string, source string"


def words(seed: int, count: int = 200) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(count)]


def table(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s") for i, t in rows], DOCS).repartition(3)


def kept(df):
    return sorted((r.doc_id or 0, r.text) for r in df.collect())


def test_near_copies_have_four_fifths_of_their_runs_of_five_words_in_common(spark):
    text = words(1)
    other = list(text)
    for place in (30, 70, 110, 150):  # 176 of 216 runs of five words stay common, 0.815; of three words 0.886
        other[place] = "changed"
    docs = table(spark, [(1, " ".join(text)), (2, " ".join(other)), (3, " ".join(words(2)))])
    assert [i for i, _ in kept(corpus_pipeline.keep_one_of_near_copies(spark, docs, ""))] == [1, 3]


@pytest.mark.parametrize("lang", ["en", None])
def test_only_texts_without_a_letter_have_no_language(spark, lang):
    rows = [(i, f"some words {i}") for i in range(9)] + [(None, "more words"), (None, "12 !?"), (None, None), (3, "..."), (3, "third")]
    got = corpus_pipeline.keep_known_languages(spark, table(spark, rows, lang), "")
    assert kept(got) == sorted((i or 0, t) for i, t in rows if t and any(c.isalpha() for c in t))


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, scratch):
    a, b, c, d, item = (" ".join(words(s)) for s in range(10, 15))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(None, a), (None, a), (None, b), (7, c), (7, c), (7, d), (None, item), (None, "12"), (9, a)])
    docs = staged(corpus_pipeline.keep_known_languages(spark, docs, scratch), "test-rows")
    docs = staged(corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch), "test-rows")
    assert kept(docs) == sorted([(9, a), (0, b), (7, c), (7, d), (0, item)])
    assert kept(corpus_pipeline.drop_benchmark_text(spark, docs, scratch)) == sorted([(9, a), (0, b), (7, c), (7, d)])
    passages = table(spark, [(None, f"{a} {b}"), (None, c), (4, b), (4, f"{d} {c}")])
    assert kept(corpus_pipeline.cut_repeated_passages(spark, passages, scratch)) == sorted([(0, f"{a} "), (4, b), (4, f"{d} {c}")])


OWN = {"score": 1.5, "has_letter": "mine", "lang_pred": "xx", "row": 7, "kept": "k", "n_spans": 9, "_given": "g", "mix_copies": 8,
       "own": "o", "component_id": 3, "_id": 4, "words.in.name": 5}


def test_stages_leave_own_columns_alone(spark, scratch):
    a, b, item = (" ".join(words(s)) for s in (20, 21, 22))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, a, "en", "s"), (2, a, None, "s"), (3, f"{b} {a[:300]}", None, "s"), (4, item, "en", "s"), (5, "..", "en", "s")]
    docs = spark.createDataFrame([(*r, *OWN.values()) for r in rows], [*(c.split()[0] for c in DOCS.split(", ")), *OWN])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, scratch), "test-own-columns")
        assert docs.columns[:len(columns)] == columns and (docs.columns == columns or name == "mix")
        assert docs.count() > 0 and all(r[c] == v for r in docs.collect() for c, v in OWN.items())
    assert docs.columns[len(columns):] == ["mix_copies_"]
    assert {r.doc_id: (r.text.strip(), r.lang) for r in docs.collect()} == {1: (a, "en"), 3: (b, "en")}


def test_all_stages_run_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []

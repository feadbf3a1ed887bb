"""Corpus jobs against brute force, on small rows made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickbars.llm import (decontamination, host_quality, language, licenses, mixing, near_copies, repeats, token_counts,
                          toxicity, warc)
from tickbars.llm.links import connected_components
from tickbars.llm.texts import held_out, sampled

DOCS = "doc_id long, text string, lang string, source string, hash string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(pick.choice(words) for _ in range(pick.choice([1, 2, 12, 40, 90]))) for _ in range(60)]
    for i in range(30):  # near copies, and passages that others share
        own = texts[i].split()
        own[pick.randrange(len(own))] = pick.choice(words)
        texts.append(" ".join(own))
        texts.append(f"{texts[pick.randrange(60)][-70:]} {pick.choice(words)}\n{texts[i][:55]}")
    return texts + [texts[3]] * 3 + [None, "", " \n", "!?", "x" * 300, "Émile ΑΣ <|endoftext|> don't", "a b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, "own column") for i, t in enumerate(made_up_texts())]
    rows += [rows[5], (None, "a row without an id", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_every_job_takes_an_empty_table(spark, docs):
    empty = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (decontamination.find_contamination(empty, items), host_quality.judge_documents(empty),
                   language.identify_languages(empty), licenses.scan_licenses(empty), mixing.mix_sources(empty),
                   near_copies.near_copy_groups(empty), repeats.removal_report(empty),
                   toxicity.score_toxicity(empty, labels),
                   warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.collect() == []


@pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR names no folder with the vocabulary")
def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    for r in token_counts.count_tokens(docs, VOCABULARY).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode())


def test_removed_passages_equal_brute_force(docs):
    got, seen = by_id(repeats.removal_report(docs)), set()
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                cut[k:k + 50] = True
        seen.update(own)
        kept = bytes(b for b, c in zip(data, cut) if not c)
        spans = int(np.count_nonzero(np.diff(cut.astype(int), prepend=0) == 1))
        assert tuple(got[i]) == (i, len(data), int(cut.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert got[None].n_removed == 0


def test_rows_that_share_an_id_but_not_a_text_keep_their_bytes(spark):
    passage = "one passage that is long enough to be taken out when it comes again"
    rows = [(1, passage), (2, f"{passage} x"), (2, "other"), (3, passage)]
    got = repeats.removal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (2, 0), (2, 0), (3, len(passage))]


def test_passages_far_into_a_long_text_are_found(spark):
    passage = "one passage that is long enough to be taken out when it comes again"
    noise = np.random.default_rng(3).integers(97, 123, 17_000_000, np.uint8).tobytes().decode()
    border = noise[repeats.PIECE - 40:repeats.PIECE + 40]
    rows = [(1, passage), (2, border), (3, noise + passage)]
    got = by_id(repeats.removal_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[3].n_removed, got[3].n_spans) == (len(border) + len(passage), 2)
    kept = noise.replace(border, "").encode()
    assert got[3].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_blind_trie_orders_strings():
    pick = random.Random(2)
    strings = [bytes(pick.choice(b"ab\0") for _ in range(6)) for _ in range(200)]
    groups = list(repeats.blind_trie(strings))
    assert [strings[i] for g in groups for i in g] == sorted(strings)
    assert len(groups) == len(set(strings))


def sets_of(texts, shingle):
    words = [(t or "").encode().lower().split() for t in texts]
    return [{tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set() for w in words]


@pytest.mark.parametrize("shingle, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, shingle, percent):
    sets = sets_of(made_up_texts(), shingle)
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(near_copies.near_copy_groups(docs, shingle, percent))
    assert {i: (got[i].n_shingles, got[i].component_id) for i in got if i is not None} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [90, 80])
@pytest.mark.parametrize("documents", [100, 10 ** 12])
def test_linked_sets_share_a_signature(documents, percent):
    pick = np.random.default_rng(1)
    for size in (1, 5, 10, 11, 19, 20, 57, 148, 900):
        a = np.sort(pick.integers(0, 1 << 63, size, np.uint64))
        for extra in range(0, size * (100 - percent) // percent + 1):
            other = np.sort(np.append(a, pick.integers(0, 1 << 63, extra, np.uint64)))
            if 100 * size < percent * len(other):
                continue
            (w1, l1), (w2, l2) = near_copies.signatures(np.append(a, other), np.array([size, len(other)]),
                                                        lambda band: near_copies.segments(band, documents, percent), percent)
            assert set(w1) & (set(w2) | set(l2)) or set(l1) & set(w2)


def test_chance_does_not_tie_candidates_together(spark, monkeypatch):
    pick = random.Random(8)
    texts = [[f"{pick.getrandbits(24):x}" for _ in range(pick.randint(60, 400))] for _ in range(300)]
    copies = [[w if pick.random() > 0.01 else "other" for w in t] for t in texts]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + copies)]
    largest = []

    def clusters(sets):
        found = real(sets)
        largest.append(max(r["count"] for r in found.groupBy("component").count().collect()))
        return found

    real = near_copies.candidate_clusters
    monkeypatch.setattr(near_copies, "candidate_clusters", clusters)
    near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert largest[0] <= 8  # real groups have two


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_benchmark_phrases_and_scattered_words(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    rows = [(1, f"x {item.upper()}, y"), (2, " ".join(item.split()[:12])), (3, "short item"), (4, None),
            (5, " ".join(reversed(item.split()))), (6, f"{' '.join(item.split()[1:14])} " + "w " * 300)]
    items = [(10, item), (9, "Short item!"), (8, None), (7, "...")]
    got = by_id(decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                                   spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r.n_words, r.n_hit, r["items"], r.contaminated) for i, r in got.items()} == {
        1: (17, 15, ["10"], True), 2: (12, 0, [], False), 3: (2, 2, ["9"], True), 4: (0, 0, [], False),
        5: (15, 0, [], False), 6: (313, 13, ["10"], False)}
    assert got[5].near_items == ["10"]


def test_scattered_words_of_neighbouring_documents_are_not_near(spark):
    rows = [(1, "beta alpha"), (2, "delta gamma"), (3, ""), (4, "delta beta gamma alpha"), (5, "alpha")]
    items = spark.createDataFrame([(10, "alpha beta gamma delta")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {i: r.near_items for i, r in by_id(decontamination.find_contamination(docs, items)).items()} == {
        1: [], 2: [], 3: [], 4: ["10"], 5: []}


def test_archives_give_back_every_page(spark, scratch):
    rows = [(i, f"http://a/{i}", "<p>é</p>" * i if i % 3 else "same") for i in range(60)] + [(70, None, None), (71, "u", "")]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2))
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(marked, f"{scratch}/warc"), range_bytes=700).collect()}
    assert len(got) == len(rows)
    latest = {html or "": i for i, _, html in rows}
    for i, url, html in rows:
        page, full = (html or "").encode(), latest[html or ""] == i
        assert got[i].payload == (page if full else None) and got[i].url == (url or "")
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if full else ("revisit", latest[html or ""]))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(page), base64.b32encode(hashlib.sha1(page).digest()).decode())


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), None if i % 10 == 9 else "abc"[min(i % 10, 2)]) for i in range(400)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for name in ("a", "b", "c", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4
        assert own[0].target <= 3 * own[0].source_size == 3 * sum(r.size for r in own)
    assert abs(sum({source[r.doc_id]: r.target for r in got}.values()) - sum(r.size for r in got)) < 1e-6


def test_quality_measures(spark):
    run = "one two three four five six seven eight"
    rows = [(1, f"{run} x {run} " + " ".join(f"é{i}" for i in range(60)), "h"), (2, f"{run}\n{run}\n{run}\n\n", "h"), (3, None, None)]
    got = by_id(host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert tuple(got[1])[1:8] == (77, 2 * 32 + 1 + sum(len(f"é{i}") for i in range(60)), 0, 0, 16, False, got[1].kept)
    assert (got[2].n_dup_lines, got[2].n_repeat_words, got[2].base_failed, got[2].kept) == (2, 24, True, False)
    assert (got[3].n_words, got[3].base_failed) == (0, True)


@pytest.mark.parametrize("few", [100_000, 0])
def test_hosts_are_judged_by_shrunken_failure_rates(spark, monkeypatch, few):
    monkeypatch.setattr(host_quality, "FEW_HOSTS", few)
    good, odd = " ".join(f"word{i}" for i in range(40)), " ".join(f"#{i}" for i in range(40))  # the latter passes the base rules
    hosts = {f"h{k}": (20, k % 3) for k in range(30)} | {"bad": (200, 190), "small": (1, 1), "half": (40, 20)}
    rows = [(h, odd if i < failed else good) for h, (n, failed) in hosts.items() for i in range(n)] + [(None, odd), (None, good)]
    got = host_quality.judge_documents(spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string"))
    rates = np.array([f / n for n, f in hosts.values()])
    mean = sum(f for _, f in hosts.values()) / sum(n for n, _ in hosts.values())
    between = rates.var() - mean * (1 - mean) * np.mean([1 / n for n, _ in hosts.values()])
    weight = max(mean * (1 - mean) / between - 1, 1)
    verdict = {h: (f + mean * weight) / (n + weight) for h, (n, f) in hosts.items()}
    assert verdict["bad"] > 0.5 and verdict["h0"] < 0.1
    result = {r.doc_id: r for r in got.collect()}
    assert len(result) == len(rows)
    for i, (host, _) in enumerate(rows):
        assert result[i].kept == (host is None or verdict[host] <= 0.5) and not result[i].base_failed
        assert host is None or result[i].host_rate == pytest.approx(verdict[host])


def test_notices_of_every_length_are_found_among_other_words(spark):
    pick = random.Random(11)
    words = ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(4000)]
    notices = {f"N{size}-{k}": [" ".join(pick.sample(words, size))] for size in (5, 6, 8, 13, 40, 150) for k in range(2)}
    rows = []
    for name, (text,) in notices.items():
        for _ in range(60):
            before, after = (" ".join(pick.choices(words, k=30)) for _ in range(2))
            rows.append((len(rows), f"{before} {text.upper()}, {after}", name))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string"), notices)
    got = {r.doc_id: r.licenses for r in found.collect()}
    assert sum(got[i] == [name] for i, _, name in rows) / len(rows) > 0.99


def test_whole_license_texts_are_templates(spark):
    texts = [(name, text) for name, own in licenses.LICENSES.items() for text in own]
    rows = [(i, f"some words before it\n{t}\nand others behind it") for i, (_, t) in enumerate(texts)]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: name in got[i] for i, (name, _) in enumerate(texts)} == dict.fromkeys(range(len(texts)), True)


def test_licenses(spark):
    rows = [(1, "x y z.\nReleased under the MIT License. More"), (2, "the MIT was released under"), (3, None), (4, "a " * 50)]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["licenses"] for i, r in got.items()} == {1: ["MIT"], 2: [], 3: [], 4: []}


def test_a_rare_language_is_learnt_among_many_documents(spark):
    common = spark.range(150_000).selectExpr("id AS doc_id", "'the cat and the dog' AS text", "'en' AS lang")
    rare = spark.range(200_000, 200_100).withColumn("text", F.lit("žluťoučký kůň úpěl"))
    one = rare.where(~held_out(F.col("id")) & ~sampled(F.col("id"), 0.5)).agg(F.min("id")).first()[0]
    rare = rare.select(F.col("id").alias("doc_id"), "text", F.when(F.col("id") == one, "cs").alias("lang"))
    judged = language.identify_languages(common.unionAll(rare)).where("doc_id >= 200000").collect()
    assert {r.lang_pred for r in judged} == {"cs"}


def test_language_and_toxicity_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, "123 !?")], "doc_id long, text string")
    judged = language.identify_languages(docs.unionByName(odd, True)).join(docs.select("doc_id", "lang"), "doc_id", "left")
    share = judged.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97
    assert {r.lang_pred for r in judged.where("doc_id < 0").collect()} == {"und"}
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = scored.score[scored.toxic == 1], scored.score[scored.toxic == 0]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.8
    assert (clean >= 0.7).mean() < 0.03

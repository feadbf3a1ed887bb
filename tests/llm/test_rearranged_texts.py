"""Fill-in-the-middle, periodic runs and fingerprints against plain versions, on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from tickbars.llm import fill_middle, fingerprints, periodic_runs

ODD_TEXTS = [None, "", " \t\n", "word", " a  b ", "<P> stands here", "é ßtrange wörds\n\nnext 世界", "x" * 5000, "a " * 3000,
             "no\u00a0break space", "end with space ", "\x1cseparator\x0b"]


def docs(spark, texts):
    """Documents with a repeated row, one without an id, and columns that results use as names."""
    rows = [(i, t, "own", 1.5) for i, t in enumerate(texts)] + [(0, texts[0], "own", 1.5), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, runs double").repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_operator_takes_an_empty_table(spark):
    none = docs(spark, ["a"]).limit(0)
    assert fill_middle.rearrangement_report(none).collect() == []
    assert periodic_runs.run_report(none).collect() == []
    assert fingerprints.version_report(none.selectExpr("doc_id", "text", "text AS edited", "text AS next_text")).collect() == []


@pytest.mark.parametrize("percent, spm_percent", [(50, 80), (100, 0), (100, 100), (0, 50)])
def test_parts_are_cut_at_words_and_restored(spark, percent, spm_percent):
    pick = random.Random(4)
    texts = ODD_TEXTS + ["".join(pick.choice(["ab", "é", " ", "\n", "<", "P>"]) for _ in range(pick.randint(1, 60))) for _ in range(150)]
    done = fill_middle.to_fill_in_middle(docs(spark, texts), percent=percent, spm_percent=spm_percent)
    got = done.withColumn("restored", fill_middle.restored_text("output", "form")).collect()
    assert len(got) == len(texts) + 2
    forms = set()
    for r in got:
        text = "no id here" if r.doc_id is None else texts[r.doc_id] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        assert r.n == len(units) and r.restored.decode() == text
        forms.add(r.form)
        if r.form == "plain":
            assert r.output.decode() == text and r.prefix_chars is None and r.middle_chars is None
            continue
        first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        ends = {len("".join(units[:k])) for k in range(len(units) + 1)}
        prefix, middle, suffix = "<P>" + text[:first], "<M>" + text[first:second], "<S>" + text[second:]
        assert {first, second} <= ends
        assert r.output.decode() == (prefix + suffix + middle if r.form == "psm" else suffix + prefix + middle)
    assert forms == {"plain"} | ({"psm"} if percent and spm_percent < 100 else set()) | ({"spm"} if percent and spm_percent else set())


def test_blocks_are_exchanged_in_place():
    for a, b, c in [(0, 0, 5), (0, 5, 5), (1, 3, 9), (2, 2, 2)]:
        buffer = bytearray(b"abcdefghi")
        fill_middle.rotate(buffer, a, b, c)
        assert buffer == b"abcdefghi"[:a] + b"abcdefghi"[b:c] + b"abcdefghi"[a:b] + b"abcdefghi"[c:]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every word."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            own = words[start:start + length]
            if length >= max(6, 4 * q) and not any(own[r:] == own[:-r] for r in range(1, q)):
                found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_words(pick: random.Random) -> list[str]:
    words = []
    while len(words) < pick.choice([1, 5, 60, 250]):
        letters = pick.choice(["a", "ab", "abcde", "abcdefghijklmnopqrstuvwxyz"])
        part = [pick.choice(letters) for _ in range(pick.randint(1, 40))]
        words += part if pick.random() < 0.4 else (part * 8)[:int(len(part) * pick.uniform(1, 8))]
    return words


def test_runs_equal_those_found_by_trying_every_period(spark):
    pick = random.Random(6)
    texts = [" ".join(repeating_words(pick)) for _ in range(250)] + ODD_TEXTS
    found = {r.doc_id: r for r in periodic_runs.find_periodic_runs(docs(spark, texts)).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed.decode() == collapsed
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        r = report[i]
        assert (r.n_words, r.n_runs, r.start, r.length, r.period) == (len(words), len(runs), *most)
        assert r.exponent_milli == (1000 * most[1] // most[2] if runs else None)
        assert (r.runs_sha256, r.collapsed_sha256) == (sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(collapsed))


def test_a_long_period_in_a_long_text():
    codes = np.random.default_rng(2).integers(0, 1 << 60, 400_000).astype(np.uint64)
    codes[100_000:350_000] = np.resize(codes[100_000:162_601], 250_000)
    assert periodic_runs.find_runs(codes).tolist() == []
    codes[100_000:350_000] = np.resize(codes[100_000:160_001], 250_000)
    assert periodic_runs.find_runs(codes[:350_000]).tolist() == [[100_000, 250_000, 60_001]]


def test_differing_paragraphs_are_recovered(spark):
    pick = random.Random(9)
    lines = ["\n".join(" ".join(f"{pick.getrandbits(20):x}" for _ in range(9)) for _ in range(n)) for n in (1, 3, 30, 400)]
    pairs = [(t, e) for t in lines for e in (t, t + "\nand more", t[:len(t) // 2], t.upper(), t + "\n" + t, None)]
    pairs += [(None, None), ("", "now a text"), ("same same same", "same same same"), ("a b", "")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, old string, new string").repartition(2)
    got = rows.select("doc_id", fingerprints.compared("old", "new").alias("c"), fingerprints.differing_paragraphs("old", "new").alias("d"))
    for r in got.collect():
        mine, other = (set(fingerprints.paragraph_digests([(t or "").encode()])[0].view(np.int64).tolist()) for t in pairs[r.doc_id])
        assert (set(r.d.removed), set(r.d.added)) == (mine - other, other - mine)
        assert r.c.others[0].likeness == pytest.approx(2 * len(mine & other) / (len(mine) + len(other)) if mine or other else 1)


def test_fingerprints_name_a_text(spark):
    texts = ODD_TEXTS + ["one two three\nfour five six", "four five six\none two three", "one two three four five six"]
    versions = docs(spark, texts).selectExpr("doc_id", "text", "text AS edited", "'one two three' AS next_text")
    prints = {}
    for r in fingerprints.version_report(versions).collect():
        text = "no id here" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.fingerprint == r.edited_fingerprint == prints.setdefault(text, r.fingerprint)
        assert r.near_edited == 1 and 0 <= r.near_next < 1 and r.n_chars == len(text) and r.edited_sha256 == sha(text)
    assert len(set(prints.values())) == len(prints)

"""Fingerprints that tell in which paragraphs two versions of a text differ.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is added
to three of its cells, which hold nothing but sums. Subtracting two fingerprints
cancels what the versions share. A cell with a single digest left gives it away;
taken out of its other cells it lays bare further ones, until all are recovered.
Where versions differ in more paragraphs than the cells can tell apart, both are
entered into a larger table, and again, until it works.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import word_codes

#: Cells of a fingerprint, in three equal parts.
CELLS = 24
#: How many times larger each further table is.
GROWTH = 4
#: A paragraph ends with its line, or earlier after one in so many words, so that long ones have parts too.
WORDS_IN_PART = 3

#: Bytes of text compared at a time; each takes some 30 bytes of arrays.
STEP = 1_000_000

_WORD_OR_LINE_END = re.compile(rb"[^\x20\x09-\x0D]+|\n")
_LINE_END = pd.util.hash_array(np.array([b"\n"], object))
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[salt]
    return x ^ (x >> np.uint64(29))


def paragraph_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A digest of every paragraph of some texts, and which text it is from.

    Depends on the paragraph's words and on how often the text had it before, so that
    repeated paragraphs have digests of their own.
    """
    codes, ends = word_codes(texts, _WORD_OR_LINE_END)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=-1))
    word = codes != _LINE_END
    last = ~word | (codes % np.uint64(WORDS_IN_PART) == 0)
    word[ends], last[ends] = False, True
    part = (np.cumsum(last) - last)[word]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    place = np.arange(len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
    digests = np.add.reduceat(_mixed(_mixed(codes[word]) + place.astype(np.uint64)), starts) if len(starts) else codes[:0]
    text = text[word][starts]
    order = np.lexsort([digests, text])
    digests, text = digests[order], text[order]
    first = np.append(True, (np.diff(digests) != 0) | (np.diff(text) != 0))[:len(text)]
    times = np.arange(len(text)) - np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
    return _mixed(digests + times.astype(np.uint64)), text


def _check(digests: np.ndarray) -> np.ndarray:
    return _mixed(digests + _ODD[3], 1) | np.uint64(1)


def _add(cells: np.ndarray, text: np.ndarray, digests: np.ndarray, added: np.ndarray | bool = True) -> np.ndarray:
    """Add digests to their texts' cells, or take them out where ``added`` is false. Returns the cells' numbers."""
    part = cells.shape[1] // 3
    amounts = [np.where(added, x, -x) for x in (digests, _check(digests))]
    changed = []
    for k in range(3):
        changed.append(text * cells.shape[1] + k * part + (_mixed(digests, k + 1) % np.uint64(part)).astype(np.int64))
        for field, amount in enumerate(amounts):
            np.add.at(cells.reshape(-1), 2 * changed[-1] + field, amount)
    return np.concatenate(changed)


def sketch(digests: np.ndarray, text: np.ndarray, texts: int, size: int = CELLS) -> np.ndarray:
    """A table of ``size`` cells for each text; a cell sums its digests, and check values made from them."""
    cells = np.zeros((texts, size, 2), np.uint64)
    _add(cells, text, digests)
    return cells


def peel(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what two tables differ in from their difference, which is used up.

    Gives for every digest found its text, the digest, and whether the first table
    had it; and for every text whether all were found.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    changed = np.flatnonzero(cells[..., 1])
    for _ in range(cells.shape[1]):
        total, check = cells.reshape(-1, 2)[changed].T
        own = check == _check(total)
        alone = own | (-check == _check(-total))
        text, own, digests = changed[alone] // cells.shape[1], own[alone], total[alone]
        digests = np.where(own, digests, -digests)
        if not len(text):
            break
        # A digest may be alone in several cells.
        order = np.lexsort([digests, text])
        text, digests, own = text[order], digests[order], own[order]
        new = np.append(True, (np.diff(digests) != 0) | (np.diff(text) != 0))
        found.append((text[new], digests[new], own[new]))
        changed = _add(cells, text[new], digests[new], ~own[new])
    return *(np.concatenate(x) for x in zip(*found)), ~cells.any((1, 2))


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray],
                texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraphs that only one of two versions has: which text, the digest, and whether it is the old version's.

    ``old`` and ``new`` are ``paragraph_digests`` of the same number of texts.
    """
    found, waiting, size = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))], np.arange(texts), CELLS
    while len(waiting):
        place = np.full(texts, -1)
        place[waiting] = np.arange(len(waiting))
        tables = [sketch(digests[place[text] >= 0], place[text][place[text] >= 0], len(waiting), size) for digests, text in (old, new)]
        text, digests, own, done = peel(tables[0] - tables[1])
        whole = done[text]
        found.append((waiting[text[whole]], digests[whole], own[whole]))
        waiting, size = waiting[~done], size * GROWTH
    return tuple(np.concatenate(x) for x in zip(*found))


def _written(texts: list[bytes], digests: np.ndarray, text: np.ndarray) -> list[str]:
    """Fingerprints as text: a digest of the whole text, then the cells."""
    return [b64encode(blake2b(t, digest_size=8).digest() + c.tobytes()).decode()
            for t, c in zip(texts, sketch(digests, text, len(texts)))]


def _in_steps(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[list[list[list[bytes]]]]:
    """For each batch its texts, version by version, in steps that few arrays are needed for."""
    for batch in batches:
        versions = [[t or b"" for t in texts] for texts in batch]
        ends = np.cumsum([sum(map(len, row)) for row in zip(*versions)]) // STEP
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(ends)]
        yield [[v[a:b] for v in versions] for a, b in zip(cuts, cuts[1:])]


def _compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for batch in _in_steps(batches):
        prints, others = [], []
        for versions in batch:
            sides = [paragraph_digests(texts) for texts in versions]
            written = [_written(texts, *side) for texts, side in zip(versions, sides)]
            size = [np.bincount(text, minlength=len(versions[0])) for _, text in sides]
            likeness = [1 - np.bincount(differences(sides[0], other, len(size[0]))[0], minlength=len(size[0])) / np.maximum(size[0] + n, 1)
                        for other, n in zip(sides[1:], size[1:])]
            prints += written[0]
            others += [[{"fingerprint": f, "likeness": x} for f, x in zip(*row)]
                       for row in zip(zip(*written[1:]), np.transpose(likeness).tolist())]
        yield pd.DataFrame({"fingerprint": prints, "others": others})


def _list_differences(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in _in_steps(batches):
        rows = []
        for old, new in batch:
            text, digests, own = differences(paragraph_digests(old), paragraph_digests(new), len(old))
            for mine in (own, ~own):
                order = np.argsort(text[mine], kind="stable")
                cuts = np.searchsorted(text[mine][order], np.arange(1, len(old)))
                rows.append(np.split(digests[mine][order].view(np.int64), cuts))
        yield pd.DataFrame({"removed": [d for part in rows[::2] for d in part], "added": [d for part in rows[1::2] for d in part]})


def _bytes(versions: tuple[Column | str, ...]) -> list[Column]:
    return [(F.col(v) if isinstance(v, str) else v).cast("binary") for v in versions]


def compared(text: Column | str, *others: Column | str) -> Column:
    """A text's ``fingerprint``, and for each of its ``others`` theirs with the ``likeness`` to the text.

    The likeness is the share of both versions' paragraphs that the other has too: 1 if
    there is no difference, 0 if nothing is in common. Equal texts have equal
    fingerprints, and others different ones. Null counts as empty.
    """
    return F.pandas_udf(_compare, "fingerprint string, others array<struct<fingerprint: string, likeness: double>>")(*_bytes((text, *others)))


def differing_paragraphs(old: Column | str, new: Column | str) -> Column:
    """Digests of the paragraphs that only the old version of a text has (``removed``), or only the new one (``added``)."""
    return F.pandas_udf(_list_differences, "removed array<long>, added array<long>")(*_bytes((old, new)))


def version_report(versions: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited version, and their likeness, for ``doc_id, text, edited, next_text``.

    ``near_next`` is the likeness to ``next_text``, another document. One row per
    input row; a null id stays null.
    """
    edited, other = F.col("c.others")[0], F.col("c.others")[1]
    return (versions.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                            F.sha2(F.coalesce(F.col("edited"), F.lit("")).cast("binary"), 256).alias("edited_sha256"),
                            compared("text", "edited", "next_text").alias("c"))
            .select("doc_id", "n_chars", "edited_sha256", "c.fingerprint", edited["fingerprint"].alias("edited_fingerprint"),
                    edited["likeness"].alias("near_edited"), other["likeness"].alias("near_next")))

"""Small helpers for work on batches of UTF-8 texts inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that one vectorised step holds at a time; its arrays take up to 40 times as much.
STEP_BYTES = 500_000

_LETTERS = bytes(range(97, 123))
#: Lower-cases A-Z.
LOWER = bytes.maketrans(bytes(range(65, 91)), _LETTERS)
#: Lower-cases A-Z, keeps a-z, digits and all bytes of non-ASCII characters, makes the rest spaces.
WORDS = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or 97 <= b < 123 or 48 <= b < 58 else 32 for b in range(256))

#: A run of bytes without ASCII white space.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Words held as Python objects at a time.
WORDS_AT_ONCE = 500_000


def one_by_one(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column, each made a Python object only when it is asked for."""
    return (text.as_py() for text in column)


def steps(texts: Iterable[bytes | None], most: int = STEP_BYTES) -> Iterator[list[bytes]]:
    """Cut a batch into lists of whole texts of about ``most`` bytes; null becomes empty."""
    step, size = [], 0
    for text in texts:
        step.append(text or b"")
        size += len(step[-1])
        if size >= most:
            yield step
            step, size = [], 0
    if step:
        yield step


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id.

    A null id counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def sampled(doc_id: Column, share: float) -> Column:
    """Whether a document is in a sample of about ``share`` of all; the same documents on every run."""
    return F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))


def words(text: bytes, pattern: re.Pattern[bytes] = WORD) -> Iterable[bytes]:
    """What ``pattern`` finds in a text; one at a time if the text is long."""
    return pattern.findall(text) if len(text) < STEP_BYTES else (word[0] for word in pattern.finditer(text))


def word_codes(texts: Iterable[bytes], pattern: re.Pattern[bytes] = WORD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, with one more code after each text, and where those lie.

    ``pattern`` matches words, and never nothing. However long a text is, few of its words are held as objects at a time.
    """
    found = chain.from_iterable(chain(words(text, pattern), [b""]) for text in texts)
    end = pd.util.hash_array(np.array([b""], object))
    codes = np.concatenate([end[:0], *(pd.util.hash_array(np.array(some, object), categorize=False)
                                       for some in batched(found, WORDS_AT_ONCE))])
    return codes, np.flatnonzero(codes == end)

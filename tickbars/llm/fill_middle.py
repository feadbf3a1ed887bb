"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into a prefix, a middle and a suffix, each introduced by a sentinel.
The three are put into a new order by rotating blocks of one byte buffer in place:
reversing two neighbouring blocks and then both together exchanges them. The same
rotation the other way round restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What introduces the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of parts: unchanged, prefix-suffix-middle, suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

#: Bytes scanned for cuts at a time.
_SCAN = 1 << 22
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_CONTINUATION = bytes(range(0x80, 0xC0))

ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output binary"


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white space at the end."""
    data, ends = np.frombuffer(text, np.uint8), []
    for start in range(0, len(data), _SCAN):
        space = _SPACE[data[start:start + _SCAN + 1]]
        ends.append(start + 1 + np.flatnonzero(~space[:-1] & space[1:]))
    return np.concatenate([*ends, [len(data)] if text else []]).astype(np.int64)


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` of a buffer by three reversals."""
    data = np.frombuffer(buffer, np.uint8)
    for part in (data[start:middle], data[middle:end], data[start:end]):
        part[:] = part[::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """A text cut at two bytes, with sentinels, in the order that ``form`` names."""
    buffer = bytearray(text)
    # From the back, so that earlier cuts stay where they are.
    for place, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    suffix, after = (buffer.find(s) for s in ((SUFFIX, MIDDLE) if form == PSM else (SUFFIX, PREFIX)))
    rotate(buffer, suffix, after, len(buffer))
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        place = buffer.find(sentinel)
        del buffer[place:place + len(sentinel)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return len(text.translate(None, _CONTINUATION))


def _arranged(text: bytes, draws: tuple[int, int, int, int], percent: int, spm_percent: int) -> tuple:
    ends = np.append(0, unit_ends(text))
    n = len(ends) - 1
    if not text or draws[2] % 100 >= percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    first, second = (int(ends[k]) for k in sorted(d % (n + 1) for d in draws[:2]))
    form = SPM if draws[3] % 100 < spm_percent else PSM
    return n, form, _characters(text[:first]), _characters(text[first:second]), bytes(arrange(text, first, second, form))


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def to_fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    ``n`` counts the units at whose ends a text can be cut. ``percent`` hundredths of
    the texts are rearranged, of these ``spm_percent`` hundredths with the suffix
    first; ``output`` is the resulting text, in bytes. Texts that are null or empty, or
    contain a sentinel, stay plain, with null lengths. Seed and id alone decide on cuts
    and order, so a repeated run, and a repeated row, gives the same; rows without an
    id share their draws. Other columns aren't read.
    """
    @F.pandas_udf(ARRANGED)
    def arranged(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *draws in batches:
            rows = [_arranged(text or b"", drawn, percent, spm_percent) for text, drawn in zip(texts, zip(*draws))]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ARRANGED.split(", ")]).astype(
                {"prefix_chars": "Int64", "middle_chars": "Int64"})

    return (docs.select("doc_id", arranged(F.col("text").cast("binary"), *_draws(F.col("doc_id"), seed)).alias("_a"))
            .select("doc_id", "_a.*"))


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The original text, in bytes, from ``output`` and ``form`` as ``to_fill_in_middle`` gives them."""
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(restored, "binary")(output, form)


def rearrangement_report(docs: DataFrame) -> DataFrame:
    """What ``to_fill_in_middle`` does to each text, with digests of its output and of the text restored from it."""
    return to_fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))

"""Remove passages that an earlier document already has, with a distributed suffix array.

Only strings of a fixed length matter, so a suffix is needed just that far. Each
string is filed under an anchor: the short piece of it that a hash ranks lowest.
Equal strings have equal anchors, whatever surrounds them, and meet in one bucket,
while neighbouring strings mostly share theirs and travel as one frame of text.
A bucket orders its suffixes by deep-shallow sorting: a multikey quicksort over
their first bytes, then blind tries for the groups that are still alike. Frames
that are alike as a whole are settled before that, first in each task and again
in the bucket, so copies are never sorted and a passage that is everywhere sends
one frame a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import staged
from tickbars.llm.texts import steps

#: Bytes that must repeat, and bytes of an anchor.
LENGTH, ANCHOR = 50, 12
#: How far before its anchor a string can start; a frame is all that strings of one anchor can cover.
REACH = LENGTH - ANCHOR
FRAME = REACH + LENGTH
#: Every string holds the bytes from its anchor to SPLIT + ANCHOR - 1 behind it, or from SPLIT before it to the anchor's end.
SPLIT = REACH // 2 + 1
#: Bytes that quicksort compares, eight at a time, before tries take over.
SHALLOW = 16
STEP = 2_000_000
#: Strings of a text that one step takes at most; with the rest of a step, their positions must fit in 24 bits.
PIECE = 4_000_000
BUCKET_BYTES = 12_000_000

_POSITION = np.uint64((1 << 24) - 1)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

BLOCK = pa.schema({"bucket": pa.int64(), "docs": pa.binary(), "firsts": pa.binary(), "bounds": pa.binary(),
                   "frames": pa.binary()})
SPANS = pa.schema({"doc_id": pa.int64(), "first": pa.int32(), "last": pa.int32()})


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    total = np.zeros(len(rows), np.uint64)
    for word in padded.view(np.uint64).T:
        total = _mixed(total ^ word) * _ODD[1]
    return total


class Frames:
    """Frames of text: the document, where in it the first string starts, and which part of the frame counts."""

    def __init__(self, docs: np.ndarray, firsts: np.ndarray, bounds: np.ndarray, text: np.ndarray):
        self.docs, self.firsts, self.bounds, self.text = docs, firsts, bounds, text

    def __getitem__(self, rows: np.ndarray) -> Frames:
        return Frames(self.docs[rows], self.firsts[rows], self.bounds[rows], self.text[rows])

    def spans(self) -> np.ndarray:
        """Document, start and end of the text that counts."""
        return np.stack([self.docs, self.firsts, self.firsts + self.bounds[:, 1] - self.bounds[:, 0]], 1)


def pieces(texts: list[bytes | None]) -> Iterator[tuple[int, int, bytes]]:
    """Texts cut so that each string is whole in one piece: the text's place in the list, where the piece starts, and the piece."""
    for i, text in enumerate(texts):
        for start in range(0, max(len(text or b"") - LENGTH + 1, 1), PIECE):
            yield i, start, (text or b"")[start:start + PIECE + LENGTH - 1]


def cut_frames(ids: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> tuple[Frames, np.ndarray]:
    """The frames that cover all strings of some pieces of text, and a hash of the anchor of each.

    ``offsets`` says where in its document each piece starts.
    """
    data = np.frombuffer(bytes(REACH) + b"".join(texts) + bytes(FRAME), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    eight = np.ndarray(total + ANCHOR - 8, "<u8", data, REACH, (1,))
    rank = _mixed(eight[:total] * _ODD[1] ^ _mixed(eight[ANCHOR - 8:] + _ODD[2]))
    lowest = (rank & ~_POSITION) | np.arange(total, dtype=np.uint64)
    span = 1
    while span < REACH + 1:  # the lowest of ever longer runs; the anchor may start at REACH + 1 places
        more = min(span, REACH + 1 - span)
        lowest = np.minimum(lowest[:-more], lowest[more:]) if len(lowest) > more else lowest[:0]
        span += more
    inside = np.zeros(total + 1, np.int32)
    long = sizes >= LENGTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, (starts + sizes - LENGTH + 1)[long], -1)
    strings = np.flatnonzero(np.cumsum(inside[:-1]))
    anchors = (lowest[strings] & _POSITION).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    firsts, anchors = strings[new], anchors[new]
    lasts = strings[np.append(new[1:], len(strings)) - 1] if len(new) else firsts
    bounds = np.stack([firsts, lasts + LENGTH], 1) - (anchors - REACH)[:, None]
    text = np.lib.stride_tricks.sliding_window_view(data, FRAME)[anchors]
    column = np.arange(FRAME)
    text *= (column >= bounds[:, :1]) & (column < bounds[:, 1:])
    doc = np.searchsorted(starts, firsts, "right") - 1
    return Frames(ids[doc], firsts - starts[doc] + offsets[doc], bounds.astype(np.uint8), text), rank[anchors] >> np.uint64(24)


def settle_copies(frames: Frames) -> tuple[Frames, np.ndarray, np.ndarray]:
    """Frames that are not a whole copy of an earlier document's, which those are, and the spans of the others."""
    keys = _hash_rows(np.concatenate([frames.text, frames.bounds], 1))
    order = np.lexsort([frames.docs, keys])
    text, bounds = frames.text[order], frames.bounds[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (text[1:] != text[:-1]).any(1) | (bounds[1:] != bounds[:-1]).any(1)
    docs = frames.docs[order]
    copy = docs > docs[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    kept = np.sort(order[~copy])
    return frames[kept], kept, frames[order[copy]].spans()


def _shared(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each key also stands in another document."""
    order = np.lexsort([docs, keys])
    new = np.append(True, np.diff(keys[order]) != 0)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(order)) - 1
    mixed = docs[order][starts] != docs[order][ends]
    found = np.zeros(len(keys), bool)
    found[order] = mixed[np.cumsum(new) - 1]
    return found


def shared_frames(frames: Frames) -> np.ndarray:
    """Frames of which a string may stand in another document: it shares one of the two parts every string has."""
    found = np.zeros(len(frames.docs), bool)
    for rows, part in ((frames.bounds[:, 1] - LENGTH > REACH - SPLIT, slice(REACH, REACH + SPLIT + ANCHOR - 2)),
                       (frames.bounds[:, 0] <= REACH - SPLIT, slice(REACH - SPLIT, REACH + ANCHOR))):
        rows = np.flatnonzero(rows)
        if len(rows):
            found[rows] |= _shared(_hash_rows(frames.text[rows, part]), frames.docs[rows])
    return found


def blind_trie(strings: list[bytes]) -> Iterator[list[int]]:
    """Order strings; yields the places of equal ones together.

    A node only knows at which byte its strings part. A string is led down by
    those bytes alone, compared once with what it meets, and then put where the
    two differ.
    """
    root: list = [0]  # a leaf is a list of places, a node a pair of depth and children
    for i, string in enumerate(strings[1:], 1):
        at = root
        while isinstance(at, tuple):
            at = at[1].get(string[at[0]]) or next(iter(at[1].values()))
        met = strings[at[0]]
        if met == string:
            at.append(i)
            continue
        depth = next(k for k, (a, b) in enumerate(zip(met, string)) if a != b)
        parent, at = None, root
        while isinstance(at, tuple) and at[0] < depth:
            parent, at = at, at[1][string[at[0]]]
        if isinstance(at, tuple) and at[0] == depth:
            at[1][string[depth]] = [i]
            continue
        node = (depth, {met[depth]: at, string[depth]: [i]})
        if parent is None:
            root = node
        else:
            parent[1][string[parent[0]]] = node
    todo = [root]
    while todo:
        at = todo.pop()
        if isinstance(at, tuple):
            todo += [at[1][b] for b in sorted(at[1], reverse=True)]
        else:
            yield at


def equal_suffixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of bytes, without those that are alone, and the number of the group of equal ones.

    The quicksort takes eight bytes as one character and splits all groups at
    once; a row that is alone in its group is settled.
    """
    order, group = np.arange(len(strings)), np.zeros(len(strings), np.int64)
    for depth in range(0, SHALLOW, 8):
        character = np.ascontiguousarray(strings[order, depth:depth + 8]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort([character, group])
        order, group, character = order[by], group[by], character[by]
        new = np.append(True, (np.diff(group) != 0) | (np.diff(character) != 0))[:len(order)]
        group = np.cumsum(new)
        together = np.bincount(group)[group] > 1
        order, group = order[together], group[together]
    tails = np.ascontiguousarray(strings[order, SHALLOW:])
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    ends = np.append(starts[1:], len(order))
    differs = np.append(False, (tails[1:] != tails[:-1]).any(1) & (np.diff(group) == 0))[:len(order)]
    parted = np.add.reduceat(differs, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    rank, label = np.arange(len(order)), np.zeros(len(order), np.int64)
    label[starts] = 1
    for start, end in zip(starts[parted], ends[parted]):
        place = start
        for equal in blind_trie([t.tobytes() for t in tails[start:end]]):
            rank[place:place + len(equal)] = start + np.array(equal)
            label[place] = 1
            place += len(equal)
    return order[rank], np.cumsum(label)


def later_strings(frames: Frames) -> np.ndarray:
    """Spans of the strings that also stand in an earlier document."""
    frames = frames[shared_frames(frames)]
    if not len(frames.docs):
        return np.zeros((0, 3), np.int64)
    count = frames.bounds[:, 1].astype(np.int64) - frames.bounds[:, 0] - LENGTH + 1
    frame = np.repeat(np.arange(len(count)), count)
    shift = np.arange(len(frame)) - np.repeat(np.cumsum(count) - count, count)
    text = np.lib.stride_tricks.sliding_window_view(frames.text, LENGTH, 1)[frame, frames.bounds[frame, 0] + shift]
    order, group = equal_suffixes(text)
    docs = frames.docs[frame[order]]
    earliest = np.full(group[-1] + 1 if len(group) else 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, docs)
    later = order[docs > earliest[group]]
    first = (frames.firsts[frame] + shift)[later]
    return np.stack([frames.docs[frame[later]], first, first + LENGTH], 1)


def joined(spans: np.ndarray) -> pa.RecordBatch:
    """Spans as rows, with those that touch made one."""
    spans = spans[np.lexsort([spans[:, 1], spans[:, 0]])]
    if not len(spans):
        return pa.RecordBatch.from_pylist([], SPANS)
    # One number line for all documents, on which a span's end can be compared with all before it.
    base = np.cumsum(np.diff(spans[:, 0], prepend=spans[0, 0]) != 0) << 32
    ends = np.maximum.accumulate(base + spans[:, 2])
    new = np.flatnonzero(np.append(True, (base + spans[:, 1])[1:] > ends[:-1]))
    last = ends[np.append(new[1:], len(spans)) - 1] - base[new]
    return pa.RecordBatch.from_arrays([pa.array(spans[new, 0]), pa.array(spans[new, 1].astype(np.int32)),
                                       pa.array(last.astype(np.int32))], schema=SPANS)


def _packed(bucket: int, frames: Frames, pack: zstandard.ZstdCompressor) -> dict:
    parts = {"docs": frames.docs, "firsts": frames.firsts.astype(np.int32), "bounds": frames.bounds, "frames": frames.text}
    return {"bucket": bucket, **{name: pack.compress(part.tobytes()) for name, part in parts.items()}}


def _unpacked(rows: list[dict]) -> Frames:
    unpack = zstandard.ZstdDecompressor()

    def part(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(unpack.decompress(r[name]) for r in rows), kind)

    return Frames(part("docs", np.int64), part("firsts", np.int32).astype(np.int64),
                  part("bounds", np.uint8).reshape(-1, 2), part("frames", np.uint8).reshape(-1, FRAME))


def _file_under_anchors(buckets: int):
    """Frames by bucket. Spans that a step can settle alone travel as a row without frames."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor()
        for batch in batches:
            owners, offsets, parts = zip(*pieces(batch["text"].to_pylist())) if len(batch) else ((), (), ())
            ids, offsets, done = batch["doc_id"].to_numpy()[np.array(owners, np.int64)], np.array(offsets, np.int64), 0
            for texts in steps(parts, STEP):
                frames, anchors = cut_frames(ids[done:done + len(texts)], offsets[done:done + len(texts)], texts)
                done += len(texts)
                frames, kept, settled = settle_copies(frames)
                bucket = (anchors[kept] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                rows = [_packed(int(bucket[order[a]]), frames[order[a:b]], pack) for a, b in zip(edges, edges[1:])]
                if len(settled):
                    own = pa.Table.from_batches([joined(settled)])
                    rows.append({"bucket": int(ids[done - 1]) % buckets, "docs": own["doc_id"].to_numpy().tobytes(),
                                 "firsts": own["first"].to_numpy().tobytes(), "bounds": own["last"].to_numpy().tobytes(),
                                 "frames": None})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, BLOCK)

    return work


def _compare(bucket: pa.Table) -> pa.Table:
    """All spans that one bucket finds."""
    rows = bucket.to_pylist()
    settled = [np.stack([np.frombuffer(r["docs"], np.int64), np.frombuffer(r["firsts"], np.int32),
                         np.frombuffer(r["bounds"], np.int32)], 1) for r in rows if r["frames"] is None]
    frames, _, copies = settle_copies(_unpacked([r for r in rows if r["frames"] is not None]))
    return pa.Table.from_batches([joined(np.concatenate([*settled, copies, later_strings(frames)]))])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, first, last``: byte ranges that strings of earlier documents cover; they may overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size * 5 // BUCKET_BYTES + 1  # frames are about five times the text
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = rows.mapInArrow(_file_under_anchors(buckets), "bucket long, docs binary, firsts binary, bounds binary, frames binary")
    return blocks.groupBy("bucket").applyInArrow(_compare, "doc_id long, first int, last int")


def _cut(text: bytes, spans: list | None) -> tuple[bytes, int]:
    """The text without the spans, and how many pieces were taken out."""
    kept, done, pieces = [], 0, 0
    end = -1
    for first, last in sorted((s["first"], s["last"]) for s in (spans if spans is not None else ())):
        if first > end:
            pieces += 1
            kept.append(text[done:first])
        done = end = max(end, last)
    return b"".join([*kept, text[done:]]), pieces


def without_repeats(docs: DataFrame) -> DataFrame:
    """Adds ``kept`` (the remaining bytes) and ``n_spans`` (pieces taken out) to ``docs``.

    Removed is every byte covered by a string of 50 bytes that also starts in a
    document with a smaller ``doc_id``, judged on the texts as they came; matches
    do not cross documents. A null text stays null. Rows without an id, and rows that
    share an id but not their text, cannot be told apart: they keep all of their
    bytes. Repeated rows are treated alike.
    """
    one_text = F.min(F.xxhash64("text")) == F.max(F.xxhash64("text"))
    unclear = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(one_text.alias("clear")).where(~F.col("clear"))
    spans = staged(repeated_spans(docs), "repeated-spans").join(unclear, "doc_id", "left_anti")
    spans = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lists in batches:
            yield pd.DataFrame([(None, 0) if t is None else _cut(t, s) for t, s in zip(texts, lists)],
                               columns=["kept", "n_spans"])

    result = F.pandas_udf(cut, "kept binary, n_spans long")(F.col("text").cast("binary"), "_spans")
    return (docs.join(spans, docs["doc_id"] == spans["_id"], "left").withColumn("_cut", result)
            .select(*(docs[c] for c in docs.columns), "_cut.kept", "_cut.n_spans"))


def removal_report(docs: DataFrame) -> DataFrame:
    """What is removed from every text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    One row per row of ``docs`` (``doc_id, text``); a null text counts as empty.
    """
    cut = without_repeats(docs.select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kept = F.coalesce("kept", F.lit(b""))
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length(kept)).alias("n_removed"), "n_spans",
                      F.sha2(kept, 256).alias("kept_sha256"))

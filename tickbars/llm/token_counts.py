"""Count the tokens of texts under a byte-pair vocabulary, without encoding them.

A word starts as one symbol per byte. Neighbouring symbols are kept in a linked
list and mergeable pairs in a heap; the pair of lowest rank is merged again and
again. Each merge removes one symbol, so the token count of a word is its bytes
less its merges and no token identifier is ever looked up.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose count a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def load_vocabulary(path: str) -> dict:
    """What counting needs from a tokenizer file: merges, split pattern, special strings.

    Takes files of word-level BPE with byte symbols, an end-of-word suffix and
    lower-cased NFC text; anything else raises ``ValueError``.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
    split, alphabet = spec["pre_tokenizer"]["pretokenizers"]
    if (model["type"], steps, split["type"], alphabet["type"]) != (
            "BPE", ["NFC", "Replace", "Lowercase"], "Split", "ByteLevel") or not model["end_of_word_suffix"]:
        raise ValueError(f"{path}: not a lower-case word-level BPE vocabulary")
    return {
        "merges": [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]],
        "suffix": model["end_of_word_suffix"],
        "pattern": split["pattern"]["Regex"],
        "special": [t["content"] for t in spec["added_tokens"]],
    }


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no neighbouring pair can be merged any more."""
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        rank, left = heappop(heap)
        right = after[left]
        if right >= size or ranks.get((symbols[left], symbols[right])) != rank:
            continue  # one of the two has been merged since
        symbols[left] += symbols[right]
        symbols[right] = ""
        after[left] = following = after[right]
        merges += 1
        if following < size:
            before[following] = left
            if (rank := ranks.get((symbols[left], symbols[following]))) is not None:
                heappush(heap, (rank, left))
        if before[left] >= 0 and (rank := ranks.get((symbols[before[left]], symbols[left]))) is not None:
            heappush(heap, (rank, before[left]))
    return size - merges


class WordCounts(dict):
    """Token counts by word, worked out on first use."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary["merges"])}
        self.suffix = vocabulary["suffix"]
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.suffix
        count = merged_length(symbols, self.ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


class ChunkCounts(dict):
    """Token counts by run of characters without white space; words never cross white space."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.words = regex.compile(vocabulary["pattern"].replace(r"\s", r"\p{White_Space}"))
        self.by_word = WordCounts(vocabulary)

    def __missing__(self, chunk: str) -> int:
        count = sum(map(self.by_word.__getitem__, self.words.findall(chunk)))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = count
        return count


class TextCounter:
    """Counts the tokens of whole texts."""

    def __init__(self, vocabulary: dict):
        special = "|".join(map(regex.escape, sorted(vocabulary["special"], key=len, reverse=True)))
        self.special = regex.compile(special) if special else None
        self.chunks = ChunkCounts(vocabulary)
        # str.split() also splits at these four, which are not white space to the vocabulary.
        self.separators = regex.compile("[\x1c-\x1f]")
        self.no_space = regex.compile(r"\P{White_Space}+")

    def count(self, text: str) -> int:
        total, parts = 0, [text]
        if self.special and (found := len(self.special.findall(text))):
            total, parts = found, self.special.split(text)
        for part in parts:
            if not part.isascii():
                # Lower-casing goes character by character: a final sigma is no exception.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            chunks = self.no_space.findall(part) if self.separators.search(part) else part.split()
            total += sum(map(self.chunks.__getitem__, chunks))
        return total


_counters: dict[str, TextCounter] = {}


def _counter(path: str, vocabulary: dict) -> TextCounter:
    """The worker's counter, whose remembered words its tasks share."""
    if path not in _counters:
        _counters[path] = TextCounter(vocabulary)
    return _counters[path]


def token_count(text: Column, vocabulary_path: str, df: DataFrame) -> Column:
    """A column with the number of tokens of each ``text`` (0 for null or empty).

    The vocabulary file is read once on the driver and broadcast; its size does
    not depend on the data. Special strings of the vocabulary found in a text
    count as one token each. Texts are never cut.
    """
    shared = df.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary_path, shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    One row per input row, in no order; a repeated row gives a repeated result,
    a null id stays null, and a null text counts as empty. Other columns of
    ``docs`` are not read.
    """
    tokens = token_count(F.col("text"), vocabulary_path, docs)
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

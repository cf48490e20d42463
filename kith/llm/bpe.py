"""Byte-level BPE encoding and decoding with a published vocabulary.

Texts are cut into words by the vocabulary's pattern, and each word's bytes are
merged pair by pair.  The ranks of a word's adjacent pairs sit in the leaves of
a segment tree of minima, so the root names the leftmost pair of lowest rank; a
merge changes three leaves, each updated in logarithmic time.  A word of any
length therefore costs O(n log n).

Encoding is row-local: no shuffle, and a worker holds the vocabulary, one batch
of texts and a bounded cache of merged words.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Merged words kept per Python worker before the cache starts afresh.
CACHE_WORDS = 500_000

# Larger than any leaf of the tree (rank * 2**32 + position).
_NO_PAIR = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairRanks:
    """Segment tree over the ranks of adjacent pairs."""

    def __init__(self, leaves: list[int]):
        self.size = size = 1 << max(0, len(leaves) - 1).bit_length()
        self.tree = tree = [_NO_PAIR] * size + leaves + [_NO_PAIR] * (size - len(leaves))
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b

    def refresh(self, a: int, b: int, c: int) -> None:
        """Restore the minima above three leaves, given in ascending order."""
        tree = self.tree
        a, b, c = a + self.size, b + self.size, c + self.size
        while a > 1:
            a, b, c = a >> 1, b >> 1, c >> 1
            x, y = tree[2 * a], tree[2 * a + 1]
            tree[a] = x if x < y else y
            if b != a:
                x, y = tree[2 * b], tree[2 * b + 1]
                tree[b] = x if x < y else y
            if c != b:
                x, y = tree[2 * c], tree[2 * c + 1]
                tree[c] = x if x < y else y


class Codec(dict):
    """A vocabulary, and the cache from chunks of text to their packed ids."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.byte_ids = {letters[t]: i for t, i in ids.items() if t in letters}
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault((ids[left] << 32) | ids[right], rank << 32)
            self.merged.append(ids[left + right])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.tokens |= {i: t.encode() for t, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if special else None
        self.words = regex.compile(WORD_PATTERN).findall
        self.odd_space = regex.compile(r" (?:\s|$)|[\x1c-\x1f]").search

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        words = self.words(chunk)
        if len(words) == 1:
            packed = array("I", self.merge(chunk.encode())).tobytes()
        else:
            packed = b"".join(map(self.__getitem__, words))
        self[chunk] = packed
        return packed

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word after all merges."""
        ids, rank, merged = [self.byte_ids[b] for b in word], self.ranks.get, self.merged
        n = len(ids)
        if n < 2:
            return ids
        pairs = PairRanks([rank((ids[i] << 32) | ids[i + 1], _NO_PAIR) + i for i in range(n - 1)])
        tree, size = pairs.tree, pairs.size
        following, previous = list(range(1, n + 1)), list(range(-1, n))
        while (low := tree[1]) < _NO_PAIR:
            i = low & 0xFFFFFFFF
            gone = following[i]
            ids[i], ids[gone] = new, _ = merged[low >> 32], -1
            after = following[i] = following[gone]
            previous[after] = i
            tree[size + i] = rank((new << 32) | ids[after], _NO_PAIR) + i if after < n else _NO_PAIR
            if gone < n - 1:
                tree[size + gone] = _NO_PAIR
            else:
                gone = i
            before = previous[i]
            if before >= 0:
                tree[size + before] = rank((ids[before] << 32) | new, _NO_PAIR) + before
            else:
                before = i
            pairs.refresh(before, i, gone)
        return [i for i in ids if i >= 0]

    def chunks(self, text: str) -> list[str]:
        """``text`` cut at word boundaries, quickly where it can be.

        A word takes the one space before it, so every space that a visible
        character follows starts a word.  Other spacing needs the pattern.
        """
        if self.odd_space(text):
            return self.words(text)
        first, *others = text.split(" ")
        return [first, *[" " + chunk for chunk in others]]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as packed native uint32."""
        parts = self.split_special(text) if self.split_special else [text]
        return b"".join(
            self.special[part] if k % 2 else b"".join(map(self.__getitem__, self.chunks(part)))
            for k, part in enumerate(parts)
        )

    def decode(self, packed: bytes) -> str:
        ids = array("I")
        ids.frombytes(packed)
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def _codec(vocabulary: str) -> Codec:
    """One codec per worker process, kept between tasks."""
    key = hash(vocabulary)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer JSON file with byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of each text as binary: little-endian uint32, end to end.

    Null texts count as empty and give no ids.  The names of special tokens
    inside a text become those tokens.  Decoding the result gives the text back.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary)
        for packed in batches:
            yield pd.Series([codec.decode(p or b"") for p in packed], dtype=object)

    return decoded(ids)

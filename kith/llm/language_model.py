"""Word n-gram model with interpolated modified Kneser-Ney smoothing.

Spark counts the corpus; the model is a folder of sorted hash arrays which workers map
into memory, so a worker holds only the pages it reads.  Words are known by a 64-bit hash,
and a word's place in the sorted hashes is its number.  Phrases are counted as rows of
numbers and stored by a hash.

The longest phrases come first.  Phrases with the same context, that is all words but the
last, are in one shard, where the sums over what follows the context are made.  Each
different phrase then counts once for the phrase without its first word, which gives the
next shorter ones, down to single words.

A shard is built by one task from counts that were summed before the shuffle, and written
under its final name only when complete, so a repeated task does no harm.  The folder has
to be one that all machines mount, as memory mapping needs a file system.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.session import scratch_path

# Ends every text, and stands before its first word; no word holds a space.
END = np.uint64(xxhash.xxh64_intdigest(b" "))

# Hashes of words kept per Python worker before the cache starts afresh.
CACHE_WORDS = 1_000_000

# Texts are worked on together up to this many bytes.
BYTES_PER_RUN = 8 << 20

# Text whose phrases make up one shard.
BYTES_PER_SHARD = 16 << 20

# Arrays that a worker has mapped at a time; Linux allows a process some 65,000.
MOST_MAPPED = 50_000

ORDER = 3

# The code of figures that are told elsewhere.
RARE = 255

COUNTS = "shard int, keys binary, counts binary"
PHRASES = "shard int, phrases binary, of_each array<long>"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word or b" ")
        return value


def tokens_of(texts: list[bytes | None], known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different tokens in order, which of them each token is, and where each text begins.

    A-Z are lower-cased, words split at ASCII white space, and each text gets one end: the
    empty word after the space that is put behind it.
    """
    stripped = ((text or b"").lower().strip() for text in texts)
    ended = pa.array([text and text + b" " for text in stripped], pa.binary()).view(pa.string())
    split = pc.ascii_split_whitespace(ended)
    tokens, lengths = split.flatten().dictionary_encode(), split.value_lengths().to_numpy().astype(np.int64)
    words = tokens.dictionary.view(pa.binary()).to_pylist()
    hashes, place = np.unique(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), return_inverse=True)
    return hashes, place[tokens.indices.to_numpy()], np.cumsum(lengths) - lengths


def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches in runs of about ``BYTES_PER_RUN`` of text."""
    for batch in batches:
        run = batch["text"].str.len().fillna(0).cumsum() // BYTES_PER_RUN
        for _, rows in batch.groupby(run):
            yield rows


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def shard_rows(keys: np.ndarray, counts: np.ndarray, borders: np.ndarray) -> pd.DataFrame:
    """Sorted keys and their counts as one packed row per shard."""
    cuts = [*np.searchsorted(keys, borders), len(keys)]
    rows = [(i, keys[a:b].tobytes(), counts[a:b].astype(np.int64).tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pd.DataFrame(rows, columns=["shard", "keys", "counts"])


def _gathered(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in group["keys"]])
    return summed(keys, np.concatenate([np.frombuffer(c, np.int64) for c in group["counts"]]))


def _save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    path = os.path.join(folder, f"{name}-{shard}.npy")
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with open(unfinished, "wb") as file:
        np.save(file, values)
    os.replace(unfinished, path)


def smallest(values: np.ndarray) -> np.ndarray:
    """The same counts in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _of_each(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and 3 or more."""
    return [*(int((counts == n).sum()) for n in (1, 2, 3, 4)), int((counts >= 3).sum())]


def discounts(of_each: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = of_each[:4]
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 0.75, 0.9])  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


@dataclass
class KneserNey:
    """A fitted model: the folder of its arrays, and the figures that are kept outside."""

    folder: str
    order: int
    shard_bits: int
    words_in_shard: dict[int, int] = field(default_factory=dict)
    tokens: int = 0
    words: int = 0
    pairs: int = 0
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    left_for_unseen: float = 1.0

    @property
    def shards(self) -> int:
        return 1 << self.shard_bits

    def hash_borders(self) -> np.ndarray:
        return np.array([(i << 64) // self.shards for i in range(self.shards)], dtype=np.uint64)

    def number_borders(self) -> np.ndarray:
        """First word number of each shard of figures by word."""
        return np.array([i * self.words // self.shards for i in range(self.shards + 1)], dtype=np.uint64)

    def shard_of(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts >> np.uint64(63 - self.shard_bits) >> np.uint64(1)).astype(np.int64)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two numbers below 2**32 in one."""
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


def distinct(columns: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Different phrases in order, given as one column of numbers per word, with their counts added up."""
    state, known = columns[0], []
    for column in columns[1:]:
        keys = joined(state, column)
        if counts is None and len(known) == len(columns) - 2:
            keys, counts = np.unique(keys, return_counts=True)
        else:
            keys, state = np.unique(keys, return_inverse=True)
            if len(known) == len(columns) - 2:
                counts = np.bincount(state, counts, len(keys)).astype(np.int64)
        known.append(keys)
    words, at = [], np.arange(len(known[-1]))
    for keys in reversed(known):
        words.append(keys[at] & np.uint64(0xFFFFFFFF))
        at = (keys[at] >> np.uint64(32)).astype(np.int64)
    return [at.astype(np.uint64), *reversed(words)], counts


def mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a context with one more word."""
    value = (context + word.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(31))


def context_of(words: list[np.ndarray]) -> np.ndarray:
    value = np.zeros(len(words[0]), np.uint64)
    for column in words:
        value = mixed(value, column)
    return value


def in_planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which pack better."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def phrase_rows(model: KneserNey, columns: list[np.ndarray], counts: np.ndarray) -> pd.DataFrame:
    """Different phrases and their counts as one packed row per shard."""
    if len(columns) > 1:
        shard = model.shard_of(context_of(columns[:-1]))
    else:
        shard = np.searchsorted(model.number_borders(), columns[0], side="right") - 1
    order, pack = np.argsort(smallest(shard), kind="stable"), zstandard.ZstdCompressor(level=1).compress
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = []
    for own in np.split(order, cuts[1:]) if len(order) else []:
        first = np.diff(columns[0][own], prepend=np.zeros(1, columns[0].dtype))  # ordered, so steps are small
        data = b"".join([*map(in_planes, (first, *(column[own] for column in columns[1:]))), counts[own].tobytes()])
        rows.append((int(shard[own[0]]), pack(data), None))
    return pd.DataFrame(rows, columns=["shard", "phrases", "of_each"])


def phrases_in(group: pd.DataFrame, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """All phrases of packed rows, end to end, and their counts."""
    parts = []
    for data in group["phrases"]:
        data = zstandard.ZstdDecompressor().decompress(data)
        n = len(data) // (4 * length + 8)
        planes = np.frombuffer(data, np.uint8, 4 * n * length).reshape(length, 4, n)
        first, *others = (np.ascontiguousarray(own.T).view(np.uint32)[:, 0] for own in planes)
        parts.append((np.cumsum(first, dtype=np.uint32), *others, np.frombuffer(data, np.int64, n, 4 * n * length)))
    *columns, counts = (np.concatenate(part) for part in zip(*parts))
    return columns, counts


def store_hashed(folder: str, name: str, shard: int, hashes: np.ndarray, figures: np.ndarray) -> None:
    """Sorted hashes with a row of figures each.

    The first bits of a hash choose a bucket of about sixteen; the next 32 are stored.  Equal rows of
    figures are stored once.  The 255 most frequent are told in a byte, the others in a list of their own.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    bits = max(1, (len(hashes) // 16).bit_length())
    starts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    _, first, kinds, sizes = np.unique(context_of(list(figures.T)), return_index=True, return_inverse=True, return_counts=True)
    by_size = np.argsort(-sizes)
    codes = np.argsort(by_size)[kinds[order]]
    rare = np.flatnonzero(codes >= RARE)
    _save(folder, f"{name}.start", shard, starts.astype(np.uint32))
    _save(folder, f"{name}.hash", shard, (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32))
    _save(folder, f"{name}.code", shard, np.minimum(codes, RARE).astype(np.uint8))
    _save(folder, f"{name}.rare", shard, np.stack([rare, codes[rare]]))
    _save(folder, f"{name}.figures", shard, figures[first[by_size]])


@lru_cache(maxsize=MOST_MAPPED)
def _mapped(path: str) -> np.ndarray | None:
    """A stored array, mapped into memory without keeping its file open.

    A large model has more arrays than a process may have open files.
    """
    if not os.path.exists(path):
        return None
    with open(path, "rb") as file:
        np.lib.format.read_magic(file)
        shape, by_column, dtype = np.lib.format.read_array_header_1_0(file)
        start = file.tell()
    with pa.memory_map(path) as file:
        data = file.read_buffer()
    return np.ndarray(shape, dtype, data, start, order="F" if by_column else "C")


class Arrays:
    """Read access to the model's arrays."""

    def __init__(self, model: KneserNey):
        self.model = model
        sizes = [model.words_in_shard.get(i, 0) for i in range(model.shards)]
        self.offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)

    def shard(self, name: str, i: int) -> np.ndarray | None:
        return _mapped(os.path.join(self.model.folder, f"{name}-{i}.npy"))

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1 if unknown) and counts of words, given by sorted hashes."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        cuts = [*np.searchsorted(hashes, self.model.hash_borders()), len(hashes)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and (own := self.shard("word", i)) is not None and len(own):
                at = np.minimum(np.searchsorted(own, hashes[a:b]), len(own) - 1)
                hit = np.flatnonzero(own[at] == hashes[a:b])
                numbers[a + hit], counts[a + hit] = self.offsets[i] + at[hit], self.shard("count", i)[at[hit]]
        return numbers, counts

    def preceded(self, numbers: np.ndarray) -> np.ndarray:
        """How many different words stand before each word; numbers of -1 give 0."""
        borders, values = self.model.number_borders().astype(np.int64), np.zeros(len(numbers))
        place = np.searchsorted(borders, numbers, side="right") - 1
        for i in np.unique(place[numbers >= 0]).tolist():
            own = np.flatnonzero(place == i)
            values[own] = self.shard("preceded", i)[numbers[own] - borders[i]]
        return values

    def figures(self, name: str, width: int, shards: list[tuple[int, np.ndarray]], hashes: np.ndarray) -> np.ndarray:
        """The figures stored under each hash, zeros where there are none; ``shards`` says which to seek where."""
        out = np.zeros((len(hashes), width), np.int64)
        for i, own in shards:
            if (starts := self.shard(f"{name}.start", i)) is None or not starts[-1]:
                continue
            bits, stored, sought = np.uint64((len(starts) - 1).bit_length() - 1), self.shard(f"{name}.hash", i), hashes[own]
            bucket, rest = (sought >> (np.uint64(64) - bits)).astype(np.int64), (sought << bits >> np.uint64(32)).astype(np.uint32)
            low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
            for step in 1 << np.arange(int((end - low).max()).bit_length())[::-1]:
                at = low + (step - 1)  # all before it are smaller if it is
                low += step * ((stored.take(at, mode="clip") < rest) & (at < end))
            hit = np.flatnonzero((low < end) & (stored.take(low, mode="clip") == rest))
            code = self.shard(f"{name}.code", i)[low[hit]].astype(np.int64)
            elsewhere = np.flatnonzero(code == RARE)
            rare, codes = self.shard(f"{name}.rare", i)
            code[elsewhere] = codes[np.searchsorted(rare, low[hit[elsewhere]])]
            out[own[hit]] = self.shard(f"{name}.figures", i)[code]
        return out


def _before(values: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The value before each token; ``end`` before the first of a text."""
    out = np.roll(values, 1)
    out[starts] = end
    return out


def with_contexts(numbers: np.ndarray, starts: np.ndarray, end: int, order: int) -> list[np.ndarray]:
    """The ``order`` - 1 words before each token, and the token; ends stand before a text."""
    columns = [numbers]
    for _ in range(order - 1):
        columns.append(_before(columns[-1], starts, end))
    return columns[::-1]


def fit(texts: DataFrame, order: int = ORDER, folder: str | None = None) -> KneserNey:
    """Count ``texts (text)`` and store the model in a new folder; null texts count as empty.

    ``order`` is the length of the longest phrases, two words at least.  ``folder`` must not exist
    yet and be mounted on all machines.  By default it lies in the shared work folder.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = texts.sparkSession
    place = urlparse(folder or scratch_path(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map files of {place.scheme}: into memory; name a mounted folder")
    os.makedirs(place.path)
    texts = texts.select(F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = KneserNey(place.path, order, (size // BYTES_PER_SHARD).bit_length())

    def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            tokens = (tokens_of(list(run["text"]), known) for run in runs([batch]))
            found = [(hashes, np.bincount(at)) for hashes, at, _ in tokens]
            if found:
                yield shard_rows(*summed(*map(np.concatenate, zip(*found))), model.hash_borders())

    def store_words(group: pd.DataFrame) -> pd.DataFrame:
        shard, (hashes, counts) = int(group["shard"].iloc[0]), _gathered(group)
        _save(model.folder, "word", shard, hashes)
        _save(model.folder, "count", shard, smallest(counts))
        return pd.DataFrame({"shard": [shard], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    stored = texts.mapInPandas(word_counts, COUNTS).groupBy("shard").applyInPandas(store_words, "shard int, words long, tokens long")
    for row in stored.collect():  # one row per shard
        model.words_in_shard[row.shard] = row.words
        model.words += row.words
        model.tokens += row.tokens
    if not model.words:
        return model
    if model.words >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")

    def longest_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, arrays = WordHashes(), Arrays(model)
        end = int(arrays.words(np.array([END]))[0][0])
        for run in runs(batches):
            hashes, at, starts = tokens_of(list(run["text"]), known)
            yield phrase_rows(model, *distinct(with_contexts(arrays.words(hashes)[0][at], starts, end, order)))

    def store_phrases(group: pd.DataFrame, length: int) -> pd.DataFrame:
        """Stores a shard's phrases and contexts; returns the phrases without their first words."""
        shard, (columns, counts) = int(group["shard"].iloc[0]), distinct(*phrases_in(group, length))
        contexts = context_of(columns[:-1])
        store_hashed(model.folder, f"phrase{length}", shard, mixed(contexts, columns[-1]), counts[:, None])
        first = np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1])))
        sums = [np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts >= 3)]
        sums = np.stack(sums, axis=1)
        if length > 2:  # a context seen once needs no entry, unless it stands before a text: it is a known phrase
            end = Arrays(model).words(np.array([END]))[0][0]
            kept = (sums[:, 0] > 1) | np.all([column[first] == end for column in columns[:-1]], axis=0)
            first, sums = first[kept], sums[kept]
        store_hashed(model.folder, f"context{length}", shard, contexts[first], sums)
        if length > 2:
            rows = phrase_rows(model, *distinct(columns[1:]))
        else:
            numbers, before = np.unique(columns[1], return_counts=True)
            rows = phrase_rows(model, [numbers], before)
        own = sum((row for row in group["of_each"] if row is not None), np.zeros(5 * order, np.int64))
        own[5 * length - 5 : 5 * length] += _of_each(counts)
        return rows.assign(of_each=[own] + [None] * (len(rows) - 1))

    def storing(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        return lambda group: store_phrases(group, length)

    def store_words_before(group: pd.DataFrame) -> pd.DataFrame:
        """Stores how many different words stand before each word of a shard."""
        shard, ((numbers,), counts) = int(group["shard"].iloc[0]), phrases_in(group, 1)
        low, high = model.number_borders()[shard : shard + 2].astype(np.int64)
        before = np.bincount(numbers - low, counts, high - low).astype(np.int64)
        _save(model.folder, "preceded", shard, smallest(before))
        own = sum((row for row in group["of_each"] if row is not None), np.zeros(5 * order, np.int64))
        own[:5] += _of_each(before)
        return pd.DataFrame({"pairs": [int(before.sum())], "of_each": [own]})

    phrases = texts.mapInPandas(longest_phrases, PHRASES)
    for length in range(order, 1, -1):
        phrases = phrases.groupBy("shard").applyInPandas(storing(length), PHRASES)
    stored = phrases.groupBy("shard").applyInPandas(store_words_before, "pairs long, of_each array<long>").collect()  # one row per shard
    of_each = np.sum([row.of_each for row in stored], axis=0).reshape(order, 5).tolist()
    model.pairs = sum(row.pairs for row in stored)
    model.discounts = {length: discounts(own) for length, own in enumerate(of_each, 1)}
    taken = model.discounts[1][1:] @ [of_each[0][0], of_each[0][1], of_each[0][4]]
    model.left_for_unseen = taken / model.pairs
    return model


def by_shard(shard: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each shard with the places where it stands."""
    order = np.argsort(smallest(shard), kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1)
    return [(int(shard[own[0]]), own) for own in parts]


def chances(model: KneserNey, arrays: Arrays, numbers: np.ndarray, at: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The probability of each token after those before it.

    ``numbers`` are those of the different words, ``at`` says which of them each token is, and ``end``
    which is the end.  All but the longest phrases are sought once, however often they occur.
    """
    before, off = arrays.preceded(numbers), model.discounts
    chance = (before - off[1][np.minimum(before, 3).astype(int)]) / model.pairs + model.left_for_unseen / (model.words + 1)
    chance, phrase, ends, hashes = chance[at], at, end, context_of([numbers])
    for length in range(2, model.order + 1):
        context, shard = _before(phrase, starts, ends), model.shard_of(hashes)
        sums = arrays.figures(f"context{length}", 4, by_shard(shard), hashes)
        if length > 2:
            sums[(sums[:, 0] == 0) & (counts > 0)] = (1, 1, 0, 0)
        if length < model.order:
            different, phrase = np.unique(np.append(joined(context, at), joined(np.array([ends]), np.array([end]))), return_inverse=True)
            phrase, ends = phrase[:-1], phrase[-1]
            first, last = (different >> np.uint64(32)).astype(np.int64), (different & np.uint64(0xFFFFFFFF)).astype(np.int64)
        else:
            phrase, first, last = slice(None), context, at
        hashes = mixed(hashes[first], numbers[last])
        counts = arrays.figures(f"phrase{length}", 1, by_shard(shard[first]), hashes)[:, 0]
        known, left = sums[context, 0], sums[:, 1:] @ off[length][1:]
        longer = ((counts - off[length][np.minimum(counts, 3)])[phrase] + left[context] * chance) / np.maximum(known, 1)
        chance = np.where(known > 0, longer, chance)
    return chance


def score_batch(model: KneserNey, arrays: Arrays, texts: list[bytes | None], known: WordHashes) -> pd.DataFrame:
    """Sums over each text's tokens; see ``score``."""
    hashes, at, starts = tokens_of(texts, known)
    numbers, counts = arrays.words(hashes)
    base = np.log10((counts + 1) / (model.tokens + model.words + 1))
    if model.words:
        chance = chances(model, arrays, numbers, at, starts, int(np.searchsorted(hashes, END)))
    else:
        chance = np.ones(len(at))
    return pd.DataFrame({
        "n_tokens": np.diff(np.append(starts, len(at))),
        "n_known": np.add.reduceat((counts > 0).astype(np.int64)[at], starts),
        "base_score": np.add.reduceat(base[at], starts),
        "score": np.add.reduceat(np.log10(chance), starts),
    })


def score(model: KneserNey, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_tokens, n_known, base_score, score, perplexity)`` of each document.

    ``score`` is the log10 probability of the text and its end.  ``base_score`` is that of
    an add-one unigram model, for comparison.  Null texts count as empty: they have an end.
    """
    rows = documents.select(id_column, F.col(text_column).cast("binary").alias("text"))
    id_type = rows.schema[0].dataType.simpleString()

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, arrays = WordHashes(), Arrays(model)
        for run in runs(batches):
            found = score_batch(model, arrays, list(run["text"]), known)
            found.insert(0, id_column, run[id_column].to_numpy())
            yield found.assign(perplexity=10 ** (-found["score"] / found["n_tokens"]))

    return rows.mapInPandas(
        scored, f"`{id_column}` {id_type}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    )

"""Phrase collocations, mined with weighted acyclic automata.

The corpus is dealt into shards of bounded size.  A shard's phrases, in order, make an
automaton whose arcs are words and whose last arcs carry the phrases' counts; equal
beginnings share their arcs.  Its automaton is cut by ranges of phrase beginnings.  For
each range, one task unites the automata of all shards and adds up their weights.

Phrases of one and two words come first.  Each shard then hears which of its own pairs
are frequent in the whole corpus, and counts phrases of three and four words only where
all pairs are: others cannot be frequent.  Nothing is lost, and no shard needs to know
more than its own words.

A collocation is judged against its parts, which are frequent phrases themselves.  Their
counts are looked up by composition: the asked parts walk through the automaton of their
range together, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.topk import top_k_per_group
from kith.session import cut_lineage

LEAST_COUNT = 30
MOST_WORDS = 4
UNKNOWN_LANGUAGE = "und"

SHARD_BYTES = 10 << 20
# Text whose phrases make up one range.
RANGE_BYTES = 10 << 20

# Ends a piece of text.  No UTF-8 text holds this byte.
CUT = b"\xff"
_FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + CUT * 10
)


@dataclass
class CountAutomaton:
    """Phrases of equally many words with their counts.

    ``labels[d]`` holds the words of all arcs at depth d, ordered by the phrases that lead to
    them.  ``fans[d]`` says how many arcs leave the state behind each of them.
    """

    labels: list[np.ndarray]
    fans: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def built(cls, paths: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From distinct phrases in order, one per row; an arc begins where a phrase leaves the one before it."""
        new, labels, fans, before = np.zeros(len(paths), bool), [], [], None
        new[:1] = True
        for depth in range(paths.shape[1]):
            new[1:] |= paths[1:, depth] != paths[:-1, depth]
            starts = np.flatnonzero(new)
            labels.append(paths[starts, depth])
            if before is not None:
                fans.append(np.diff(np.append(np.searchsorted(starts, before), len(starts))))
            before = starts
        return cls(labels, fans, counts)

    def paths(self) -> np.ndarray:
        """The phrases, one per row."""
        columns = [self.labels[0]]
        for fan, labels in zip(self.fans, self.labels[1:]):
            columns = [np.repeat(column, fan) for column in columns] + [labels]
        return np.stack(columns, axis=1)

    @classmethod
    def united(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """All phrases of the automata, with their weights summed."""
        paths = np.concatenate([one.paths() for one in automata])
        order = np.lexsort(paths.T[::-1])
        paths, counts = paths[order], np.concatenate([one.counts for one in automata])[order]
        first = np.flatnonzero(np.concatenate(([True], (paths[1:] != paths[:-1]).any(axis=1))))[: len(paths)]
        return cls.built(paths[first], np.add.reduceat(counts, first) if len(first) else counts)

    def frequent(self, least: int) -> CountAutomaton:
        kept = self.counts >= least
        return CountAutomaton.built(self.paths()[kept], self.counts[kept])

    def composed(self, asked: np.ndarray) -> np.ndarray:
        """The counts of the phrases in the rows of ``asked``, 0 for those not accepted."""
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.labels[0]))
        for depth, labels in enumerate(self.labels):
            end, words = high, asked[:, depth]
            while (open_ := low < high).any():
                middle = np.where(open_, (low + high) // 2, 0)
                below = open_ & (labels[middle] < words)
                low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
            at = np.minimum(low, len(labels) - 1)
            found = (low < end) & (labels[at] == words) if len(labels) else np.zeros(len(asked), bool)
            if depth == len(self.fans):
                return np.where(found, self.counts[at] if len(labels) else 0, 0)
            ends = np.append(0, np.cumsum(self.fans[depth]))
            low, high = np.where(found, ends[at], 0), np.where(found, ends[at + 1] if len(labels) else 0, 0)

    def packed(self) -> bytes:
        """Sizes, labels, then fans and counts in a byte each; those from 255 on follow in full."""
        sizes = np.array([len(self.labels), *map(len, self.labels)], np.int64)
        numbers = np.concatenate([*self.fans, self.counts]).astype(np.int64)
        small = np.minimum(numbers, 255).astype(np.uint8)
        return b"".join(part.tobytes() for part in (sizes, *self.labels, small, numbers[small == 255]))

    @classmethod
    def unpacked(cls, data: bytes) -> CountAutomaton:
        depth = int(np.frombuffer(data, np.int64, 1)[0])
        sizes = np.frombuffer(data, np.int64, depth, 8).tolist()
        labels = np.frombuffer(data, np.uint64, sum(sizes), 8 * (depth + 1))
        at = 8 * (depth + 1 + len(labels))
        small = np.frombuffer(data, np.uint8, len(labels), at)
        numbers = small.astype(np.int64)
        numbers[small == 255] = np.frombuffer(data, np.int64, -1, at + len(small)) if len(data) > at + len(small) else 0
        cuts = np.cumsum(sizes)[:-1]
        *fans, counts = np.split(numbers, cuts)
        return cls(np.split(labels, cuts), fans, counts)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def short_hash(hashes: np.ndarray) -> np.ndarray:
    """Enough to tell a shard's frequent pairs; a pair taken for one by chance is only counted in vain."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def range_of(paths: np.ndarray, ranges: int) -> np.ndarray:
    """Where phrases belong: by the first word and the first bits of the second.

    The bits split the phrases that begin with a common word; there are more of them the more ranges there are.
    """
    bits = max(1, ranges.bit_length() - 2)
    second = paths[:, 1] >> np.uint64(64 - bits) if paths.shape[1] > 1 else np.zeros(len(paths), np.uint64)
    return ((pair_hash(paths[:, 0], second) >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)


class Numbers(dict):
    """Numbers the words of one language in the order they come, after those of earlier languages."""

    def __init__(self, names: list[bytes], language: bytes):
        self.names, self.language = names, language
        self[CUT] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(self.language + b" " + word)
        return number


def words_of(shard: pd.DataFrame) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """The shard's words, end to end, as places in a list of names ordered by hash; -1 where a piece ends.

    A name is the language, a space and the word.  A name without a word stands for all words
    of its language.  Returns the places, the names, their hashes and how often each occurs.
    """
    names, parts, totals = [CUT], [np.zeros(1, np.int64)], {}
    for language, texts in shard.groupby("lang")["text"]:
        numbers = Numbers(names, language.encode())
        words = CUT.join([*texts, b""]).translate(_FOLDED).replace(CUT, b" " + CUT + b" ").split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        totals[numbers[b""]] = np.count_nonzero(parts[-1])
    words = np.concatenate(parts)
    counts = np.bincount(words, minlength=len(names))
    for number, total in totals.items():
        counts[number] = total
    hashes = np.array([0] + [xxhash.xxh64_intdigest(name) for name in names[1:]], np.uint64)
    order = np.argsort(hashes[1:]) + 1
    place = np.full(len(names), -1)
    place[order] = np.arange(len(order))
    return place[words], [names[i] for i in order], hashes[order], counts[order]


def _counted(states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One more word for each phrase: the distinct longer phrases by state and word, each one's number, and the counts."""
    keys, numbers, counts = np.unique(states << 32 | words, return_inverse=True, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, numbers, counts


def _by_range(paths: np.ndarray, counts: np.ndarray, ranges: int) -> dict[int, tuple[np.ndarray, CountAutomaton]]:
    """Which of the ordered phrases each range gets, and their automaton."""
    home = range_of(paths, ranges)
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.diff(home[order], prepend=-1))
    parts = np.split(order, cuts[1:]) if len(order) else []
    return {int(home[own[0]]): (own, CountAutomaton.built(paths[own], counts[own])) for own in parts}


def short_phrases(shard: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """Automata of a shard's words and pairs, one row for each range."""
    words, names, hashes, counts = words_of(shard)
    singles = _by_range(hashes[:, None], counts, ranges)
    at = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
    first, second, _, n = _counted(words[at], words[at + 1])
    pairs = _by_range(np.stack([hashes[first], hashes[second]], axis=1), n, ranges)
    rows = []
    for place in singles.keys() | pairs.keys():
        own = singles[place][0] if place in singles else []
        rows.append((place, int(shard["shard"].iloc[0]), CUT.join(names[i] for i in own), counts[own].tobytes() if len(own) else b"",
                     pairs[place][1].packed() if place in pairs else None))
    return pd.DataFrame(rows, columns=["range", "shard", "names", "counts", "pairs"])


def united_short(group: pd.DataFrame, least: int) -> pd.DataFrame:
    """The frequent words and pairs of a range, and for each shard the hashes of its own frequent pairs.

    The row without a shard holds what is frequent; languages stay whatever their size.
    """
    rows, words = [], group[group["names"].str.len() > 0]
    singles, names = b"", b""
    if len(words):
        known, shards = {}, []
        for listed, counts in zip(words["names"], words["counts"]):
            own = {xxhash.xxh64_intdigest(name): name for name in listed.split(CUT)}
            shards.append(CountAutomaton.built(np.array(list(own), np.uint64)[:, None], np.frombuffer(counts, np.int64)))
            known.update(own)
        total = CountAutomaton.united(shards)
        named = [known[word] for word in total.labels[0].tolist()]
        kept = np.array([name.endswith(b" ") for name in named]) | (total.counts >= least)
        singles = CountAutomaton.built(total.paths()[kept], total.counts[kept]).packed()
        names = CUT.join(named[i] for i in np.flatnonzero(kept))
    held = group.dropna(subset=["pairs"])
    pairs = b""
    if len(held):
        shards = [CountAutomaton.unpacked(data) for data in held["pairs"]]
        frequent = CountAutomaton.united(shards).frequent(least)
        pairs = frequent.packed()
        hashes = np.sort(pair_hash(*frequent.paths().T))
        for shard, automaton in zip(held["shard"], shards):
            own = pair_hash(*automaton.paths().T)
            own = own[np.isin(own, hashes)]
            if len(own):
                rows.append((int(shard), None, None, None, None, short_hash(own).tobytes()))
    return pd.DataFrame([(None, int(group["range"].iloc[0]), singles, names, pairs, None), *rows],
                        columns=["shard", "range", "singles", "names", "pairs", "frequent"], dtype="object")


def long_phrases(shard: pd.DataFrame, frequent: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """Automata of a shard's phrases of three and four words whose pairs are all frequent, one row for each range."""
    columns = ["range", "triples", "quads"]
    if shard.empty or frequent.empty:
        return pd.DataFrame([], columns=columns)
    words, _, hashes, _ = words_of(shard)
    at = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
    first, second, number, _ = _counted(words[at], words[at + 1])
    wanted = np.concatenate([np.frombuffer(data, np.uint32) for data in frequent["frequent"]])
    known = np.isin(short_hash(pair_hash(hashes[first], hashes[second])), wanted)
    state = np.full(len(words), -1)
    state[at] = np.where(known[number], number, -1)
    paths, parts = np.stack([first, second], axis=1), []
    linked = state >= 0
    for more in (1, 2):
        at = np.flatnonzero((state >= 0) & np.append(linked[more:], np.zeros(more, bool)))
        before, last, number, counts = _counted(state[at], words[at + more + 1])
        paths = np.column_stack([paths[before], last])
        parts.append(_by_range(hashes[paths], counts, ranges))
        state = np.full(len(state), -1)
        state[at] = number
    packed = lambda part, place: part[place][1].packed() if place in part else None
    rows = [(place, *(packed(part, place) for part in parts)) for place in parts[0].keys() | parts[1].keys()]
    return pd.DataFrame(rows, columns=columns)


def united_long(group: pd.DataFrame, least: int) -> pd.DataFrame:
    """The frequent phrases of three and four words of a range."""
    united = []
    for column in ("triples", "quads"):
        shards = [CountAutomaton.unpacked(data) for data in group[column].dropna()]
        united.append(CountAutomaton.united(shards).frequent(least).packed() if shards else b"")
    return pd.DataFrame([(int(group["range"].iloc[0]), *united)], columns=["range", "triples", "quads"], dtype="object")


def frequent_phrases(documents: DataFrame, id_column: str, text_column: str, lang_column: str, least: int) -> tuple[DataFrame, DataFrame, int]:
    """Automata of all phrases that occur ``least`` times, one row for each range; all words' names; the number of ranges."""
    text = F.col(text_column).cast("binary")
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards, ranges = size // SHARD_BYTES + 1, size // RANGE_BYTES + 1
    placed = documents.select(
        F.pmod(F.xxhash64(F.col(id_column), F.col(text_column)), F.lit(shards)).cast("int").alias("shard"),
        F.coalesce(F.col(lang_column), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text.alias("text"),
    ).where("text IS NOT NULL")
    short = cut_lineage(
        placed.groupBy("shard")
        .applyInPandas(lambda shard: short_phrases(shard, ranges), "range int, shard int, names binary, counts binary, pairs binary")
        .groupBy("range")
        .applyInPandas(
            lambda group: united_short(group, least),
            "shard int, range int, singles binary, names binary, pairs binary, frequent binary",
        )
    )
    long = (
        placed.groupBy("shard")
        .cogroup(short.where("shard IS NOT NULL").select("shard", "frequent").groupBy("shard"))
        .applyInPandas(lambda shard, frequent: long_phrases(shard, frequent, ranges), "range int, triples binary, quads binary")
        .groupBy("range")
        .applyInPandas(lambda group: united_long(group, least), "range int, triples binary, quads binary")
    )
    totals = short.where("shard IS NULL")
    return cut_lineage(totals.select("range", "singles", "pairs").join(long, "range", "left")), totals, ranges


DEPTHS = ["singles", "pairs", "triples", "quads"]


def _parts_of(automata: DataFrame, ranges: int) -> DataFrame:
    """Both parts of every cut of every phrase, with the range that knows the part."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for n, data in enumerate((row.pairs, row.triples, row.quads), 2):
                    automaton = data and CountAutomaton.unpacked(data)
                    if not automaton or not len(automaton.counts):
                        continue
                    paths = automaton.paths()
                    phrases = list(paths.view(np.int64))
                    for k in range(1, n):
                        for side, part in enumerate((paths[:, :k], paths[:, k:])):
                            yield pd.DataFrame({
                                "range": range_of(part, ranges), "phrase": phrases, "a": automaton.counts,
                                "k": k, "side": side, "part": list(part.view(np.int64)),
                            })

    return automata.select("pairs", "triples", "quads").mapInPandas(
        cut, "range int, phrase array<long>, a long, k int, side int, part array<long>"
    )


def _looked_up(asked: pd.DataFrame, automata: pd.DataFrame) -> pd.DataFrame:
    """The counts of the parts, found by composing them with the automata of their range."""
    counts, lengths = np.zeros(len(asked), np.int64), asked["part"].str.len().to_numpy()
    for n, column in enumerate(DEPTHS, 1):
        own = np.flatnonzero(lengths == n)
        if len(own):
            paths = np.stack(asked["part"].to_numpy()[own]).astype(np.int64).view(np.uint64)
            counts[own] = CountAutomaton.unpacked(automata[column].iloc[0]).composed(paths)
    return asked[["phrase", "a", "k", "side"]].assign(n=counts)


def collocations(
    documents: DataFrame, per_language: int, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
    least: int = LEAST_COUNT,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``per_language`` strongest collocations.

    A phrase has two to four words, within a piece between punctuation marks, and occurs ``a`` times,
    ``least`` or more.  A cut divides it into parts that occur ``l`` and ``r`` times, and scores
    2,000,000 * a / (l + r), rounded down; the weakest cut counts.  Phrases inside a longer one that
    occurs at least 0.8 times as often are left out.  ``n`` counts all words of the language.

    Null texts have no words, and documents without a language share the language ``und``.  An empty
    table gives an empty result.  Rows that agree in id and text are counted in one task.
    """
    automata, totals, ranges = frequent_phrases(documents, id_column, text_column, lang_column, least)
    parts = (
        _parts_of(automata, ranges).groupBy("range").cogroup(automata.groupBy("range"))
        .applyInPandas(_looked_up, "phrase array<long>, a long, k int, side int, n long")
    )
    of_side = lambda side: F.max(F.when(F.col("side") == side, F.col("n")))
    cuts = parts.groupBy("phrase", "a", "k").agg(of_side(0).alias("l"), of_side(1).alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cut_lineage(cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A much longer phrase that is frequent enough has one in between that is, too.
    n = F.size("phrase")
    inner = F.explode(F.array(F.slice("phrase", F.lit(1), n - 1), F.slice("phrase", F.lit(2), n - 1)))
    covered = scored.where(n > 2).select(inner.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    left = scored.join(covered, "phrase", "left").where("longer IS NULL OR 5 * longer < 4 * a").drop("longer")
    return _named(left, totals, per_language)


def _named(phrases: DataFrame, totals: DataFrame, per_language: int) -> DataFrame:
    """Puts words to the phrases, ranks them, and adds the size of each language."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if row.names:
                    known = CountAutomaton.unpacked(row.singles)
                    split = [name.rpartition(b" ") for name in row.names.split(CUT)]
                    yield pd.DataFrame({
                        "word": known.labels[0].view(np.int64), "lang": pd.Series([a.decode() for a, _, _ in split], dtype="object"),
                        "text": pd.Series([b.decode() for _, _, b in split], dtype="object"), "n": known.counts,
                    })

    names = cut_lineage(totals.select("singles", "names").mapInPandas(listed, "word long, lang string, text string, n long"))
    languages = names.where("text = ''").select("lang", "n")
    words = phrases.select("phrase", "a", "cut", F.posexplode("phrase").alias("at", "word")).join(names.drop("n"), "word")
    named = words.groupBy("phrase", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("words"))
    named = named.select("lang", F.array_join("words.text", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return top_k_per_group(named, ["lang"], per_language, order).join(languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )

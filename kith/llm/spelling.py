"""Grouping the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced letter.  Near
words are found with a bit-sliced index: for every position and letter, a bit set says
which words of the vocabulary have that letter there.  A query runs over its letters
once.  One set holds the words that agree so far; three others hold those with one
letter replaced, inserted or left out so far, read at the same, the next or the previous
position.  Each step is a few operations on whole sets, so all words of the vocabulary
are compared at a time.

The vocabulary is dealt to tasks by what one edit leaves alone.  Cut the shorter of two
near words into thirds: the edit touches one of them at most, so the words agree in the
letters of the other two, counted from the start and from the end.  Words that share two
thirds are indexed together.  A pair counts only under the first two thirds it shares.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.meetings import ALONE, dealt, whole_runs
from kith.session import Rounds, cut_lineage

LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3

LETTERS = re.compile("[a-zÀ-ÿ]+")

# Different words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 500_000

# Most words in one index.
WORDS_PER_INDEX = 8_192


def _table(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series(list(counts), dtype="object"), "n": pd.Series(list(counts.values()), dtype="int64")})


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``(word, n)`` of every run of letters, A-Z lower-cased; null texts have none."""
    texts = documents.select(F.col(text_column).alias("text")).where("text IS NOT NULL")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(LETTERS.findall(text.encode().lower().decode()))
                if len(total) >= COUNTED_AT_ONCE:
                    yield _table(total)
                    total.clear()
        yield _table(total)

    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets over a list of words: which have a letter at a position, and which have a length."""

    def __init__(self, words: list[str]):
        self.slices: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        self.all = (1 << len(words)) - 1
        for number, word in enumerate(words):
            bit = 1 << number
            self.lengths[len(word)] |= bit
            for place in enumerate(word):
                self.slices[place] |= bit

    def near(self, word: str) -> int:
        """The set of words that one inserted, deleted or replaced letter tells from ``word``."""
        at = self.slices.get
        same = self.all
        replaced = longer = shorter = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            longer = (longer | same) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
        n, of_length = len(word), self.lengths.get
        return replaced & of_length(n, 0) | (longer | same) & of_length(n + 1, 0) | shorter & of_length(n - 1, 0)


def shared_parts(word: str, shorter: int) -> list[str]:
    """What ``word`` keeps of two thirds, if the shorter word of a near pair has ``shorter`` letters."""
    a, b = shorter // 3, 2 * shorter // 3
    return [word[:b], word[a - shorter :], word[:a] + " " + word[b - shorter :]]


def _keys(word: Column) -> Column:
    """The parts under which a word meets its near ones, for both lengths the shorter one may have."""
    n, keys = F.char_length(word), []
    for shorter in (n, n - 1):
        a, b = F.floor(shorter / 3).cast("int"), F.floor(2 * shorter / 3).cast("int")
        start = lambda length: F.substr(word, F.lit(1), length)
        end = lambda length: F.substr(word, n - length + 1, length)
        for kind, part in enumerate((start(b), end(shorter - a), F.concat_ws(" ", start(a), end(shorter - b)))):
            keys.append(F.struct(shorter.alias("shorter"), F.lit(kind).alias("kind"), part.alias("part")))
    return F.array(*keys)


def near_words(rows: list[tuple[int, str, int]], shorter: int, kind: int) -> Iterator[tuple[str, int, str, int]]:
    """For the words ``(side, word, n)`` of one meeting: how many near words each has there, and the most frequent.

    A part that meets another compares its words with those of the other, a part alone its own.
    """
    rows = sorted(rows, key=lambda row: (-row[2], row[1]))  # the lowest bit is the most frequent word
    for side in {row[0] for row in rows}:
        asking = [row for row in rows if row[0] == side]
        indexed = asking if side == ALONE else [row for row in rows if row[0] == 1 - side]
        index = PositionIndex([word for _, word, _ in indexed])
        earlier: list[dict[str, int]] = [defaultdict(int) for _ in range(kind)]
        for number, (_, word, _) in enumerate(indexed):  # pairs that share an earlier part count under it
            for part, known in zip(shared_parts(word, shorter), earlier):
                known[part] |= 1 << number
        # Of a pair, the shorter word has ``shorter`` letters: two longer ones meet elsewhere.
        exact = index.lengths.get(shorter, 0)
        for _, word, _ in asking:
            near = index.near(word)
            if len(word) > shorter:
                near &= exact
            for part, known in zip(shared_parts(word, shorter), earlier):
                near &= ~known.get(part, 0)
            if near:
                _, best, n = indexed[(near & -near).bit_length() - 1]
                yield word, near.bit_count(), best, n


def near_counts(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` of all words of ``words (word, n)`` that have near ones.

    ``best`` is the near word of largest ``n``, ties to the first in code-point order, as ``(n, word)``.
    """
    keyed = words.select("word", "n", F.explode(_keys(F.col("word"))).alias("key")).where(F.col("key.shorter") >= LEAST_LETTERS)
    met = dealt(keyed, "key", F.col("word"), WORDS_PER_INDEX)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for meetings in whole_runs(batches, "meeting"):
            found: list[tuple] = []
            rows = zip(*(meetings[c].tolist() for c in ("meeting", "shorter", "kind", "side", "word", "n")))
            for (_, shorter, kind), members in groupby(rows, key=lambda row: row[:3]):
                found += near_words([row[3:] for row in members], shorter, kind)
            yield pd.DataFrame(found, columns=["word", "n_near", "near", "near_n"], dtype="object")

    found = (
        met.select("meeting", "key.shorter", "key.kind", "side", "word", "n")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "shorter", "kind")
        .mapInPandas(searched, "word string, n_near long, near string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")).alias("best")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain from each word of ``forms (word, form)`` ends.

    Every round doubles the length of the way that is known.
    """
    rounds = Rounds(forms.sparkSession, "roots")
    ways = rounds.keep(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while not ways.where("open").isEmpty():
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        ways = rounds.keep(
            ways.join(onward, "root", "left").select(
                "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("open")
            )
        )
    return ways.select("word", "root")


def variants(counts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of the words of ``counts (word, n)``.

    Words of fewer than 5 letters or 3 occurrences take no part.  A word's ``form`` is the
    most frequent word near it, if that occurs at least twice as often, else null; ``root`` is
    the end of the chain of forms.  An empty table gives an empty result.
    """
    words = cut_lineage(
        counts.where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_OCCURRENCES)).select("word", "n")
    )
    known = words.join(near_counts(words), "word", "left")
    formed = F.col("best.n") >= 2 * F.col("n")
    known = cut_lineage(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, F.col("best.word")).alias("form"), F.when(formed, F.col("best.n")).alias("form_n"),
        )
    )
    ends = roots(known.where("form IS NOT NULL"))
    return known.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

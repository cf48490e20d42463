"""Spelling variants against comparing all pairs of words, on rows made up for the test."""

import random
from collections import Counter

from kith.llm import spelling


def one_edit(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edited = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (edited | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def plain_variants(counts):
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for word, n in known.items():
        near[word] = [v for v in one_edit(word, "abcé") if v in known]
        best = min(near[word], key=lambda v: (-known[v], v), default=None)
        form[word] = best if best and known[best] >= 2 * n else None
    rows = set()
    for word, n in known.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), known.get(form[word])))
    return rows


def test_variants_match_comparing_all_pairs_also_when_indexes_are_split(spark, monkeypatch):
    pick = random.Random(5)
    counts = {"".join(pick.choices("abcé", weights=[6, 3, 2, 1], k=pick.randrange(3, 10))): pick.randrange(1, 200) for _ in range(1500)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_variants(counts)
    assert sum(row[1] != row[2] for row in expected) > 20  # chains of several forms
    assert set(map(tuple, spelling.variants(table).collect())) == expected
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", 3)
    found = list(map(tuple, spelling.variants(table).collect()))
    assert set(found) == expected and len(found) == len(expected)


def test_words_are_runs_of_letters_and_odd_texts_count(spark):
    texts = [None, "", "12 34", "Ünder uNDER-under_under1under", "é×É", "x" * 100_000, "x" * 100_000]
    found = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert dict(found.collect()) == Counter({"under": 4, "Ünder": 1, "é×É": 1, "x" * 100_000: 2})
    assert list(map(tuple, spelling.variants(found).collect())) == [("under", None, "under", 4, 0, None)]
    assert spelling.variants(found.where("n > 9")).collect() == []

"""Collocations against counting all phrases in one place, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from kith.llm import phrases


def plain_collocations(rows, per_language, least):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {}
    for phrase, a in counts.items():
        lang, words = phrase[0], phrase[1:]
        if len(words) < 2 or a < least:
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        found[phrase] = (score, a, l, r)
    inside = set()
    for (lang, *words), (_, f, _, _) in found.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                if 100 * f >= 80 * found[lang, *words[i : i + n]][1]:
                    inside.add((lang, *words[i : i + n]))
    rows = []
    for lang in sizes:
        left = [(-s, -a, " ".join(p[1:]), l, r) for p, (s, a, l, r) in found.items() if p[0] == lang and p not in inside]
        for rank, (s, a, phrase, l, r) in enumerate(sorted(left, key=lambda x: (x[0], x[1], x[2].encode()))[:per_language], 1):
            rows.append((lang, rank, phrase, -a, l, r, sizes[lang], -s))
    return rows


def spoken_texts():
    pick = random.Random(2)
    words = ["the", "New", "york", "city", "of", "é", "wall street", "B", "b2", "x\x00y", "中"]
    texts = [None, "", " ", "...", "one\vtwo\ttwo", "the " * 3000]
    for _ in range(400):
        texts.append("".join(pick.choice(words[: pick.choice((4, 11))]) + pick.choice((" ", " ", "  ", "\t", ", ", "\n", "!")) for _ in range(60)))
    return [(text, pick.choice(("en", "fr", None, "a b"))) for text in texts]


def test_collocations_match_counting_in_one_place_also_over_many_shards(spark, monkeypatch):
    rows = spoken_texts()
    table = spark.createDataFrame([(i, t, l, 0) for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    expected = plain_collocations(rows, 40, 30)
    assert len(expected) > 100
    assert sorted(map(tuple, phrases.collocations(table, 40).collect())) == sorted(expected)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 30_000)
    assert sorted(map(tuple, phrases.collocations(table, 40).collect())) == sorted(expected)


def test_an_empty_table_and_texts_without_words_give_an_empty_result(spark):
    for rows in ([], [(1, None, "en"), (2, " ", "en")]):
        assert phrases.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 5).collect() == []


def test_automata_unite_and_answer_for_all_their_phrases():
    draw = np.random.default_rng(0)
    shards, expected = [], Counter()
    for _ in range(4):
        paths, counts = np.unique(draw.integers(0, 6, (80, 3), dtype=np.uint64), axis=0, return_counts=True)
        expected.update({tuple(p): c for p, c in zip(paths.tolist(), counts.tolist())})
        shards.append(phrases.CountAutomaton.unpacked(phrases.CountAutomaton.built(paths, counts).packed()))
    asked = np.array([(a, b, c) for a in range(7) for b in range(7) for c in range(7)], dtype=np.uint64)
    found = phrases.CountAutomaton.united(shards).composed(asked)
    assert found.tolist() == [expected[tuple(p)] for p in asked.tolist()]

"""Overlap groups against comparing all pairs, on texts made up for the test."""

import random

import numpy as np
import pytest

from kith.llm import setsketch


def plain_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = {i: plain_set(t) for i, t in enumerate(texts)}
    found = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    return {i: (len(sets[i]), found[i]) for i in sets}


def edited_texts():
    pick = random.Random(3)
    word = lambda: "w%d" % pick.randrange(5000)
    texts = [None, "", " \n", "a", "A", "one two three", "one  two three", "x" * 30_000]
    for _ in range(8):
        original = [word() for _ in range(pick.randrange(40, 400))]
        texts += [" ".join(original)] * 2
        for _ in range(25):  # chains: each text differs a little from the one before
            for _ in range(pick.randrange(1, 4)):
                original[pick.randrange(len(original))] = word()
            texts.append(" ".join(original))
    return texts


@pytest.mark.parametrize("parts", [None, 300])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, parts):
    if parts:
        monkeypatch.setattr(setsketch, "SKETCHES_PER_PART", 4)
        monkeypatch.setattr(setsketch, "SHINGLES_PER_PART", parts)
    texts = edited_texts()
    table = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)] + [(None, "a", "z")], "doc_id long, text string, digest string")
    expected = plain_groups(texts)
    assert len({g for _, g in expected.values()}) > 12  # several groups hold, and some break up
    found = setsketch.near_duplicate_groups(table).collect()
    assert len(found) == len(texts) and {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected


def test_an_empty_table_gives_an_empty_result(spark):
    assert setsketch.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_merge_and_tell_the_overlap():
    draw = np.random.default_rng(1)
    errors = []
    for shared in (0, 200, 600, 900, 1000):
        elements = draw.integers(0, 2**63, 2000 - shared, dtype=np.uint64)
        one, other = elements[:1000], elements[-1000:]
        a, b = setsketch.registers(one), setsketch.registers(other)
        assert (np.maximum(a, b) == setsketch.registers(elements)).all()
        slopes = [setsketch.leaning((a > b).sum(), (a < b).sum(), 1000, 1000, x) for x in np.arange(0.01, 1, 0.01)]
        errors.append(np.sum(np.array(slopes) > 0) / 100 - shared / (2000 - shared))
    assert max(map(abs, errors)) < 0.12

"""The language model against plain counts, on texts made up for the test."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from kith.llm import language_model

END = None


def plain_model(texts, order):
    """Chance of a word after a context of ``order`` - 1 words, by Kneser-Ney smoothing over plain dictionaries."""
    longest = Counter()
    for text in texts:
        tokens = [END] * (order - 1) + (text or "").lower().split() + [END]
        longest.update(tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1))
    counts = {order: longest}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(phrase[1:] for phrase in counts[length + 1])
    off, following = {}, defaultdict(dict)
    for length, found in counts.items():
        of = Counter(found.values())
        off[length] = language_model.discounts([of[1], of[2], of[3], of[4], 0])
        for phrase, n in found.items():
            following[phrase[:-1]][phrase[-1]] = n

    def chance(word, context):
        shorter = chance(word, context[1:]) if context else 1 / (len(counts[1]) + 1)
        follows, d = following.get(context), off[len(context) + 1]
        if not follows:
            return shorter
        n = follows.get(word, 0)
        return (n - d[min(n, 3)] + sum(d[min(c, 3)] for c in follows.values()) * shorter) / sum(follows.values())

    return chance, [phrase[0] for phrase in counts[1]]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BYTES_PER_SHARD", 700)
    pick = random.Random(order)
    texts = [" ".join(pick.choices("abcdefgH", weights=range(8, 0, -1), k=pick.randrange(12))) for _ in range(150)] + [None, "", "zz q"]
    rows = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.fit(rows(texts).select("text"), order)
    chance, words = plain_model(texts, order)
    assert math.isclose(sum(chance(w, ("a", "b", "a")[-order + 1 :]) for w in [*words, "unknown"]), 1)
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), END])
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    asked = [*texts, "new a", "a new new b", "x" * 100_000]
    for row in language_model.score(model, rows(asked)).collect():
        tokens = [END] * (order - 1) + (asked[row.doc_id] or "").lower().split() + [END]
        own = tokens[order - 1 :]
        base = sum(math.log10((counts[t] + 1) / (model.tokens + model.words + 1)) for t in own)
        score = sum(math.log10(chance(w, tuple(tokens[i : i + order - 1]))) for i, w in enumerate(own))
        assert (row.n_tokens, row.n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(row.base_score, base) and math.isclose(row.score, score)


def test_a_model_of_no_texts_scores_all_the_same(spark):
    model = language_model.fit(spark.createDataFrame([], "text string"))
    row = language_model.score(model, spark.createDataFrame([(1, "a b")], "doc_id int, text string")).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_a_model_of_many_arrays_needs_few_open_files(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_PER_SHARD", 300)
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=20)) for i in range(200)]
    model = language_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    language_model._mapped.cache_clear()
    opened = len(os.listdir("/proc/self/fd"))
    language_model.score_batch(model, language_model.Arrays(model), [t.encode() for t in texts], language_model.WordHashes())
    assert language_model._mapped.cache_info().currsize > 200
    assert len(os.listdir("/proc/self/fd")) < opened + 50


def test_phrases_that_occur_often_are_sought_once(spark, monkeypatch):
    text = " ".join(random.Random(1).choices("abcd", k=5_000))
    model = language_model.fit(spark.createDataFrame([(text,)], "text string"))
    sought, figures = Counter(), language_model.Arrays.figures

    def counted(arrays, name, width, shards, hashes):
        sought[name] += len(hashes)
        return figures(arrays, name, width, shards, hashes)

    monkeypatch.setattr(language_model.Arrays, "figures", counted)
    language_model.score_batch(model, language_model.Arrays(model), [text.encode()], language_model.WordHashes())
    assert max(sought["context2"], sought["phrase2"], sought["context3"]) < 40


def test_words_end_at_ascii_white_space_only():
    texts = [b" A\x1cb\x0b\xc3\x80 a\x1cB\r\n", b"", None, b" \t ", "x\u00a0y".encode()]
    hashes, at, starts = language_model.tokens_of(texts, language_model.WordHashes())
    words = [b"a\x1cb", b"\xc3\x80", b"a\x1cb", b" ", b" ", b" ", b" ", "x\u00a0y".encode(), b" "]
    assert hashes[at].tolist() == [language_model.xxhash.xxh64_intdigest(word) for word in words]
    assert starts.tolist() == [0, 4, 5, 6, 7]

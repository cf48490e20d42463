"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over words and their beginnings is fitted by non-negative
positive-unlabelled learning.  Only examples confirmed as toxic carry a label;
the others are a mixture in which a known share (the class prior) is toxic.
The risk of calling the unlabelled texts clean is therefore corrected by the
part that the toxic ones among them would add.  Where that estimate turns
negative, which means the classifier has begun to learn its examples by heart,
the step goes back up instead.

The fit takes a bounded number of examples, in numpy.  Scoring covers whole
texts and is row-local: workers hold the weights and a bounded word cache.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Score from which a text counts as toxic.
REJECT_AT = 0.3

# Bounds of the fit: toxic examples, unlabelled texts, and features kept.
MAX_TOXIC = 2000
MAX_UNLABELLED = 4000
MAX_FEATURES = 5000

# Least log-likelihood ratio of a feature in toxic texts against texts in general.
MIN_EVIDENCE = 16.0

# Toxic texts that must share a feature.
LEAST_TEXTS = 3

# Words kept per Python worker before the cache of word weights starts afresh.
CACHE_WORDS = 1_000_000

# Lengths of the word beginnings that count as features; they cover endings unseen in the fit.
BEGINNINGS = (4, 5, 6)

_BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def distinct_words(text: str) -> set[str]:
    """Lower-case words of a text, without ASCII punctuation."""
    return set(text.lower().encode("utf-8", "replace").translate(_BREAKS).decode("utf-8", "replace").split())


def word_features(word: str) -> list[str]:
    """The word and its beginnings, which are marked with a dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def features(text: str) -> Iterator[str]:
    """Features of all distinct words of a text."""
    return (f for word in distinct_words(text) for f in word_features(word))


class WordWeights(dict):
    """Weight of each word: the sum over its features, computed once."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


@dataclass
class ToxicityModel:
    """Weights of features, the intercept, and the prior it was fitted with."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = -math.inf
    prior: float = 0.0

    def score(self, text: Column) -> Column:
        """Chance between 0 and 1 that each text is toxic; null counts as empty."""
        weights, intercept = self.weights, self.intercept

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            words = WordWeights(weights)
            for texts in batches:
                sums = [math.fsum(map(words.__getitem__, distinct_words(t or ""))) for t in texts]
                yield pd.Series(sigmoid(np.array(sums, dtype=float) + intercept))

        return scored(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.where(np.isneginf(x), 0.0, 1.0 / (1.0 + np.exp(-np.clip(x, -700, 700))))


def fit_texts(toxic: list[str], unlabelled: list[str], prior: float) -> ToxicityModel:
    """Fit on two lists of texts.  Without toxic examples every score is 0."""
    if not toxic or not unlabelled or prior <= 0:
        return ToxicityModel()
    texts = toxic + unlabelled
    in_toxic = Counter(f for t in toxic for f in set(features(t)))
    in_toxic = {f: n for f, n in in_toxic.items() if n >= LEAST_TEXTS}
    in_unlabelled = Counter(f for t in unlabelled for f in set(features(t)) & in_toxic.keys())

    def evidence(feature: str) -> float:
        n = in_toxic[feature]
        return 2 * n * math.log((n / len(toxic)) / ((in_unlabelled[feature] + 0.5) / (len(unlabelled) + 1)))

    # Only features that toxic texts share far more often than chance allows.
    strong = {f: e for f in in_toxic if (e := evidence(f)) >= MIN_EVIDENCE}
    kept = sorted(strong, key=lambda f: (-strong[f], f))[:MAX_FEATURES]
    place = {f: i for i, f in enumerate(kept)}
    entries = [
        (row, place[f], n) for row, t in enumerate(texts) for f, n in Counter(f for f in features(t) if f in place).items()
    ]
    rows, columns, times = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    n_toxic, n = len(toxic), len(texts)
    is_toxic = np.arange(n) < n_toxic
    w, b = np.zeros(len(kept)), math.log(prior / (1 - prior)) if prior < 1 else 0.0
    moments = np.zeros((2, len(kept) + 1))
    for step in range(1, 201):
        p = sigmoid(np.bincount(rows, w[columns] * times, minlength=n) + b)
        # Gradients of the logistic losses by each text's sum.
        as_toxic = np.where(is_toxic, prior * (p - 1) / n_toxic, 0.0)
        as_clean = np.where(is_toxic, -prior * p / n_toxic, p / (n - n_toxic))
        clean_loss = -np.log1p(-np.minimum(p, 1 - 1e-12))
        clean_risk = clean_loss[~is_toxic].mean() - prior * clean_loss[is_toxic].mean()
        by_text = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(columns, by_text[rows] * times, minlength=len(w)) + 1e-5 * w, by_text.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
    return ToxicityModel({f: float(x) for f, x in zip(kept, w) if x}, float(b), prior)


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents: ``documents (doc_id, text)``, ``labels (doc_id, toxic)``.

    The prior is the toxic share among all labels.  At most ``MAX_TOXIC`` toxic
    texts and ``MAX_UNLABELLED`` others, whose labels are not looked at, are
    picked by a hash of their id.  Rows with a null id or label take no part.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = known.agg(F.avg(F.when(F.col("toxic") == 1, 1.0).otherwise(0.0))).first()[0] or 0.0
    order = F.xxhash64("doc_id"), F.col("doc_id")
    toxic = known.where("toxic = 1").orderBy(*order).limit(MAX_TOXIC).select("doc_id", F.lit(True).alias("is_toxic"))
    others = known.orderBy(*order).limit(MAX_UNLABELLED).select("doc_id", F.lit(False).alias("is_toxic"))
    chosen = F.broadcast(toxic.unionByName(others))  # at most MAX_TOXIC + MAX_UNLABELLED ids
    examples = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").toPandas()
    examples = examples.sort_values(["doc_id", "text"])
    return fit_texts(
        examples["text"][examples["is_toxic"]].tolist(), examples["text"][~examples["is_toxic"]].tolist(), share
    )

"""Near duplicates by the overlap of word shingles, found with SetSketch registers.

Every register of a sketch draws an exponentially distributed number for each element
of a set, keeps the smallest, and stores its place on an exponentially spaced scale, cut
to 16 bits.  The registers of a union are the larger ones of its parts, so sketches merge.
Alike sets agree in many registers, which serves twice:

1. Sets that agree in all registers of a band are candidates.  With bands of 6 out of 168
   registers, a pair that overlaps by 0.85 is missed about twice in a million times.
2. Which of two registers is larger, and how often they agree, tells how much the sets
   overlap.  A pair goes on if the most likely overlap is ``LEAST_LIKELY`` or more.

Candidates that hang together make a loose group.  Its texts meet in full, and the exact
overlap of their shingle sets decides about links.  Equal sets are merged beforehand, and
every search drops a set once it is reached, so a group gives links in proportion to its
size, not to its pairs.  Large groups are cut into parts that meet two by two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.meetings import dealt, whole_runs
from kith.operators.iterative import connected_components
from kith.session import cut_lineage

BAND, BANDS = 6, 28
REGISTERS = BAND * BANDS

# Registers store places on a scale of powers of BASE; RATE moves the scale to where small sets fit.
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1

# Five standard deviations of the estimate below an overlap of 0.85.
LEAST_LIKELY = 0.7

# Sets compared in one task at most, and shingles of full sets.
SKETCHES_PER_PART = 8_192
SHINGLES_PER_PART = 500_000

# Runs of candidates up to this length are compared pair by pair, longer ones by the search.
SHORT_RUN = 8

_random = np.random.default_rng(12)
FACTORS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2)


def shingle_set(text: bytes | None, words_per_shingle: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.

    A-Z are lower-cased and words split at ASCII white space.  A text of fewer words is one
    shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[words_per_shingle - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, ends)], dtype=np.uint64))


def registers(elements: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes."""
    lowest = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(elements), 1024):
        drawn = np.multiply.outer(elements[at : at + 1024], FACTORS)
        drawn += OFFSETS
        np.minimum(lowest, drawn.min(axis=0), out=lowest)
    smallest = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64.0001) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def _larger(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that one set's register is larger, by the share of elements only it has, and its slope."""
    rate = (BASE - 1) / BASE
    share = np.maximum(share, 1e-12)
    return -np.log1p(-share * rate) / np.log(BASE), rate / (1 - share * rate) / np.log(BASE)


def leaning(larger: np.ndarray, smaller: np.ndarray, n_one: np.ndarray, n_other: np.ndarray, overlap: float) -> np.ndarray:
    """Slope of the log likelihood at ``overlap``: positive if the most likely overlap is higher.

    ``larger`` and ``smaller`` count the registers in which the first set is larger or smaller.
    """
    one, other = n_one / (n_one + n_other), n_other / (n_one + n_other)
    (p, p_slope), (q, q_slope) = _larger(one - other * overlap), _larger(other - one * overlap)
    equal = REGISTERS - larger - smaller
    return equal * (other * p_slope + one * q_slope) / (1 - p - q) - larger * other * p_slope / p - smaller * one * q_slope / q


def likely(sketches: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the pairs of row numbers probably overlap by ``LEAST_LIKELY`` or more."""
    fits = np.minimum(sizes[one], sizes[other]) >= LEAST_LIKELY * np.maximum(sizes[one], sizes[other])
    at = np.flatnonzero(fits)
    a, b = sketches[one[at]], sketches[other[at]]
    counts = (a > b).sum(axis=1), (a < b).sum(axis=1)
    fits[at] = leaning(*counts, sizes[one[at]], sizes[other[at]], LEAST_LIKELY) >= 0
    return fits


def spanned(members: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect ``members`` as all near pairs would; ``near`` tells which of many are near one."""
    waiting, reached = members, []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
            continue
        here = reached.pop()
        found = near(here, waiting)
        reached.extend(waiting[found])
        yield from ((here, there) for there in waiting[found])
        waiting = waiting[~found]


def loose_links(meetings: np.ndarray, sketches: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links between row numbers that probably overlap; rows of a meeting stand together."""
    starts = np.flatnonzero(np.concatenate(([True], meetings[1:] != meetings[:-1])))
    lengths = np.diff(np.append(starts, len(meetings)))
    links: list[tuple[int, int]] = []
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        near = lambda here, there: likely(sketches, sizes, np.full(len(there), here), there)
        links += spanned(np.arange(start, start + length), near)
    rows = np.flatnonzero(np.repeat(lengths <= SHORT_RUN, lengths))
    for lag in range(1, SHORT_RUN):
        one, other = rows[:-lag], rows[lag:]
        same = meetings[one] == meetings[other]
        one, other = one[same], other[same]
        near = likely(sketches, sizes, one, other)
        links += zip(one[near], other[near])
    return links


def exact_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs that overlap by ``percent`` would; no set is empty."""
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    known = {"members": np.arange(len(sets)), "codes": codes}

    def near(here: int, there: np.ndarray) -> np.ndarray:
        if len(there) < len(known["members"]):  # what has been reached is no longer compared
            kept = np.repeat(np.isin(known["members"], there), sizes[known["members"]])
            known.update(members=there, codes=known["codes"][kept])
        held = np.zeros(len(distinct), bool)
        held[codes[ends[here] - sizes[here] : ends[here]]] = True
        first = np.cumsum(sizes[there]) - sizes[there]
        common = np.add.reduceat(held[known["codes"]].astype(np.int64), first)
        return 100 * common >= percent * (sizes[here] + sizes[there] - common)

    return list(spanned(np.arange(len(sets)), near))


def _sketched(rows: DataFrame, words_per_shingle: int, id_type: str) -> DataFrame:
    """Per row: its number of shingles, a digest of the set and, unless it is empty, its sketch."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words_per_shingle) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "sketch": [registers(s).tobytes() if len(s) else None for s in sets],
            })

    return rows.mapInPandas(sketch, f"doc_id {id_type}, n_shingles long, digest binary, sketch binary")


def _loose_groups(classes: DataFrame, id_type: str) -> DataFrame:
    """``(doc_id, loose)`` of the classes that hang together by probable overlap."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    width = 2 * BAND
    keys = classes.select("doc_id", "sketch", band).select(
        "doc_id", F.xxhash64("band", F.substr("sketch", F.col("band") * width + 1, F.lit(width))).alias("key")
    )
    met = dealt(keys, "key", F.col("doc_id"), SKETCHES_PER_PART)
    sketches = met.select("meeting", "doc_id").join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "meeting"):
            found = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, REGISTERS)
            links = loose_links(rows["meeting"].to_numpy(), found, rows["n_shingles"].to_numpy())
            ids = rows["doc_id"].to_numpy()
            yield pd.DataFrame({"user1": ids[[a for a, _ in links]], "user2": ids[[b for _, b in links]]}).drop_duplicates()

    links = sketches.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(linked, f"user1 {id_type}, user2 {id_type}")
    return connected_components(links).select(F.col("user_id").alias("doc_id"), F.col("component").alias("loose"))


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 5, percent: int = 85
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's number of distinct shingles and its group.

    Documents are linked if what their shingle sets share is ``percent`` of their union or more.
    A group is all that links can reach, named by its smallest id.  Documents without words,
    null texts included, are linked with nothing.  Rows with a null id are left out, repeated rows
    stay repeated, and rows that share an id share a group.  An empty table gives an empty result.
    """
    if not 85 <= percent <= 100:
        raise ValueError("percent must be between 85 and 100: candidates are chosen for that range")
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketched = cut_lineage(_sketched(rows, words_per_shingle, id_type))
    classes = cut_lineage(
        sketched.where("n_shingles > 0").groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        )
    )
    loose = cut_lineage(_loose_groups(classes, id_type))
    texts = rows.join(loose.join(classes.select("doc_id", "n_shingles"), "doc_id"), "doc_id")
    met = dealt(texts, "loose", F.col("doc_id"), SHINGLES_PER_PART, weight=F.col("n_shingles"))

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in whole_runs(batches, "meeting"):
            found: list[tuple] = []
            for _, members in run.groupby("meeting", sort=False):
                ids, sets = members["doc_id"].to_numpy(), [shingle_set(text, words_per_shingle) for text in members["text"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                found += [(ids[full[a]], ids[full[b]]) for a, b in exact_links([sets[i] for i in full], percent)]
            yield pd.DataFrame({"user1": [a for a, _ in found], "user2": [b for _, b in found]})

    links = (
        met.select("meeting", "doc_id", "text").repartition("meeting").sortWithinPartitions("meeting")
        .mapInPandas(confirmed, f"user1 {id_type}, user2 {id_type}")
    )
    components = connected_components(links).select(F.col("user_id").alias("doc_id"), "component")
    named = classes.select("digest", "doc_id").join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketched.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

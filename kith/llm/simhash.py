"""SimHash near-duplicate detection with pigeonring filtering.

Two texts are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits, and documents reachable over links form a group.

Lay the fingerprint's segments on a ring.  If two fingerprints differ in at most
t bits over m segments, some segment starts a chain whose first k segments
together differ in at most floor(k * t / m) bits, for every k.  With the default
4 bits and 9 segments, the first two segments of that chain are equal, the first
four differ in one bit at most, so one of the third and fourth is equal as well.
Fingerprints that share these three segments (21 bits) meet as candidates; the
rest of the chain's budgets prune them, and the full Hamming check decides.

Equal fingerprints are merged before candidates are sought, so copies cost
nothing.  Candidates are compared in numpy on sorted runs.  A run of many similar
fingerprints is linked by a search that drops each fingerprint once reached, so
a group gives links in proportion to its size, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.iterative import connected_components
from kith.session import cut_lineage

SEGMENTS = 9
# Runs up to this length are compared pair by pair, longer ones by the search.
SHORT_RUN = 16


def fingerprint_of(text: bytes, words_per_shingle: int) -> int:
    """SimHash of one text: a bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[words_per_shingle - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 4) -> Column:
    """SimHash of each text as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space.  Shingles are
    space-joined and hashed with XXH64, seed 42; repeats count.  A text of fewer
    words is one shingle.  Texts without words, null included, give 0.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = [fingerprint_of(t or b"", words_per_shingle) for t in texts]
            yield pd.Series(np.array(prints, dtype=np.uint64).astype(np.int64))

    return hashed(text.cast("binary"))


def ring_masks() -> list[int]:
    """Bit masks of the ring's segments, 7 or 8 bits each."""
    cuts = [round(i * 64 / SEGMENTS) for i in range(SEGMENTS + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def chain_masks(start: int, max_bits: int) -> list[tuple[np.uint64, int]]:
    """For each longer chain from ``start``: its bits, and the most that may differ."""
    masks, grown, out = ring_masks(), 0, []
    for k in range(1, SEGMENTS + 1):
        grown |= masks[(start + k - 1) % SEGMENTS]
        out.append((np.uint64(grown), k * max_bits // SEGMENTS))
    return out


def _near(one: np.ndarray, other: np.ndarray, chain: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Positions where the pair keeps to every budget of the chain; the last is the full check."""
    differing = one ^ other
    left = np.arange(len(differing))
    for mask, budget in chain[2:]:
        left = left[np.bitwise_count(differing[left] & mask) <= budget]
    return left


def _span(run: np.ndarray, chain: list[tuple[np.uint64, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one run of candidates."""
    links, waiting, reached = [], run, []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        here = reached.pop()
        found = _near(np.full(len(waiting), here), waiting, chain)
        if len(found):
            links.append((np.full(len(found), here), waiting[found]))
            reached.extend(waiting[found])
            waiting = np.delete(waiting, found)
    return links


def _links(keys: np.ndarray, prints: np.ndarray, chains: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints sorted by key; only equal keys are candidates."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    length = np.diff(np.append(first, len(keys)))
    links = []
    for a, n in zip(first[length > SHORT_RUN], length[length > SHORT_RUN]):
        links += _span(prints[a : a + n], chains[keys[a] & 15])
    short = np.repeat(length <= SHORT_RUN, length)
    keys, prints = keys[short], prints[short]
    for lag in range(1, SHORT_RUN):
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        for start, chain in enumerate(chains):
            own = same[(keys[same] & 15) == start]
            near = own[_near(prints[own], prints[own + lag], chain)]
            links.append((prints[near], prints[near + lag]))
    return links


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(user1, user2)`` that connect distinct fingerprints as all near pairs would.

    ``prints`` has the one column ``print``, without repeats.
    """
    if not 0 <= 2 * max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be between 0 and {(SEGMENTS - 1) // 2}")
    masks = ring_masks()
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask)
    keys = []
    for i in range(SEGMENTS):
        for third in (2, 3):
            mask = masks[i] | masks[(i + 1) % SEGMENTS] | masks[(i + third) % SEGMENTS]
            hashed = F.xxhash64(F.col("print").bitwiseAND(signed(mask)), F.lit(third))
            keys.append(hashed.bitwiseAND(F.lit(~15)).bitwiseOR(F.lit(i)))
    candidates = prints.select(F.explode(F.array(*keys)).alias("key"), "print")
    chains = [chain_masks(i, max_bits) for i in range(SEGMENTS)]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def settle() -> pd.DataFrame:
            keys, prints = (np.concatenate(x) for x in zip(*waiting))
            pairs = _links(keys, prints, chains)
            one, other = (np.concatenate([p[k] for p in pairs] or [prints[:0]]).view(np.int64) for k in (0, 1))
            return pd.DataFrame({"user1": np.minimum(one, other), "user2": np.maximum(one, other)}).drop_duplicates()

        for batch in batches:
            if batch.empty:
                continue
            keys, prints = batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            last = np.searchsorted(keys, keys[-1])  # the last run may go on in the next batch
            if last:
                waiting.append((keys[:last], prints[:last]))
                yield settle()
                waiting.clear()
            elif waiting and waiting[0][0][0] != keys[0]:
                yield settle()
                waiting.clear()
            waiting.append((keys[last:], prints[last:]))
        if waiting:
            yield settle()

    return (
        candidates.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(linked, "user1 long, user2 long")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, id_column: str, text_column: str, words_per_shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(doc_id, print, component_id)``: each document's fingerprint and group.

    A group is named by its smallest document id.  Rows with a null id are left
    out; repeated rows stay repeated.  An empty table gives an empty result.
    """
    prints = cut_lineage(
        documents.select(
            F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), words_per_shingle).alias("print")
        ).where(F.col("doc_id").isNotNull())
    )
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(classes.select("print"), max_bits))
    named = classes.join(linked.withColumnRenamed("user_id", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", "print", "component_id")

"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Each word shingle is hashed once.  The top bits of the hash choose a bin and the
bin keeps its smallest hash.  An empty bin borrows from a filled one, which a
hash of the two bin numbers chooses, so that equal sets borrow alike and the
estimate stays unbiased (optimal densification).  Of each bin the lowest byte is
stored.  Unlike values agree in a byte now and then; the likeness of two
fingerprints corrects for that.

Every fingerprint is computed within its row, in O(n log n) for n words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128  # a power of two
BIN_SHIFT = 64 - BINS.bit_length() + 1
WORDS_PER_SHINGLE = 5
HEX_BYTES = [f"{b:02x}" for b in range(256)]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column) -> Column:
    """A hash for each run of five words; all of a shorter text make one."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")

    def shingles(w: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS_PER_SHINGLE)])
        last = F.size(w) - WORDS_PER_SHINGLE
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(
            F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        )

    return once(F.transform(words, lambda word: F.xxhash64(word)), shingles)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text: one byte per bin, as lower-case hex.

    Texts without words, null included, get zeros.
    """
    bin_of = lambda h: F.shiftrightunsigned(h, BIN_SHIFT)
    low = lambda h: h.bitwiseAND(F.lit(255))

    def smallest(hashes: Column) -> Column:
        return F.filter(
            hashes, lambda h, i: (i == 0) | (bin_of(h.bitwiseXOR(F.get(hashes, i - 1))) != 0)
        )

    def borrowed(kept: Column, i: Column) -> Column:
        choice = lambda h: F.xxhash64(i, bin_of(h)).bitwiseAND(F.lit(~255)).bitwiseOR(low(h))
        return low(F.array_min(F.transform(kept, choice)))

    def packed(kept: Column) -> Column:
        pairs = F.array(*[F.lit(x) for x in HEX_BYTES])
        filled = F.map_from_arrays(F.transform(kept, bin_of), F.transform(kept, low))
        values = once(
            filled,
            lambda own: F.transform(
                F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
                lambda i: F.get(pairs, F.coalesce(F.try_element_at(own, i), borrowed(kept, i)).cast("int")),
            ),
        )
        return F.when(F.size(kept) > 0, F.array_join(values, "")).otherwise("00" * BINS)

    return once(once(F.sort_array(shingle_hashes(text)), smallest), packed)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, 0 to 1."""
    same = F.size(
        F.filter(
            F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2)),
            lambda i: F.substr(one, i, F.lit(2)) == F.substr(other, i, F.lit(2)),
        )
    )
    by_chance = 1 / 256
    return F.greatest(F.lit(0.0), (same / BINS - by_chance) / (1 - by_chance))


def with_next(rows: DataFrame, id_column: str, columns: list[str], parts: int) -> DataFrame:
    """Adds ``next_<column>``: each column's value in the row with the next smaller id.

    The row with the smallest id is followed by the one with the largest.  Ids are
    cut into ``parts`` ranges of about equal size, and the rows at their edges are
    copied into the neighbouring range, so that the ranges are worked off apart
    and each row is shuffled once.  Rows with a null id are left out.  Which of
    several rows with one id comes first is decided by their other columns.
    """
    steps = [i / parts for i in range(1, parts)] + [1.0]
    found = rows.agg(
        F.percentile_approx(id_column, F.array(*map(F.lit, steps)), 100 * parts).alias("cuts"), F.max(id_column).alias("top")
    ).first()
    edges = sorted({*(found["cuts"] or []), *([found["top"]] if found["top"] is not None else [])})
    literal = F.array(*[F.lit(x).cast("long") for x in edges])
    own = F.size(F.filter(literal, lambda edge: edge < F.col(id_column)))
    copy = F.when(
        F.array_contains(literal, F.col(id_column)),
        F.array(F.struct(own.alias("part"), F.lit(0).alias("is_copy")),
                F.struct(((own + 1) % max(1, len(edges))).alias("part"), F.lit(1).alias("is_copy"))),
    ).otherwise(F.array(F.struct(own.alias("part"), F.lit(0).alias("is_copy"))))
    packed = rows.where(F.col(id_column).isNotNull()).select(
        F.struct(id_column, *columns).alias("row"), F.explode(copy).alias("place")
    )
    order = Window.partitionBy("place.part").orderBy(
        "place.is_copy", F.col(f"row.{id_column}").desc(), *[f"row.{c}" for c in columns]
    )
    following = packed.select("row", "place", F.lead("row").over(order).alias("following")).where("place.is_copy = 0")
    return following.select("row.*", *[F.col(f"following.{c}").alias(f"next_{c}") for c in columns])

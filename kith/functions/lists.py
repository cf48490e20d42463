"""List expressions: multiset intersection and packed pair keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def multiset_intersect(a: Column | str, b: Column | str) -> Column:
    """Multiset intersection of two arrays, in the order of ``a``.

    Each value is kept min(count in a, count in b) times, like Scala's
    ``List.intersect``.  ``array_intersect`` drops repeats, so it is used only
    when one side has none; otherwise a quadratic ``filter`` form runs.  For
    whole-table mutual counts use :mod:`kith.operators.mutual`, which never
    ships lists to pairs.
    """
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    exact = F.filter(
        x,
        lambda v, i: F.size(F.filter(F.slice(x, 1, i + 1), lambda u: u == v))
        <= F.size(F.filter(y, lambda u: u == v)),
    )
    no_repeats = (F.size(F.array_distinct(x)) == F.size(x)) | (
        F.size(F.array_distinct(y)) == F.size(y)
    )
    return F.when(no_repeats, F.array_intersect(x, y)).otherwise(exact)


def common_count(a: Column | str, b: Column | str) -> Column:
    """Size of the multiset intersection of two lists, as a bigint."""
    return F.size(multiset_intersect(a, b)).cast("bigint")


def pair_key(low: Column | str, high: Column | str) -> Column:
    """Pack an ordered pair of ids as ``"low,high"``."""
    lo = F.col(low) if isinstance(low, str) else low
    hi = F.col(high) if isinstance(high, str) else high
    return F.concat_ws(",", lo.cast("string"), hi.cast("string"))


def unpack_pair_key(key: Column | str) -> tuple[Column, Column]:
    """The two ids of a packed ``"low,high"`` key."""
    k = F.col(key) if isinstance(key, str) else key
    parts = F.split(k, ",")
    return F.get(parts, 0).cast("bigint"), F.get(parts, 1).cast("bigint")

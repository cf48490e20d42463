"""Splitting delimited text and parsing numeric ids.

Delimited inputs are split the way Java's ``String.split`` does: trailing empty
fields are dropped, inner empty fields are kept.  ``"5\\t"`` is one field,
``"60\\t61,\\t"`` is two, and a string made only of separators has none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is one or more ASCII digits (leading zeros allowed) whose value fits
# in a signed 64-bit integer.
ID_TEXT = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Split ``text`` on the literal ``sep``, dropping trailing empty fields.

    An empty string gives one empty field (as Java does); a non-empty string
    made only of separators gives an empty array.
    """
    s = _col(text)
    parts = F.split(s, re.escape(sep))
    filled = F.array_max(F.transform(parts, lambda field, at: F.when(field != "", at + 1)))
    return F.when(s == "", parts).otherwise(F.slice(parts, F.lit(1), F.coalesce(filled, F.lit(0))))


def is_id_text(text: Column | str) -> Column:
    """True when ``text`` is ASCII digits with a value below 2^63."""
    s = _col(text)
    return s.rlike(ID_TEXT) & s.try_cast("bigint").isNotNull()


def parse_id(text: Column | str) -> Column:
    """The id as a bigint, or null when the text is not an id."""
    s = _col(text)
    return F.when(s.rlike(ID_TEXT), s.try_cast("bigint"))


def parse_id_list(items: Column | str) -> Column:
    """Cast an array of id texts to ``array<bigint>``; non-ids become null.

    Use together with :func:`all_ids` to reject lists holding a bad item.
    """
    return _col(items).try_cast("array<bigint>")


def all_ids(items: Column | str, joined: Column | str, sep: str = ",") -> Column:
    """True when every item of a split list is an id.

    ``joined`` is the list text the items came from (trailing separators
    removed); one regular expression checks the digits, and the bigint cast
    checks the range, so no higher-order function runs per element.
    """
    j = _col(joined)
    ids = parse_id_list(items)
    # Possessive, so that a long list does not overflow the stack.
    digits = j.rlike("^[0-9]+(?:" + re.escape(sep) + r"[0-9]+)*+\z") | (j == "")
    return digits & (F.size(F.array_compact(ids)) == F.size(_col(items)))

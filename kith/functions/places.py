"""Address and category expressions for venue records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PLACE = "Palo Alto"


def in_place(address: Column | str, place: str | Column) -> Column:
    """True when the upper-cased address contains the upper-cased place.

    The match is a plain substring test on the whole address: street, optional
    neighbourhood and city run together with no separator, so word boundaries
    would miss real matches.  A null address never matches.
    """
    a = F.col(address) if isinstance(address, str) else address
    p = place if isinstance(place, Column) else F.lit(place)
    return F.coalesce(F.upper(a).contains(F.upper(p)), F.lit(False))


def category_list(categories: Column | str) -> Column:
    """The category names of a ``List(a, b, ...)`` text as an array.

    The text between a leading ``List(`` and the final ``)`` is split on
    ``", "``; empty names are dropped.  ``List()``, null and any other shape
    give an empty array.
    """
    c = F.col(categories) if isinstance(categories, str) else categories
    inner = F.regexp_extract(c, r"^List\((.*)\)$", 1)
    shaped = c.rlike(r"^List\(.*\)$")
    names = F.split(inner, ", ")
    return F.when(shaped, F.array_remove(names, "")).otherwise(F.array().cast("array<string>"))


def zip_code(address: Column | str) -> Column:
    """The last five characters when they are digits preceded by a space."""
    a = F.col(address) if isinstance(address, str) else address
    return F.when(a.rlike(r" [0-9]{5}\z"), F.substring(a, -5, 5))

"""Parsing star ratings landed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating parses when, trimmed of surrounding white space, it is a plain
# decimal number: digits with an optional fractional part (4, 4.0, 4.5, 0.0).
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    s = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def parse_stars(text: Column | str) -> Column:
    """The rating as a double, or null when it is missing or not a number."""
    t = trim_space(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))

"""Formatting rows as delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_line(*cols: Column | str, sep: str = "\t") -> Column:
    """Join values with ``sep``; nulls print as empty fields.

    ``concat_ws`` skips nulls, which would shift later fields left, so every
    value is cast to text and null is replaced by the empty string first.
    Doubles print unrounded.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
        for c in cols
    ]
    return F.concat_ws(sep, *parts)

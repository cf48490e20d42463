"""Writing results as tab-separated lines or CSV.

Sinks never overwrite: the output folder must not exist.  ``single_file``
gathers the result into one part file; it is meant for small, ranked results
(``coalesce(1)`` keeps the order of a sorted input), not for large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.formats import format_line
from kith.functions.lists import pair_key


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write each row as one tab-separated line, no header, nulls empty."""
    out = df.select(format_line(*df.columns).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header; fields holding commas or quotes are quoted.

    Surrounding spaces are kept and quotes are doubled, so values round-trip
    as stored.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def pair_lines(df: DataFrame) -> DataFrame:
    """``user1,user2<TAB>count`` lines for pair counts."""
    return df.select(F.concat(pair_key("user1", "user2"), F.lit("\t"), F.col("count").cast("string")).alias("value"))

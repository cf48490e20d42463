"""Parsing friend adjacency lines: ``user_id<TAB>friend,friend,...``.

A line is split on tab with trailing empty fields dropped; lines that then do
not have exactly two fields are *skipped* (empty lines, friendless users
written as a bare id or ``id<TAB>``, lines with three fields).  The second
field is split on comma, again dropping trailing empty items.  The owner and
every item must be an id (ASCII digits, leading zeros allowed, value below
2^63); otherwise the whole line is *rejected*.  Friend lists keep line order,
repeats and self-listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.text import is_id_text
from kith.sources.text import read_lines

PARSED = "parsed"
SKIPPED = "skipped"
REJECTED = "rejected"

ADJACENCY_SCHEMA = "user_id bigint, friends array<bigint>"


# An id text that may exceed the 64-bit range: 19 or more digits after any
# leading zeros.  Only such rows need the exact (slower) per-item range check.
MAYBE_TOO_LONG = r"(^|,)0*[1-9][0-9]{18,}(,|\z)"
# The possessive "*+" keeps the match from nesting once per item, which on a hub's
# list would overflow the stack.
ID_LIST = r"^[0-9]+(?:,[0-9]+)*+\z"


def classify_adjacency_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every input line with its status and, when parsed, the typed row.

    Columns: line, status (parsed / skipped / rejected), user_id, friends.
    The work is a few cheap string functions per row (strip trailing
    separators, count tabs, cut at the tab, one regular expression per
    field), staged so each is computed once; it is a narrow map that keeps
    the input partitioning.  Only lines holding a 19-digit or longer id pay
    for an exact range check of every item.
    """
    stripped = lines.select(
        F.col(column).alias("line"), F.regexp_replace(F.col(column), r"\t+\z", "").alias("_s")
    )
    cut = stripped.select(
        "line",
        (F.length("_s") - F.length(F.regexp_replace("_s", "\t", ""))).alias("_tabs"),
        F.substring_index("_s", "\t", 1).alias("_owner"),
        F.regexp_replace(F.substring_index("_s", "\t", -1), r",+\z", "").alias("_list"),
    )
    two_fields = F.coalesce(F.col("_tabs") == 1, F.lit(False))
    items = F.split("_list", ",")
    exact_range = F.size(F.array_compact(items.try_cast("array<bigint>"))) == F.size(items)
    in_range = F.when(F.col("_list").rlike(MAYBE_TOO_LONG), exact_range).otherwise(F.lit(True))
    good = (
        two_fields
        & is_id_text("_owner")
        & (F.col("_list").rlike(ID_LIST) | (F.col("_list") == ""))
        & in_range
    )
    checked = cut.select("line", two_fields.alias("_two"), good.alias("_good"), "_owner", "_list")
    friends = F.when(F.col("_list") == "", F.array().cast("array<bigint>")).otherwise(
        F.split("_list", ",").try_cast("array<bigint>")
    )
    return checked.select(
        "line",
        F.when(~F.col("_two"), F.lit(SKIPPED))
        .when(F.col("_good"), F.lit(PARSED))
        .otherwise(F.lit(REJECTED))
        .alias("status"),
        F.when(F.col("_good"), F.col("_owner").try_cast("bigint")).alias("user_id"),
        F.when(F.col("_good"), friends).alias("friends"),
    )


def parse_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """The typed adjacency ``(user_id bigint, friends array<bigint>)``.

    One row per parsed line; repeated lines stay repeated and a user may have
    several rows.
    """
    return (
        classify_adjacency_lines(lines, column)
        .where(F.col("status") == PARSED)
        .select("user_id", "friends")
    )


def rejected_adjacency_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line that yields no adjacency row, with ``kind`` skipped or rejected."""
    return (
        classify_adjacency_lines(lines, column)
        .where(F.col("status") != PARSED)
        .select("line", F.col("status").alias("kind"))
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency lines from text files or a lines table and parse them."""
    return parse_adjacency(read_lines(spark, path))


def write_adjacency(
    spark: SparkSession, lines_path: str, adjacency_path: str, quarantine_path: str
) -> None:
    """Ingest adjacency lines: typed rows to one table, bad lines to another.

    Both outputs are Parquet and must not exist yet.  Parsing is a narrow map,
    so scanning the input once per output is cheaper than caching it.
    """
    classified = classify_adjacency_lines(read_lines(spark, lines_path))
    (
        classified.where(F.col("status") == PARSED)
        .select("user_id", "friends")
        .write.mode("errorifexists")
        .parquet(adjacency_path)
    )
    (
        classified.where(F.col("status") != PARSED)
        .select("line", F.col("status").alias("kind"))
        .write.mode("errorifexists")
        .parquet(quarantine_path)
    )

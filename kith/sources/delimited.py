"""Loading delimited user, business and review files, bad records set aside.

Users are ``user_id,firstname,lastname,address``, businesses
``business_id::full_address::categories`` and reviews
``review_id::user_id::business_id::stars``.  A record is split at every separator
and its trailing empty fields dropped; fields past the needed ones are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ratings import parse_stars
from kith.functions.text import split_fields
from kith.sources.text import read_lines

SHORT = "short"
NUMBER = "number"


@dataclass(frozen=True)
class Layout:
    """The separator and fields of one kind of file, and which field must be a number."""

    separator: str
    columns: tuple[str, ...]
    number: str | None = None


LAYOUTS = {
    "users": Layout(",", ("user_id", "firstname", "lastname", "address")),
    "businesses": Layout("::", ("business_id", "full_address", "categories")),
    "reviews": Layout("::", ("review_id", "user_id", "business_id", "stars"), number="stars"),
}


def split_records(records: DataFrame, source: str, column: str = "record") -> DataFrame:
    """``(source, record, fields, problem)`` for every record of a file of users, businesses or reviews.

    ``problem`` is ``short`` when fields are missing, ``number`` when a review's stars
    are not a plain decimal number, else null; ``fields`` is null when there is one.
    A null record is short.
    """
    layout = LAYOUTS[source]
    needed = len(layout.columns)
    split = records.select(F.col(column).alias("record"), split_fields(column, layout.separator).alias("_all"))
    problem = F.when(F.coalesce(F.size("_all"), F.lit(0)) < needed, F.lit(SHORT))
    if layout.number:
        value = F.get("_all", layout.columns.index(layout.number))
        problem = problem.when(parse_stars(value).isNull(), F.lit(NUMBER))
    return split.withColumn("problem", problem.otherwise(F.lit(None).cast("string"))).select(
        F.lit(source).alias("source"),
        "record",
        F.when(F.col("problem").isNull(), F.slice("_all", 1, needed)).alias("fields"),
        "problem",
    )


def typed_records(split: DataFrame, source: str) -> DataFrame:
    """The good records as a table: stars a double, other fields text."""
    layout = LAYOUTS[source]
    values = {name: F.get("fields", at) for at, name in enumerate(layout.columns)}
    if layout.number:
        values[layout.number] = parse_stars(values[layout.number])
    return split.where("problem is null").select(*[v.alias(name) for name, v in values.items()])


def load_file(
    spark: SparkSession, source: str, path: str, typed_path: str, rejected_path: str, strict: bool = False
) -> None:
    """Write a file's good records as a typed table and its bad ones, with their reason, to another.

    Neither table may exist yet.  ``strict`` fails on the first bad record instead,
    before anything is committed.
    """
    split = split_records(read_lines(spark, path, "record"), source)
    if strict:
        message = F.concat(F.lit(f"bad record in {source}, "), "problem", F.lit(": "), F.coalesce("record", F.lit("")))
        split = split.withColumn(
            "problem", F.when(F.col("problem").isNotNull(), F.raise_error(message).cast("string"))
        )
    typed_records(split, source).write.mode("errorifexists").parquet(typed_path)
    bad = split.where("problem is not null").select("record", "problem")
    bad.write.mode("errorifexists").parquet(rejected_path)

"""Command-line programs over delimited text or Parquet inputs.

    python -m kith.jobs mutual_friends_all ADJACENCY OUTPUT
    python -m kith.jobs mutual_friends_paired ADJACENCY OUTPUT
    python -m kith.jobs top_pairs_all ADJACENCY USERS OUTPUT
    python -m kith.jobs top_pairs_paired ADJACENCY USERS OUTPUT
    python -m kith.jobs top_businesses_join_first REVIEWS BUSINESSES OUTPUT
    python -m kith.jobs top_businesses_limit_first BUSINESSES REVIEWS OUTPUT
    python -m kith.jobs user_rating_in_place BUSINESSES REVIEWS OUTPUT
    python -m kith.jobs user_rating_in_place_sql BUSINESSES REVIEWS OUTPUT
    python -m kith.jobs ingest_adjacency LINES ADJACENCY_OUT QUARANTINE_OUT
    python -m kith.jobs ingest_reviews REVIEWS TYPED_OUT REJECTED_OUT
    python -m kith.jobs load_file users|businesses|reviews FILE TYPED_OUT REJECTED_OUT [strict]
    python -m kith.jobs upsert_latest_reviews REVIEWS CURRENT_TABLE
    python -m kith.jobs add_review_history REVIEWS HISTORY_TABLE

Inputs ending in ``.parquet`` are read as tables; anything else as text in
the classic layouts (``user<TAB>f1,f2``; ``id,first,last,address``;
``id::address::categories``; ``id::user::business::stars``).  Outputs must
not exist yet, except the current-reviews and history tables, which are added to.
The mutual-friend jobs write the lines they cannot use to ``OUTPUT-rejected``.
Jobs that read text files of users, businesses or reviews list records that lack
fields or a number, with the reason, in ``OUTPUT-bad-users`` and so on; what such a
record lacks counts as null.
``load_file ... strict`` fails on a bad record instead of setting it aside.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from kith.operators.history import add_deliveries
from kith.operators.mutual import mutual_counts
from kith.operators.upsert import upsert_latest
from kith.plans.mutual_queries import top_pairs_with_profiles
from kith.plans.review_queries import (
    mean_rating_in_place,
    mean_rating_in_place_sql,
    most_rated_then_listed,
    most_reviewed_listed,
)
from kith.sources.adjacency import parse_adjacency, rejected_adjacency_lines, write_adjacency
from kith.sources.delimited import load_file, split_records
from kith.sources.profiles import read_members, read_venues
from kith.sources.reviews import read_reviews_raw, write_typed_reviews
from kith.sources.sinks import pair_lines, write_csv, write_tsv
from kith.sources.text import is_table_path, read_lines


def _adjacency(spark, lines_path, output):
    """The typed adjacency, with unusable lines written beside the output."""
    lines = read_lines(spark, lines_path)
    rejected_adjacency_lines(lines).write.mode("errorifexists").parquet(output.rstrip("/") + "-rejected")
    return parse_adjacency(lines)


def _list_bad_records(spark, output, **paths):
    """Write the bad records of each text file beside the output."""
    for source, path in paths.items():
        if not is_table_path(path):
            bad = split_records(read_lines(spark, path, "record"), source).where("problem is not null")
            bad.select("record", "problem").write.mode("errorifexists").parquet(f"{output.rstrip('/')}-bad-{source}")


def _mutual_all(spark, adjacency, output):
    counts = mutual_counts(_adjacency(spark, adjacency, output), mode="all")
    pair_lines(counts).write.mode("errorifexists").text(output)


def _mutual_paired(spark, adjacency, output):
    write_csv(mutual_counts(_adjacency(spark, adjacency, output), mode="paired"), output)


def _top_pairs(mode, writer):
    def run(spark, adjacency, users, output):
        _list_bad_records(spark, output, users=users)
        counts = mutual_counts(_adjacency(spark, adjacency, output), mode=mode)
        writer(top_pairs_with_profiles(counts, read_members(spark, users)), output, single_file=True)

    return run


def _top_join_first(spark, reviews, businesses, output):
    _list_bad_records(spark, output, businesses=businesses, reviews=reviews)
    top = most_reviewed_listed(read_reviews_raw(spark, reviews), read_venues(spark, businesses))
    write_tsv(top, output, single_file=True)


def _top_limit_first(spark, businesses, reviews, output):
    _list_bad_records(spark, output, businesses=businesses, reviews=reviews)
    top = most_rated_then_listed(read_reviews_raw(spark, reviews), read_venues(spark, businesses))
    write_csv(top, output, single_file=True)


def _rating_in_place(spark, businesses, reviews, output):
    _list_bad_records(spark, output, businesses=businesses, reviews=reviews)
    write_tsv(mean_rating_in_place(read_reviews_raw(spark, reviews), read_venues(spark, businesses)), output)


def _rating_in_place_sql(spark, businesses, reviews, output):
    _list_bad_records(spark, output, businesses=businesses, reviews=reviews)
    means = mean_rating_in_place_sql(spark, read_reviews_raw(spark, reviews), read_venues(spark, businesses))
    write_csv(means, output)


def _upsert_latest(spark, reviews, table):
    upsert_latest(read_reviews_raw(spark, reviews), table, key="review_id", order="loaded_at")


def _load_file(spark, source, path, typed, rejected, strict=""):
    if strict not in ("", "strict"):
        raise ValueError(f"the last argument can only be 'strict', not {strict!r}")
    load_file(spark, source, path, typed, rejected, strict=bool(strict))


def _add_history(spark, reviews, table):
    add_deliveries(read_reviews_raw(spark, reviews), table)


PROGRAMS = {
    "mutual_friends_all": _mutual_all,
    "mutual_friends_paired": _mutual_paired,
    "top_pairs_all": _top_pairs("all", write_tsv),
    "top_pairs_paired": _top_pairs("paired", write_csv),
    "top_businesses_join_first": _top_join_first,
    "top_businesses_limit_first": _top_limit_first,
    "user_rating_in_place": _rating_in_place,
    "user_rating_in_place_sql": _rating_in_place_sql,
    "ingest_adjacency": write_adjacency,
    "ingest_reviews": write_typed_reviews,
    "load_file": _load_file,
    "upsert_latest_reviews": _upsert_latest,
    "add_review_history": _add_history,
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[1] not in PROGRAMS:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"kith-{argv[1]}").getOrCreate()
    PROGRAMS[argv[1]](spark, *argv[2:])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))

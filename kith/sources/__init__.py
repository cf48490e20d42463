"""Readers that turn stored tables or delimited text into typed DataFrames,
and the sinks that write results as TSV or CSV."""

from kith.sources.tables import read_table, table_path
from kith.sources.text import read_lines
from kith.sources.adjacency import (
    classify_adjacency_lines,
    parse_adjacency,
    rejected_adjacency_lines,
    read_adjacency,
)
from kith.sources.profiles import read_members, read_venues
from kith.sources.reviews import read_reviews_raw, typed_reviews, rejected_reviews
from kith.sources.sinks import write_tsv, write_csv

__all__ = [
    "read_table",
    "table_path",
    "read_lines",
    "classify_adjacency_lines",
    "parse_adjacency",
    "rejected_adjacency_lines",
    "read_adjacency",
    "read_members",
    "read_venues",
    "read_reviews_raw",
    "typed_reviews",
    "rejected_reviews",
    "write_tsv",
    "write_csv",
]

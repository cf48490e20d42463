"""Column expressions used across readers and queries.

Everything here returns a pyspark Column built from built-in functions, so it
stays inside whole-stage code generation; nothing here is a Python UDF.
"""

from kith.functions.text import split_fields, is_id_text, parse_id, parse_id_list, all_ids
from kith.functions.ratings import parse_stars, trim_space
from kith.functions.places import in_place, category_list, zip_code
from kith.functions.lists import multiset_intersect, common_count, pair_key, unpack_pair_key
from kith.functions.formats import format_line

__all__ = [
    "split_fields",
    "is_id_text",
    "parse_id",
    "parse_id_list",
    "all_ids",
    "parse_stars",
    "trim_space",
    "in_place",
    "category_list",
    "zip_code",
    "multiset_intersect",
    "common_count",
    "pair_key",
    "unpack_pair_key",
    "format_line",
]

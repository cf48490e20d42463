from pyspark.sql import functions as F

from kith.functions.places import category_list, in_place, zip_code
from kith.functions.ratings import parse_stars
from kith.functions.text import all_ids, split_fields
from kith.sources.adjacency import classify_adjacency_lines

# Each line with the expected (status, user_id, friends).
LINES = {
    "1\t2,3,4,10": ("parsed", 1, [2, 3, 4, 10]),
    "5\t": ("skipped", None, None),
    "5": ("skipped", None, None),
    "": ("skipped", None, None),
    "\t\t": ("skipped", None, None),
    "5\t,": ("parsed", 5, []),
    "60\t61,\t": ("parsed", 60, [61]),
    "70\t71\t72": ("skipped", None, None),
    "80\t81,,82": ("rejected", None, None),
    "x\t1": ("rejected", None, None),
    "u123\t1": ("rejected", None, None),
    "5\t1, 2": ("rejected", None, None),
    "\t5": ("rejected", None, None),
    "00123\t007,8,8,123": ("parsed", 123, [7, 8, 8, 123]),
    "9\t9223372036854775807": ("parsed", 9, [9223372036854775807]),
    "9\t9223372036854775808": ("rejected", None, None),
    "9\t00000000000000000000001": ("parsed", 9, [1]),
    "9\t1,2,,": ("parsed", 9, [1, 2]),
}


def test_adjacency_lines(spark):
    df = spark.createDataFrame([(k,) for k in LINES], "line string")
    got = {r.line: (r.status, r.user_id, r.friends) for r in classify_adjacency_lines(df).collect()}
    assert got == LINES


def test_split_fields_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a::b::",), ("::",), ("",), ("a::::b",)], "s string")
    got = [r[0] for r in df.select(split_fields("s", "::")).collect()]
    assert got == [["a", "b"], [], [""], ["a", "", "b"]]


def test_parse_stars(spark):
    values = ["4", "4.0", " 4.0 ", "4.5", "0.0", "five", "", None, "-1", "4.", "\t3\n"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_stars("s")).collect()]
    assert got == [4.0, 4.0, 4.0, 4.5, 0.0, None, None, None, None, None, 3.0]


def test_place_categories_zip(spark):
    rows = [
        ("12 Oak StDowntown Palo Alto, CA 94301", "List(Food, Bakeries)"),
        ("1 Palo Alto AveFresno, CA 93704", "List()"),
        ("3 Elm StEast PALO ALTO, CA 94303", "List(Books, Mags, Music & Video, Cafés)"),
        ("4 Pine StPalo  Alto, CA 9430", None),
        (None, "Food, Bakeries"),
    ]
    df = spark.createDataFrame(rows, "a string, c string")
    got = df.select(in_place("a", "palo alto"), category_list("c"), zip_code("a")).collect()
    assert [r[0] for r in got] == [True, True, True, False, False]
    assert [r[1] for r in got] == [
        ["Food", "Bakeries"], [], ["Books", "Mags", "Music & Video", "Cafés"], [], [],
    ]
    assert [r[2] for r in got] == ["94301", "93704", "94303", None, None]


def test_ids_before_line_breaks_are_rejected(spark):
    from kith.sources.adjacency import classify_adjacency_lines

    lines = spark.createDataFrame([("5\t1,2\n",), ("5\r\t1",), ("5\t1\r",), ("5\t1,2",)], "line string")
    status = {r.line: r.status for r in classify_adjacency_lines(lines).collect()}
    assert status == {"5\t1,2\n": "rejected", "5\r\t1": "rejected", "5\t1\r": "rejected", "5\t1,2": "parsed"}


def test_lists_of_any_length(spark):
    ids = ",".join(map(str, range(100_000)))
    lines = spark.createDataFrame([(f"7\t{ids}",), (f"8\t{ids},x",), (f"9\t{ids},,1",)], "line string")
    got = [(r.status, r.n) for r in classify_adjacency_lines(lines).selectExpr("status", "size(friends) n").collect()]
    assert [status for status, _ in got] == ["parsed", "rejected", "rejected"] and got[0][1] == 100_000
    lists = spark.createDataFrame([(ids,), (ids + ",x",)], "s string")
    assert [r[0] for r in lists.select(all_ids(F.split("s", ","), "s")).collect()] == [True, False]

"""Loading delimited files and keeping a review history; all records are invented for the tests."""

import datetime as dt
import os

import pytest

from kith.jobs.__main__ import main
from kith.sources.delimited import split_records

REVIEWS = "review_id string, user_id string, business_id string, stars string, posted_at timestamp, loaded_at timestamp"


def _split(spark, source, *records):
    rows = split_records(spark.createDataFrame([(r,) for r in records], "record string"), source).collect()
    return [(r.fields, r.problem) for r in rows]


def test_records_are_split_or_set_aside(spark):
    assert _split(spark, "users", "1,Ada,,1 First St,more", "1,Ada,Ames,", "", ",,,", None, "2,B\no,C,D") == [
        (["1", "Ada", "", "1 First St"], None), (None, "short"), (None, "short"), (None, "short"), (None, "short"),
        (["2", "B\no", "C", "D"], None),
    ]
    assert _split(spark, "reviews", "r::u::b:: 4.0 ", "r::u::b::five", "r::u::b", "r::::b::4") == [
        (["r", "u", "b", " 4.0 "], None), (None, "number"), (None, "short"), (["r", "", "b", "4"], None),
    ]
    assert _split(spark, "businesses", "b::1 Oak St::List()::", "b::1 Oak St::", "b::1 Oak St:::") == [
        (["b", "1 Oak St", "List()"], None), (None, "short"), (["b", "1 Oak St", ":"], None),
    ]


def test_load_file_job(spark, scratch):
    source, typed, bad = (os.path.join(scratch, n) for n in ("reviews.txt", "typed", "bad"))
    with open(source, "w", encoding="utf-8") as out:
        out.write("r1::u1::b1::4.5\nr2::u1::b1::five\nr3::u1\n")
    main(["kith", "load_file", "reviews", source, typed, bad])
    assert [tuple(r) for r in spark.read.parquet(typed).collect()] == [("r1", "u1", "b1", 4.5)]
    assert {tuple(r) for r in spark.read.parquet(bad).collect()} == {("r2::u1::b1::five", "number"), ("r3::u1", "short")}
    with pytest.raises(Exception, match="bad record in reviews"):
        main(["kith", "load_file", "reviews", source, typed + "2", bad + "2", "strict"])

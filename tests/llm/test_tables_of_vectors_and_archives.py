"""Top-k search and archive conversion, on rows made up for the tests."""

import gzip
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from kith.llm import topk, warc


def plain_nearest(vectors, k):
    known = {
        i: [math.floor(64 * x) for x in v]
        for i, v in vectors
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    score = lambda a, b: sum(x * y for x, y in zip(known[a], known[b]))
    return {
        (q, rank, i, s)
        for q in known if q % 4 == 0
        for rank, (s, i) in enumerate(sorted(((score(q, i), i) for i in known if i != q), key=lambda x: (-x[0], x[1]))[:k], 1)
    }


@pytest.mark.parametrize("size", [0, 1, 5, 300])
def test_nearest_vectors_match_a_full_search(spark, size):
    pick = random.Random(size)
    vectors = [(i, [pick.uniform(-1, 1) for _ in range(6)]) for i in range(size)]
    vectors += [(1000 + i, [0.5] * 6) for i in range(size // 4)]  # copies tie with each other
    vectors += [(2000, None), (2004, [1.0, None]), (2008, [float("nan")]), (2012, []), (2016, [3.0, 1e9])][: size]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").select(
        "vec_id", topk.whole_components(F.col("embedding")).alias("components"), (F.col("vec_id") % 4 == 0).alias("is_query")
    )
    assert {tuple(r) for r in topk.nearest(rows, k=7).collect()} == plain_nearest(vectors, 7)


def test_large_scores_are_exact_and_those_beyond_a_long_are_refused(spark):
    components = {0: [3_000_000_000, 1], 1: [2_000_000_000, 5], 2: [-2_000_000_000, 0], 3: [0, 4]}
    rows = lambda values: spark.createDataFrame([(i, v, i == 0) for i, v in values.items()], "vec_id long, components array<long>, is_query boolean")
    found = [tuple(row)[2:] for row in topk.nearest(rows(components), k=3).orderBy("rank").collect()]
    assert found == [(1, 6 * 10**18 + 5), (3, 4), (2, -6 * 10**18)]
    with pytest.raises(Exception, match="does not fit"):
        topk.nearest(rows(components | {4: [4_000_000_000, 0]}), k=3).collect()


def arc(version, fields, pages):
    about = f"{version} 0 Tests\n{fields}\n".encode()
    more = " 200 - - 0 x.arc" if version == 2 else ""
    out = f"filedesc://x.arc 0.0.0.0 19990101000000 text/plain{more} {len(about)}\n".encode() + about
    for url, date, block in pages:
        out += f"\n{url} 1.2.3.4 {date} text/html{more} {len(block)}\n".encode() + block
    return out


def test_arc_to_warc_and_back(spark, scratch):
    head = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    tricky = b"\r\n\r\nWARC/1.1\r\nhttp://a 1.2.3.4 19990101 text/html 5\n\xff\x00"
    first = arc(1, "URL IP-address Archive-date Content-type Archive-length", [
        ("http://a/1", "19990102030405", head + b"same"), ("http://a/with space", "199901020304", head + tricky), ("ftp://a/f", "19990102030405", b"same"),
    ])
    second = arc(2, "URL and nine more", [("http://b/1", "20000102030405", head + b"same"), ("http://b/2", "20000102030405", head)])
    archives = spark.createDataFrame([("x", first), ("y", gzip.compress(second)), ("z", None)], "archive string, content binary")
    folder = os.path.join(scratch, "warc")
    warc.write_warc(warc.read_arc(archives), folder, prefer=F.col("date"))
    found = {r.url: r for r in warc.read_warc(spark, folder).collect()}
    assert {u: r.record_type for u, r in found.items()} == {
        "http://a/1": "revisit", "http://a/with space": "response", "ftp://a/f": "resource", "http://b/1": "response", "http://b/2": "response",
    }
    assert found["http://a/1"].refers_to == found["http://b/1"].record_id
    assert found["http://a/1"].payload_digest == found["http://b/1"].payload_digest == "sha1:" + warc.sha1_base32(b"same")
    assert bytes(found["http://a/with space"].payload) == tricky
    assert found["http://a/with space"].date == "1999-01-02T03:04:00Z"
    assert found["http://b/2"].payload_bytes == 0


def test_truncated_archive_is_refused():
    whole = arc(1, "URL", [("http://a", "19990102030405", b"text")])
    with pytest.raises(ValueError, match="cut short"):
        list(warc.arc_records("x", whole[:-2]))

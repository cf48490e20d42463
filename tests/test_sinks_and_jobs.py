import glob
import os

from kith.jobs.__main__ import main
from kith.sources.sinks import write_csv, write_tsv


def _read_parts(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_tsv_and_csv_keep_values(spark, scratch):
    df = spark.createDataFrame([("a, b", None, 1.5), (' q"x ', "", 2.0)], "s string, t string, d double")
    write_tsv(df, os.path.join(scratch, "tsv"), single_file=True)
    assert _read_parts(os.path.join(scratch, "tsv")) == ["a, b\t\t1.5", ' q"x \t\t2.0']
    write_csv(df, os.path.join(scratch, "csv"), single_file=True)
    back = spark.read.option("header", True).option("escape", '"').csv(os.path.join(scratch, "csv"))
    assert [tuple(r) for r in back.collect()] == [("a, b", None, "1.5"), (' q"x ', None, "2.0")]


def _write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_mutual_friend_jobs_on_text(spark, scratch):
    adjacency = os.path.join(scratch, "adj.txt")
    _write_text(adjacency, ["1\t2,3,4,10", "2\t1,3,10", "3\t1,2", "4\t1", "10\t1,2", "20\t21,22", "5\t"])
    users = os.path.join(scratch, "users.txt")
    # invented profiles for the test
    _write_text(users, ["1,Ada,Ames,1 First St,ignored", "2,Bo,Birch,2 Second St", "10,Jo,Jett,10 Tenth St"])
    out = os.path.join(scratch, "q1")
    assert main(["kith", "mutual_friends_all", adjacency, out]) == 0
    assert sorted(_read_parts(out)) == sorted([
        "1,2\t2", "1,3\t1", "1,4\t0", "1,10\t1", "2,3\t1", "2,10\t1", "20,21\t2", "20,22\t2",
    ])
    out2 = os.path.join(scratch, "q2")
    assert main(["kith", "top_pairs_all", adjacency, users, out2]) == 0
    assert _read_parts(out2) == ["2\tAda\tAmes\t1 First St\tBo\tBirch\t2 Second St",
                                 "1\tAda\tAmes\t1 First St\tJo\tJett\t10 Tenth St",
                                 "1\tBo\tBirch\t2 Second St\tJo\tJett\t10 Tenth St"]


def test_review_jobs_on_text(spark, scratch):
    businesses = os.path.join(scratch, "b.txt")
    # invented venues and reviews for the test
    _write_text(businesses, [
        "b1::1 Oak StPalo Alto, CA 94301::List(Food, Bakeries)",
        "b1::1 Oak StPalo Alto, CA 94301::List(Food, Bakeries)",
        "b2::2 Elm StPALO ALTO, CA 94304::List(American (New), Restaurants)",
        "b3::3 Palo Alto AveFresno, CA 93704::List()",
        "b4::4 Pine StBerkeley, CA 94704::List(Bars)",
    ])
    reviews = os.path.join(scratch, "r.txt")
    _write_text(reviews, [
        "r1::u1::b1::5.0", "r2::u1::b2::2.0", "r3::u2::b1::4.0", "r4::u2::b2::3.0", "r5::u3::b1::1.0",
        "r6::u4::b3::3.0", "r7::u5::b4::5.0", "r8::u1::b9::1.0", "r9::u2::b9::1.0", "r10::u3::b9::1.0",
        "r11::u4::b9::1.0",
    ])
    out = os.path.join(scratch, "q4")
    assert main(["kith", "user_rating_in_place", businesses, reviews, out]) == 0
    got = dict(line.split("\t") for line in _read_parts(out))
    assert {k: float(v) for k, v in got.items()} == {
        "u1": 4.0, "u2": 11 / 3, "u3": 1.0, "u4": 3.0,
    }
    out3 = os.path.join(scratch, "q3")
    assert main(["kith", "top_businesses_join_first", reviews, businesses, out3]) == 0
    # b9 has no venue row, so it drops out before the ranking
    assert [line.split("\t")[:2] for line in _read_parts(out3)][:2] == [["b1", "3"], ["b2", "2"]]


def test_jobs_list_bad_records_beside_their_output(spark, scratch):
    businesses, reviews = os.path.join(scratch, "b.txt"), os.path.join(scratch, "r.txt")
    # invented records for the test, some of them deliberately broken
    _write_text(businesses, ["b1::1 Oak StPalo Alto, CA 94301::List(Food)", "b2::2 Elm St"])
    _write_text(reviews, ["r1::u1::b1::5.0", "r2::u1::b1::five", "r3::u2"])
    bad = {"businesses": {("b2::2 Elm St", "short")}, "reviews": {("r2::u1::b1::five", "number"), ("r3::u2", "short")}}
    for job, paths in [
        ("top_businesses_limit_first", (businesses, reviews)),
        ("user_rating_in_place_sql", (businesses, reviews)),
    ]:
        out = os.path.join(scratch, job)
        assert main(["kith", job, *paths, out]) == 0
        for source, expected in bad.items():
            assert set(map(tuple, spark.read.parquet(f"{out}-bad-{source}").collect())) == expected

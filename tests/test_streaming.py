"""Streaming jobs fed in several batches, stopped and restarted."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from kith.operators.upsert import read_current
from kith.streaming import reviews as rs

T0 = dt.datetime(2020, 1, 1, 12, 0)


def _batch(spark, rows):
    return spark.createDataFrame(rows, rs.REVIEW_SCHEMA)


# Review deliveries in load order, made up for the test: r1 is re-delivered,
# r2 is corrected in a later load, r3 arrives twice in one load.
LOADS = [
    [("r1", "u1", "b1", "4.0", T0, T0), ("r2", "u2", "b1", "2.0", T0, T0),
     ("r3", "u1", "b2", "5", T0, T0), ("r3", "u1", "b2", "5", T0, T0)],
    [("r1", "u1", "b1", "4.0", T0, T0 + dt.timedelta(hours=1)),
     ("r2", "u2", "b1", "3.0", T0, T0 + dt.timedelta(hours=1)),
     ("r4", None, "b3", "five", None, T0 + dt.timedelta(hours=1))],
    [("r5", "u3", "b1", " 1.0 ", T0 - dt.timedelta(days=5), T0 + dt.timedelta(hours=2))],
]


def _run(start, spark, source, out, ckpt):
    start(rs.review_stream(spark, source, files_per_trigger=1), out, ckpt, available_now=True).awaitTermination()


def test_restart_neither_loses_nor_repeats(spark, scratch):
    source = os.path.join(scratch, "landing")
    outs = {name: (os.path.join(scratch, name), os.path.join(scratch, name + "-ckpt"))
            for name in ("counts", "dedup", "latest")}
    for i, load in enumerate(LOADS):
        _batch(spark, load).coalesce(1).write.parquet(os.path.join(source, f"load={i}"))
        _run(rs.start_business_review_counts, spark, source, *outs["counts"])
        _run(rs.start_dedup_reviews, spark, source, *outs["dedup"])
        _run(rs.start_latest_reviews, spark, source, *outs["latest"])

    counts = {r.business_id: r.reviews for r in spark.read.parquet(outs["counts"][0]).collect()}
    assert counts == {"b1": 5, "b2": 2, "b3": 1}

    dedup = spark.read.parquet(outs["dedup"][0]).drop("batch_id")
    firsts = {r.review_id: (r.stars, r.loaded_at) for r in dedup.collect()}
    assert dedup.count() == 5
    assert firsts["r1"] == ("4.0", T0) and firsts["r2"] == ("2.0", T0)

    latest = {r.review_id: (r.stars, r.loaded_at) for r in read_current(spark, outs["latest"][0]).collect()}
    assert len(latest) == 5
    assert latest["r2"] == ("3.0", T0 + dt.timedelta(hours=1))
    assert latest["r1"] == ("4.0", T0 + dt.timedelta(hours=1))


def test_upsert_replay_leaves_table_unchanged(spark, scratch):
    from kith.operators.upsert import upsert_latest

    table = os.path.join(scratch, "current")
    first = _batch(spark, LOADS[0] + LOADS[1])
    upsert_latest(first, table, key="review_id", order="loaded_at")
    before = sorted(tuple(r) for r in read_current(spark, table).collect())
    upsert_latest(first, table, key="review_id", order="loaded_at")
    after = sorted(tuple(r) for r in read_current(spark, table).collect())
    assert before == after and len(after) == 4


def test_text_reviews_and_small_batches_keep_the_current_table(spark, scratch):
    from kith.operators.upsert import compact, upsert_latest

    table, smaller = os.path.join(scratch, "current"), os.path.join(scratch, "compacted")
    upsert_latest(_batch(spark, [("a", "u", "b", "4", None, None), ("b", "u", "b", "3", None, None)]), table, "review_id", "loaded_at")
    files = {f for f in os.listdir(table) if f.endswith(".parquet")}
    upsert_latest(_batch(spark, [("a", "u", "b", "1", T0, T0)]), table, "review_id", "loaded_at")
    assert files < set(os.listdir(table))  # nothing that was there is written again
    assert {(r.review_id, r.stars) for r in read_current(spark, table).collect()} == {("a", "1"), ("b", "3")}
    compact(spark, table, smaller)
    assert {(r.review_id, r.stars) for r in read_current(spark, smaller).collect()} == {("a", "1"), ("b", "3")}


def test_unreadable_table_stops_reading(spark, scratch):
    table = os.path.join(scratch, "broken")
    os.makedirs(table)
    with open(os.path.join(table, "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        read_current(spark, table).collect()


@pytest.mark.parametrize("in_one_batch", [True, False])
def test_late_reviews_are_dropped_however_they_are_batched(spark, scratch, in_one_batch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    hour = dt.timedelta(hours=1)
    rows = [(f"e{i}", "u", "b", "4", T0 + i * hour, T0 + i * hour) for i in range(6)]
    rows.append(("just in time", "u", "b", "4", T0, T0 + 3 * hour))
    rows.append(("late", "u", "b", "4", T0, T0 + 3 * hour + dt.timedelta(minutes=15)))
    rows.append(("undated", "u", "b", "4", None, T0))
    rows.append(("closes the others", "u", "b", "4", T0 + 9 * hour, T0 + 9 * hour))
    for i, part in enumerate([rows] if in_one_batch else [rows[:4], rows[7:9], rows[4:7] + rows[9:]]):
        _batch(spark, part).coalesce(1).write.parquet(os.path.join(source, f"load={i}"))
    rs.start_windowed_counts(
        rs.review_stream(spark, source, files_per_trigger=1), out, ckpt, lateness="2 hours", available_now=True
    ).awaitTermination()
    found = spark.read.parquet(out).collect()
    got = {r.window_start: r.reviews for r in found}
    assert len(got) == len(found)  # an hour is written once
    assert got == {T0: 2} | {T0 + i * hour: 1 for i in range(1, 6)}

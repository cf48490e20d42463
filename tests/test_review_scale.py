"""What review queries keep in memory and send between machines, on reviews made up for the test."""

import contextlib
import io
from datetime import datetime
from kith.plans.approximate import approx_distinct_reviewers

SCHEMA = "review_id string, user_id string, business_id string, stars string, posted_at timestamp, loaded_at timestamp"


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_sketches_of_reviewers_start_small(spark, scratch):
    day = datetime(2020, 1, 1)
    rows = [(f"r{i}", f"u{i % 7}", "few", "4", day, day) for i in range(20)] + [("x", None, "nobody", "4", day, day)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/reviews.parquet")
    found = approx_distinct_reviewers(spark, scratch)
    assert {r.business_id: r.estimate for r in found.collect()} == {"few": 7.0, "nobody": 0.0}
    assert "ObjectHashAggregate" in _plan(found)  # plain hash aggregates hold a full-size sketch per business

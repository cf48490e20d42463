import random

from kith.operators.mutual import mutual_counts_all, mutual_counts_paired
from tests.models import mutual_all, mutual_paired

SCHEMA = "user_id bigint, friends array<bigint>"

# Cases worked out by hand from the list-based semantics.
CASES = {
    "clean": [(1, [2, 3, 4, 10]), (2, [1, 3, 10]), (3, [1, 2]), (4, [1]), (10, [1, 2])],
    "one_sided": [(20, [21, 22])],
    "repeated_friend": [(30, [31, 32, 32]), (31, [30, 32, 32])],
    "self_loops": [(40, [40, 41]), (41, [40, 41])],
    "repeated_user": [(50, [51, 52]), (50, [51, 52, 53]), (51, [50, 52])],
    "empty_list": [(60, [61]), (61, [60]), (62, [])],
}


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_hand_cases(spark):
    for name, rows in CASES.items():
        adj = spark.createDataFrame(rows, SCHEMA)
        assert _rows(mutual_counts_all(adj)) == mutual_all(rows), name
        assert _rows(mutual_counts_paired(adj)) == mutual_paired(rows), name


def test_known_values(spark):
    adj = spark.createDataFrame(CASES["repeated_user"], SCHEMA)
    assert _rows(mutual_counts_all(adj)) == {(50, 51, 1), (50, 52, 2), (50, 53, 3), (51, 52, 2)}
    assert _rows(mutual_counts_paired(adj)) == {(50, 51, 1), (50, 51, 2), (50, 52, 2)}


def _random_rows(rng, users, lines):
    rows = []
    for _ in range(lines):
        owner = rng.randrange(users)
        size = rng.randrange(0, 7)
        friends = [rng.randrange(users) for _ in range(size)]
        if rng.random() < 0.3 and rows:
            # a second line for an existing user, or an exact repeat
            prev = rng.choice(rows)
            rows.append(prev if rng.random() < 0.5 else (prev[0], friends))
            continue
        rows.append((owner, friends))
        # most listings are returned, so lists from both ends meet
        for f in friends:
            if f != owner and rng.random() < 0.8:
                rows.append((f, [owner] + [rng.randrange(users) for _ in range(rng.randrange(0, 4))]))
    return rows


def test_random_against_model(spark):
    rng = random.Random(7)
    for trial in range(6):
        rows = _random_rows(rng, users=12, lines=10)
        adj = spark.createDataFrame(rows, SCHEMA)
        assert _rows(mutual_counts_all(adj)) == mutual_all(rows), (trial, rows)
        assert _rows(mutual_counts_paired(adj)) == mutual_paired(rows), (trial, rows)

"""Stages of the corpus pipeline, on rows made up for the tests."""

import corpus_pipeline


def test_one_row_of_each_group_of_near_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in "abcd"]
    a, b, c, d = texts
    rows = [
        (1, a), (1, a), (2, a), (None, a),  # repeated rows, a copy, and one without an id
        (None, b), (None, b),  # no id at all
        (3, c), (3, a), (3, d), (4, d),  # an id that three texts share
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, a), (None, b), (3, c), (3, d)]


def test_columns_named_like_inner_ones_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a b", "kept", 7), (2, "a b", "lost", 8)], "doc_id long, text string, row_key string, component_id int")
    assert list(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect())) == [(1, "a b", "kept", 7)]

import random

from pyspark.sql import functions as F

from kith.plans.rating_models import baseline_offsets, factor_predictions, training_ratings, with_baseline


def _held_out_errors(scored):
    """Root mean squared error of the model and of the offsets alone, on pairs kept from training."""
    train = scored.where("not held_out").select("user_id", "business_id", F.col("stars").alias("r"))
    held = with_baseline(scored.where("held_out"), *baseline_offsets(train))
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("stars")) ** 2))
    return held.agg(error("predicted"), error("baseline"), F.count(F.lit(1))).first()


def test_factors_find_planted_tastes(spark):
    rng = random.Random(3)
    tastes = {f"u{i}": rng.choice((-1, 1)) for i in range(200)}
    styles = {f"b{i}": rng.choice((-1, 1)) for i in range(60)}
    rows = [(u, b, 3.0 + 1.5 * t * s) for u, t in tastes.items() for b, s in styles.items() if rng.random() < 0.4]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, r double")
    model, offsets, n = _held_out_errors(factor_predictions(ratings))
    assert n > 300
    assert model < 0.5 * offsets


def test_factors_do_no_harm_without_structure(spark, medium):
    ratings = training_ratings(spark, medium)
    model, offsets, n = _held_out_errors(factor_predictions(ratings))
    assert n > 100
    assert model < 1.001 * offsets


def test_ratings_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(f"u{i % 9}", f"b{i % 7}", float(1 + i % 5)) for i in range(60)]
    ratings = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "user_id string, business_id string, r double")
    assert factor_predictions(ratings).count() == 60
    assert read.value == len(rows)

"""Laws that hold for any input: distances, split, predictions, errors."""

from __future__ import annotations

import math

from hypothesis import given, settings, strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from ravelin.operators import recommend as rec
from ravelin.operators import trips as trip_ops
from ravelin.plans import recommender as plans

lat = st.floats(-90, 90, allow_nan=False)
lon = st.floats(-180, 180, allow_nan=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=40))
def test_distance_symmetric_and_bounded(spark, points):
    df = spark.createDataFrame(points, "StartLat double, StartLong double, EndLat double, "
                                       "EndLong double")
    fwd = trip_ops.with_distance(df).collect()
    back = trip_ops.with_distance(df.select(
        F.col("EndLat").alias("StartLat"), F.col("EndLong").alias("StartLong"),
        F.col("StartLat").alias("EndLat"), F.col("StartLong").alias("EndLong"))).collect()
    for a, b in zip(fwd, back):
        assert 0 <= a.DistanceMeters <= math.pi * 6371008.8 + 1e-6
        assert math.isclose(a.DistanceMeters, b.DistanceMeters, rel_tol=1e-9, abs_tol=1e-6)


def test_split_is_disjoint_and_complete(spark, sf001):
    split = plans.ratings_split(spark, sf001)
    profile = rec.split_profile(split).first()
    assert profile.train_rows + profile.test_rows == plans.ratings_latest(spark, sf001).count()
    assert split.groupBy("user", "item").count().where("count > 1").count() == 0
    share = profile.train_rows / (profile.train_rows + profile.test_rows)
    assert 0.75 < share < 0.85


def test_predictions_within_user_range_and_unseen(spark, sf001):
    model, _ = plans._model(spark, sf001)
    span = model.ratings.groupBy("user").agg(F.min("rating").alias("lo"),
                                             F.max("rating").alias("hi"))
    recs = model.recommend().join(span, "user")
    eps = 1e-9
    assert recs.where((F.col("rating_pred") < F.col("lo") - eps)
                      | (F.col("rating_pred") > F.col("hi") + eps)).count() == 0
    seen = recs.join(model.ratings, ["user", "item"], "left_semi")
    assert seen.count() == 0
    bulk = model.predict_all().join(span, "user")
    assert bulk.where((F.col("rating_pred") < F.col("lo") - eps)
                      | (F.col("rating_pred") > F.col("hi") + eps)).count() == 0


def test_rmse_agrees_with_mllib(spark, sf001):
    model, test = plans._model(spark, sf001)
    scored = rec.holdout_scored(model, test)
    ours = rec.holdout_error(model, test).first().rmse
    theirs = RegressionEvaluator(labelCol="rating", predictionCol="rating_pred",
                                 metricName="rmse").evaluate(scored)
    assert math.isclose(ours, theirs, rel_tol=1e-9)

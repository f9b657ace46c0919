"""Physical-plan checks: JVM-side expressions, no Cartesian products, pushdown."""

from __future__ import annotations

import pytest

from ravelin.plans import mentions, recommender, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    trips.trip_distance_report, trips.trip_distance_stats, mentions.proper_noun_counts,
    mentions.mentions_sliding, recommender.cf_recommend_top20, recommender.cf_predict_nearest,
])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("query", [
    recommender.item_pair_dots, recommender.cf_predict_all, recommender.cf_recommend,
    recommender.cf_predict_nearest, recommender.cf_recommend_grouped,
])
def test_recommender_has_no_cartesian_product(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_trip_scan_prunes_columns(spark, sf001):
    plan = trips.trip_distance_report(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "tripduration" not in plan and "usertype" not in plan

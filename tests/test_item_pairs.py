"""The nearest pairs, found range by range, give the edges of all co-rated pairs."""

from __future__ import annotations

import random

import pytest

from ravelin.operators import item_pairs, recommend as rec

from .conftest import rows_of


@pytest.mark.parametrize("kind, at_once", [("bigint", 4_000_000), ("string", 50)])
def test_edges_equal_those_of_all_pairs(spark, tmp_path, monkeypatch, kind, at_once):
    # Few different ratings give many ties; item 7 is rated 0 only, item 3 by everybody.
    monkeypatch.setattr(item_pairs, "PAIRS_AT_ONCE", at_once)
    dice = random.Random(5)
    rated = {(u, i): dice.choice([0.5, 3.0, 4.0]) for u in range(60) for i in {3, *dice.choices(range(90), k=12)}}
    rows = [(u, i * 1_000_003, 0.0 if i == 7 else r) for (u, i), r in rated.items()]
    df = spark.createDataFrame(rows, "user bigint, item bigint, rating double").selectExpr(
        f"cast(user as {kind}) user", f"cast(item as {kind}) item", "rating").localCheckpoint()
    want = rec.fit(df, 4).edges
    found = rec.fit_stored(df, str(tmp_path / "model"), 4).edges
    assert rows_of(found) == rows_of(want) and want.count() > 300


def test_co_rated_pairs_are_not_shuffled(spark, tmp_path):
    df = spark.createDataFrame([(u, i, 4.0) for u in range(20) for i in range(40)], "user int, item int, rating double")
    norms = rec.written(rec.item_norms(df), str(tmp_path / "norms"))
    plan = item_pairs.nearest_dots(df, norms, 4)._jdf.queryExecution().executedPlan().toString()
    assert "shufflepartitionidpassthrough" in plan and "HashAggregate(keys=[p1" not in plan
    assert item_pairs.nearest_dots(df.limit(0), norms.limit(0), 4).isEmpty()


def test_the_best_of_all_ranges_are_cut_to_the_best(spark, tmp_path):
    # Ratings without equal similarities; every range of items finds an item's best there.
    dice = random.Random(9)
    df = spark.createDataFrame([(u, i, 1 + dice.random()) for u in range(12) for i in range(80)],
                               "user int, item int, rating double").localCheckpoint()
    norms = rec.written(rec.item_norms(df), str(tmp_path / "norms"))
    found = item_pairs.nearest_dots(df, norms, 4).groupBy("p1").count().collect()
    assert {r.p1: r["count"] for r in found} == {i: min(4, 79 - i) for i in range(79)}


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_all_pairs_are_summed_before_any_shuffle(spark, kind):
    dice = random.Random(3)
    rows = [(u, i, dice.choice([0.5, 3.0, 4.0])) for u in range(40) for i in dice.sample(range(60), 9)]
    df = spark.createDataFrame(rows, "user int, item int, rating double").selectExpr(
        "user", f"cast(item as {kind}) item", "rating").localCheckpoint()
    model = rec.fit(df, 4)
    assert rows_of(model.dots) == rows_of(rec.pair_dots(df)) and model.dots.count() > 500
    assert rows_of(model.similarity) == rows_of(rec.cosine_similarity(rec.pair_dots(df), model.norms))
    assert "HashAggregate(keys=[p1" not in model.similarity._jdf.queryExecution().executedPlan().toString()

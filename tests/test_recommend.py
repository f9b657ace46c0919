"""Item-based CF: similarities, truncation, three predictors, lists, errors."""

from __future__ import annotations

from functools import partial

import pytest

from ravelin.operators import recommend as rec
from ravelin.operators.skew import split_join
from ravelin.plans import recommender as plans
from ravelin.plans import recommender_sql as sql

from .conftest import duck, rows_of, sql_rows

# Items as vectors over users 1 to 3: (1, 2, 2), (2, 1, 2) and (1, 1.5, 3), with norms
# 3, 3 and 3.5 and similarities 56/63, 60/63 (items 1 and 3) and 57/63 (2 and 3).
MATRIX = [(1, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0),
          (2, 1, 2.0), (2, 2, 1.0), (2, 3, 1.5),
          (3, 1, 2.0), (3, 2, 2.0), (3, 3, 3.0)]
SCHEMA = "user bigint, item bigint, rating double"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_similarity_golden(spark):
    model = rec.fit(_df(spark, MATRIX), 20)
    sims = {(r.p1, r.p2): (r.sim * 63, r.rank) for r in model.similarity.collect()}
    assert sims == {(1, 2): (pytest.approx(56), 2), (1, 3): (pytest.approx(60), 1),
                    (2, 3): (pytest.approx(57), 1)}
    dots = {(r.p1, r.p2): (r.dot, r.n_common) for r in model.dots.collect()}
    assert dots == {(1, 2): (8.0, 3), (1, 3): (10.0, 3), (2, 3): (9.5, 3)}
    norms = {r.item: r.norm for r in model.norms.collect()}
    assert norms == pytest.approx({1: 3, 2: 3, 3: 3.5})


def test_bulk_predictions_golden(spark):
    model = rec.fit(_df(spark, MATRIX), 20)
    got = {(r.user, r.item): r.rating_pred for r in model.predict_all().collect()}
    assert got == pytest.approx({
        (1, 1): 172 / 116, (1, 2): 1, (1, 3): 174 / 117,
        (2, 1): 146 / 116, (2, 2): 197.5 / 113, (2, 3): 177 / 117,
        (3, 1): 292 / 116, (3, 2): 283 / 113, (3, 3): 2})
    pairs = _df(spark, [(1, 2, 4.0), (3, 3, 5.0), (9, 9, 1.0)])
    sub = {(r.user, r.item): r.rating_pred for r in model.predict_pairs(pairs).collect()}
    assert sub == pytest.approx({(1, 2): 1, (3, 3): 2})


def test_full_matrix_has_no_recommendations(spark):
    model = rec.fit(_df(spark, MATRIX), 20)
    assert model.recommend().count() == 0
    grouped = {r.user: r.recommendations for r in model.recommend_grouped().collect()}
    assert grouped == {1: [], 2: [], 3: []}


def test_asymmetric_truncation_and_nearest(spark):
    model = rec.fit(_df(spark, MATRIX), 1)
    assert {(r.p1, r.p2) for r in model.edges.collect()} == {(1, 3), (2, 3)}
    bulk = {(r.user, r.item): r.rating_pred for r in model.predict_all().collect()}
    assert bulk[(1, 3)] == pytest.approx(174 / 117)
    near = model.predict_nearest(_df(spark, [(1, 3, 4.0)]), 1).first()
    assert near.rating_pred == pytest.approx(1.0)


def test_holdout_case(spark):
    train = _df(spark, [r for r in MATRIX if (r[0], r[1]) != (3, 3)])
    test = _df(spark, [(3, 3, 3.0)])
    model = rec.fit(train, 20)
    sims = sorted(r.sim for r in model.similarity.collect())
    norm = 3.25 ** 0.5  # of item 3 without its last rating
    assert sims == pytest.approx([3.5 / 3 / norm, 4 / 3 / norm, 8 / 9])
    recs = [(r.user, r.item, r.rating_pred, r.rank) for r in model.recommend().collect()]
    assert recs == [(3, 3, pytest.approx(2.0), 1)]
    err = rec.holdout_error(model, test).first()
    assert (err.rmse, err.n_scored, err.n_test) == (pytest.approx(1.0), 1, 1)
    base = rec.baseline_error(train, test).first()
    assert (base.train_mean, base.rmse) == (pytest.approx(1.5625), pytest.approx(1.4375))


def test_user_zero_is_ordinary(spark):
    rows = [(0 if u == 3 else u, i, r) for u, i, r in MATRIX if (u, i) != (3, 3)]
    recs = rec.fit(_df(spark, rows), 20).recommend().collect()
    assert [(r.user, r.item) for r in recs] == [(0, 3)]


def test_ties_are_kept(spark):
    model = rec.fit(_df(spark, [(1, 1, 4.0), (1, 2, 4.0), (1, 3, 4.0)]), 1)
    edges = sorted((r.p1, r.p2, r.sim, r.rank) for r in model.edges.collect())
    assert edges == [(1, 2, pytest.approx(1.0), 1), (1, 3, pytest.approx(1.0), 1),
                     (2, 3, pytest.approx(1.0), 1)]


def test_split_keys_do_not_change_the_model(spark, monkeypatch):
    # User 1 rated everything, and everybody rated item 5.
    rows = {(1, i): float(i % 5 + 1) for i in range(30)}
    rows |= {(u, i): float((u * i) % 5 + 1) for u in range(2, 15) for i in (5, *range(u, u + 6))}
    df = _df(spark, [(*pair, rating) for pair, rating in rows.items()])
    plain = rec.fit(df, 3)
    want = [rows_of(x) for x in (plain.edges, plain.predict_all(), plain.predict_nearest(df),
                                 plain.recommend())]
    monkeypatch.setattr(rec, "split_join", partial(split_join, rows_per_slice=20))
    split = rec.fit(df, 3)
    assert [rows_of(x) for x in (split.edges, split.predict_all(), split.predict_nearest(df),
                                 split.recommend())] == want


def test_a_kept_model_works_as_a_fresh_one(spark, tmp_path):
    rows = [(f"u{u}", f"i{i}", float((u * i) % 5 + 1)) for u in range(9) for i in range(u, u + 6)]
    df = spark.createDataFrame(rows, "userId string, movieId string, stars double")
    names = {"user_col": "userId", "item_col": "movieId"}
    fresh = rec.fit(df, 3, rating_col="stars", **names)
    rec.build_model(df, str(tmp_path / "model"), 3, rating_col="stars", **names)
    kept = rec.load_model(spark, str(tmp_path / "model"))
    assert kept.neighbours == 3
    assert "SortMergeJoin" not in kept.edges._jdf.queryExecution().toString()
    for use in (lambda m: m.predict_all(), lambda m: m.predict_pairs(df, **names),
                lambda m: m.predict_nearest(df, **names), lambda m: m.recommend(),
                lambda m: m.recommend_grouped()):
        assert rows_of(use(kept)) == rows_of(use(fresh))


def test_a_row_with_many_copies_is_written_out_in_chunks(spark):
    raw = spark.range(1_003).selectExpr("1L user_id", "2L movie_id", "3.0D rating", "4L rated_at")
    rejects = rec.rejected_ratings(raw, chunk=100)
    assert rejects.count() == 1_002 and rejects.distinct().count() == 1


def test_latest_and_rejects_partition_the_input(spark):
    raw = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (1, 1, 2.0, 20),
         (2, 1, None, 5), (2, 1, 1.0, 1), (3, 3, 5.0, 7), (3, 3, 5.0, 7)],
        "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    latest = {(r.user, r.item): r.rating for r in rec.latest_ratings(raw).collect()}
    assert latest == {(1, 1): 4.0, (2, 1): 1.0, (3, 3): 5.0}
    rejects = rec.rejected_ratings(raw).collect()
    assert len(rejects) + len(latest) == raw.count()
    assert sorted(r.reason for r in rejects) == ["null_rating"] + ["superseded"] * 4


def test_split_laws(spark, sf001):
    split = plans.ratings_split(spark, sf001)
    latest = plans.ratings_latest(spark, sf001)
    assert split.count() == latest.count()
    again = rec.hash_split(latest.repartition(3))
    assert rows_of(split) == rows_of(again)  # independent of partitioning


@pytest.mark.parametrize("name", [
    "ratings_latest", "ratings_rejects", "ratings_split", "ratings_split_profile",
    "baseline_predictions", "baseline_rmse", "item_norms", "item_pair_dots",
    "item_similarity", "item_neighbours", "cf_predict_all", "cf_predict_pairs",
    "cf_predict_nearest", "cf_recommend", "cf_recommend_top20", "cf_recommend_grouped",
    "cf_recommend_requested_users", "cf_holdout_scored", "cf_rmse", "cf_holdout_coverage",
    "item_cf_holdout_evaluation", "item_cf_model_build", "item_cf_recommendations",
])
def test_against_sql(spark, odd, name):
    query = getattr(sql, name.upper() + "_SQL")
    assert rows_of(getattr(plans, name)(spark, odd)) == sql_rows(duck(odd), query)


def test_random_split_rmse_runs(spark, sf001):
    row = plans.cf_rmse_random_split(spark, sf001).first()
    assert row.n_test > 0 and 0 < row.n_scored <= row.n_test and row.rmse >= 0


def test_random_split_sorts_small_partitions_and_keeps_every_row(spark):
    ratings = spark.range(100).selectExpr("id % 9 AS user", "id AS item", "1.5D AS rating").coalesce(1)
    sides = rec.random_split(ratings, rows_per_sort=10)
    assert all(side.rdd.getNumPartitions() == 10 for side in sides)
    assert sorted(r.item for side in sides for r in side.collect()) == list(range(100))
    assert rec.random_split(ratings)[0].rdd.getNumPartitions() == 1


def test_show_recommendations_prints_a_preview(spark, capsys):
    train = _df(spark, [r for r in MATRIX if (r[0], r[1]) != (3, 3)])
    rec.fit(train, 20).show_recommendations(5)
    out = capsys.readouterr().out
    assert "rating_pred" in out and "|3   |3   |2.0" in out


@pytest.mark.parametrize("times", [[5], [3, 3, 3, 90_000], list(range(0, 900_000, 70_000)), [7, 1, 2, 9, 8]])
def test_split_time_is_the_value_at_its_position(spark, times):
    raw = spark.createDataFrame([(1, 1, 3.0, t) for t in times] + [(1, 1, None, 0)],
                                "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    assert rec.split_time(raw) == sorted(times)[-(-len(times) * 4 // 5) - 1]
    assert rec.split_time(raw.where("rating is null")) is None


def test_a_stored_model_scores_newer_ratings(spark, tmp_path):
    # Old: the matrix without its last rating, and that user and item a year later.
    rows = [(u, i, r, 1_000) for u, i, r in MATRIX[:-1]] + [(3, 3, 3.0, 40_000_000), (7, 1, 1.0, 40_000_000)]
    spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint"
                          ).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    (row,) = plans.item_cf_stored_model_scoring(spark, str(tmp_path)).collect()
    baseline = ((1.4375 ** 2 + 0.5625 ** 2) / 2) ** 0.5
    assert tuple(row) == (1971, 2, 1, pytest.approx(1.0), pytest.approx(baseline))


def test_factor_model_beats_the_mean(spark, sf001):
    scored = plans.factor_model_holdout(spark, sf001)
    baseline = plans.baseline_rmse(spark, sf001).first()
    assert scored.count() == scored.where("rating_pred is not null").count() == baseline.n_test
    assert scored.agg(rec.rmse("rating", "rating_pred")).first()[0] <= 0.95 * baseline.rmse


def test_products_are_recommended_with_their_first_title(spark, tmp_path):
    reviews = [(f"u{u}", f"p{i}", r, 1) for u, i, r in MATRIX[:-1]] + [("u1", "p1", 5.0, 0), ("u1", None, 5.0, 0)]
    spark.createDataFrame(reviews, "reviewer_id string, asin string, overall double, unix_review_time bigint"
                          ).write.parquet(str(tmp_path / "product_reviews.parquet"))
    lines = ["{'asin': 'p3'}", "{'asin': 'p3', 'title': ''}", "{'asin': 'p3', 'title': 'Late'}", "{"]
    spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").write.parquet(
        str(tmp_path / "product_meta_lines.parquet"))
    (row,) = plans.product_recommendations(spark, str(tmp_path)).collect()
    assert tuple(row) == ("u3", 1, "p3", "", pytest.approx(2.0))


@pytest.mark.parametrize("use", [lambda m: m.predict_all(), lambda m: m.recommend(n=2), lambda m: m.recommend_grouped()])
def test_scores_are_summed_where_they_are_made(spark, use):
    """What each rated neighbour adds to a score crosses no shuffle, nor do the scores."""
    plan = use(rec.fit(_df(spark, MATRIX), 20))._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("shufflepartitionidpassthrough")]
    assert "HashAggregate" in above and above.count("Exchange") == 1


def test_wanted_pairs_meet_ratings_where_their_neighbours_are_listed(spark, tmp_path):
    """Most neighbours of a wanted item are unrated by the user, and cross no shuffle."""
    model = rec.build_model(_df(spark, MATRIX), str(tmp_path / "model"), 20)
    found = model.rated_neighbours(_df(spark, [(1, 2, 4.0), (9, 9, 1.0)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shufflepartitionidpassthrough") == 2 and "hashpartitioning(user" not in plan
    assert {(r.user, r.item, r.nb) for r in found.collect()} == {(1, 2, 1), (1, 2, 3)}

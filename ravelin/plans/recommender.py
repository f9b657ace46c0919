"""Item-based recommender queries over the rating export.

Every query starts from the current ratings (one per user and movie) and the
reproducible hash split; the model is fitted on the train side with 20
neighbours unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import model_updates as updates, recommend as rec
from ..operators.audience import daily_summaries, trailing_audience
from ..operators.list_evaluation import judge_lists, popular_lists
from ..operators.factors import predict_from_factors
from ..session import scratch_folder, stored
from ..sources.outputs import new_run_path, write_run
from ..sources.ratings import read_ratings
from ..sources.tables import table_path
from .reviews import product_literal_ingest, product_ratings

NEIGHBOURS = 20
TOP_N = 20


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(data_dir, "movie_ratings"))


def ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ``(user, item, rating)`` per user and movie."""
    return rec.latest_ratings(_raw(spark, data_dir))


def ratings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows not used by the current set, with the reason."""
    return rec.rejected_ratings(_raw(spark, data_dir))


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with a reproducible 80/20 ``split`` label."""
    return rec.hash_split(ratings_latest(spark, data_dir))


def _side(split: DataFrame, side: str) -> DataFrame:
    return split.where(F.col("split") == side).select("user", "item", "rating")


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of the split, from current ratings that are resolved once."""
    split = stored(ratings_split(spark, data_dir), "ratings-split")
    return _side(split, "train"), _side(split, "test")


def _build(spark: SparkSession, ratings: DataFrame) -> rec.ItemModel:
    return rec.build_model(ratings, scratch_folder(spark, "item-model"), NEIGHBOURS)


def _fit(spark: SparkSession, ratings: DataFrame) -> rec.ItemModel:
    """The model of ratings that are stored already."""
    return rec.fit_stored(ratings, scratch_folder(spark, "item-model"), NEIGHBOURS)


def _model(spark: SparkSession, data_dir: str) -> tuple[rec.ItemModel, DataFrame]:
    """The model of the train side, built once and read back, and the test side."""
    train, test = _train_test(spark, data_dir)
    return _fit(spark, train), test


def ratings_split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and items of each side of the split."""
    return rec.split_profile(ratings_split(spark, data_dir))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row predicted with the mean train rating."""
    train, test = _train_test(spark, data_dir)
    return rec.mean_baseline(train, test)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the mean baseline over all test rows."""
    train, test = _train_test(spark, data_dir)
    return rec.baseline_error(train, test)


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Norm of each item's train ratings."""
    train, _ = _train_test(spark, data_dir)
    return rec.item_norms(train)


def item_pair_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product and common-rater count of every co-rated item pair."""
    train, _ = _train_test(spark, data_dir)
    return rec.fit(train, NEIGHBOURS).dots


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of co-rated pairs, ranked per smaller id."""
    train, _ = _train_test(spark, data_dir)
    return rec.fit(train, NEIGHBOURS).similarity


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncated similarity graph (20 per smaller id, ties kept)."""
    train, _ = _train_test(spark, data_dir)
    return rec.fit(train, NEIGHBOURS).edges


def cf_predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk predictions for every reachable (user, item)."""
    model, _ = _model(spark, data_dir)
    return model.predict_all()


def cf_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk predictions for the test pairs that have one."""
    model, test = _model(spark, data_dir)
    return model.predict_pairs(test)


def cf_predict_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs scored from at most 20 most similar rated neighbours."""
    model, test = _model(spark, data_dir)
    return model.predict_nearest(test, NEIGHBOURS)


def cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All qualifying unseen items per train user, ranked."""
    model, _ = _model(spark, data_dir)
    return model.recommend()


def cf_recommend_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best unseen items per train user."""
    model, _ = _model(spark, data_dir)
    return model.recommend(n=TOP_N)


def cf_recommend_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked list per train user, empty when nothing qualifies."""
    model, _ = _model(spark, data_dir)
    return model.recommend_grouped()


def cf_recommend_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 lists for the distinct users of the test set."""
    model, test = _model(spark, data_dir)
    return model.recommend_grouped(users=test.select("user"), n=TOP_N)


def cf_holdout_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows paired with their bulk prediction."""
    model, test = _model(spark, data_dir)
    return rec.holdout_scored(model, test)


def cf_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the model with scored and total test rows."""
    model, test = _model(spark, data_dir)
    return rec.holdout_error(model, test)


def cf_holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows, users and items the neighbour graph can score."""
    model, test = _model(spark, data_dir)
    return rec.holdout_coverage(model, test)


def cf_rmse_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE with a seeded ``randomSplit`` instead of the hash split.

    The rows of a seeded random split depend on how the input is
    partitioned, so this figure is not reproducible across cluster sizes.
    """
    train, test = rec.random_split(stored(ratings_latest(spark, data_dir), "ratings"),
                                   0.8, rec.SPLIT_SEED)
    return rec.holdout_error(_build(spark, train), stored(test, "test-ratings"))


def item_cf_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole evaluation job: split, baseline, fit on train, both errors."""
    split = stored(ratings_split(spark, data_dir), "ratings-split")
    train, test = _side(split, "train"), _side(split, "test")
    mean = rec.train_mean(train)
    preds = _fit(spark, train).predict_pairs(test)
    rows = split.join(preds, ["user", "item"], "left")
    is_test = F.col("split") == "test"

    def sq(pred):
        return F.when(is_test, F.pow(F.col("rating") - pred, 2))

    return rows.agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.lit(mean).cast("double").alias("train_mean"),
        F.sqrt(F.avg(sq(F.lit(mean)))).alias("baseline_rmse"),
        F.sqrt(F.avg(sq(F.col("rating_pred")))).alias("model_rmse"),
        F.count(F.when(is_test, F.col("rating_pred"))).alias("n_scored"),
        F.count_if(is_test).alias("n_test"))


def item_cf_model_build(spark: SparkSession, data_dir: str,
                        model_dir: str | None = None) -> DataFrame:
    """Whole training job on all current ratings; keeps the model.

    Each run writes a new version inside ``model_dir``, superseding the previous
    one (``load_model(spark, latest_run(spark, model_dir))`` reads the newest);
    the returned rows are the stored edges read back.
    """
    model_dir = model_dir or scratch_folder(spark, "item-model")
    return rec.build_model(ratings_latest(spark, data_dir), new_run_path(model_dir),
                           NEIGHBOURS).edges


def item_cf_recommendations(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Whole serving job: fit on all current ratings, write each user's top 20.

    Each run writes a new recommendation table inside ``out_dir`` that
    supersedes the previous run.
    """
    out_dir = out_dir or scratch_folder(spark, "recommendations")
    model = _build(spark, ratings_latest(spark, data_dir))
    path = write_run(model.recommend(n=TOP_N), out_dir)
    return spark.read.schema(
        "user bigint, item bigint, rating_pred double, rank int").parquet(path)


def item_cf_stored_model_scoring(spark: SparkSession, data_dir: str,
                                 model_dir: str | None = None) -> DataFrame:
    """How a kept model ages: fit on the older four fifths of the ratings, load it
    and score the newer ones, with one row of errors per UTC year.

    The baseline predicts the mean of the old ratings.
    """
    raw = _raw(spark, data_dir)
    time = rec.split_time(raw)
    folder = new_run_path(model_dir or scratch_folder(spark, "aging-model"))
    old, new = raw.where(F.col("rated_at") <= time), raw.where(F.col("rated_at") > time)
    rec.build_model(rec.latest_ratings(old), folder, NEIGHBOURS)
    model = rec.load_model(spark, folder)
    mean = F.lit(rec.train_mean(model.ratings)).cast("double")
    new = stored(rec.latest_ratings(new, "rated_at"), "new-ratings")
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"),
                             F.floor(F.col("rated_at") / 86_400).cast("int")))
    return (new.join(model.predict_pairs(new), ["user", "item"], "left")
            .groupBy(year.alias("year"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.count("rating_pred").alias("n_scored"),
                 rec.rmse("rating", "rating_pred").alias("model_rmse"),
                 F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("baseline_rmse")))


def item_cf_model_update(spark: SparkSession, data_dir: str,
                         model_dir: str | None = None) -> DataFrame:
    """Fit a model on the older four fifths of the ratings, bring it up to date with the
    newer ones, and show how each edge changed."""
    raw = _raw(spark, data_dir).where(F.col("rating").isNotNull())
    is_old = F.col("rated_at") <= F.lit(rec.split_time(raw)).cast("long")
    model_dir = model_dir or scratch_folder(spark, "updated-model")
    first, second = new_run_path(model_dir), new_run_path(model_dir)
    old = updates.build_updatable_model(raw.where(is_old), first, NEIGHBOURS)
    return updates.compare_edges(old, updates.update_model(spark, first, raw.where(~is_old), second))


def item_cf_list_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 lists of the item model, and of merely popular movies, judged by what users
    went on to like."""
    model, test = _model(spark, data_dir)
    lists = {"item_model": model.recommend(n=TOP_N), "popular": popular_lists(model.ratings, TOP_N)}
    judged = [judge_lists(stored(found, name), model.ratings, test, TOP_N).select(
        F.lit(name).alias("recommender"), "*") for name, found in lists.items()]
    return judged[0].unionByName(judged[1])


def rating_audience(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Ratings, users and movies of the last ``days`` days, day by day, from stored daily
    summaries."""
    return trailing_audience(stored(daily_summaries(_raw(spark, data_dir)), "audience"), days)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best products that each reviewer has not reviewed, with their titles.

    ``reviewer_id, rank, asin, title, rating_pred``.  Of several titles the one on
    the earliest metadata line counts; products without one stay, with a null title.
    """
    model = rec.build_model(product_ratings(spark, data_dir), scratch_folder(spark, "product-model"),
                            NEIGHBOURS, user_col="reviewer_id", item_col="asin", rating_col="overall")
    titles = (product_literal_ingest(spark, data_dir).where(F.col("title").isNotNull())
              .groupBy("asin").agg(F.min_by("title", "line_id").alias("title")))
    return (model.recommend(n=TOP_N).withColumnsRenamed({"user": "reviewer_id", "item": "asin"})
            .join(titles, "asin", "left")
            .select("reviewer_id", "rank", "asin", "title", "rating_pred"))


def factor_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test rating with the prediction of a factor model learned on the train side.

    Its error is printed next to that of the mean baseline.
    """
    train, test = _train_test(spark, data_dir)
    scored = stored(predict_from_factors(train, test), "factor-predictions")
    errors = scored.agg(rec.rmse("rating", "rating_pred").alias("factor_model_rmse"),
                        F.lit(rec.baseline_error(train, test).first()["rmse"]).alias("baseline_rmse"))
    errors.show()
    return scored

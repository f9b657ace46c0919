"""Item-based collaborative filtering with cosine similarity.

The model is three tables: the ratings it was fitted on, item norms and a
truncated similarity graph.  Every scoring path is a join of ratings with the
graph followed by an aggregate, so nothing is collected to the driver.
:func:`build_model` keeps the model in a folder and :func:`load_model` reads it
back, so that it is fitted once however often it is used.

Two joins make far more rows than they read: a user with d ratings yields
d(d-1)/2 co-rated pairs, and an item yields its ratings times its neighbours.
The first is split by the rows that a key makes
(:func:`ravelin.operators.skew.split_join`), the second is made and used up user by
user (:func:`ravelin.operators.skew.join_in_blocks`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import written
from .item_pairs import all_dots, nearest_dots
from .skew import count_blocks, deal_in_blocks, join_in_blocks, key_sizes, split_join

#: Seed text of the hash split; part of the bucket key ("12:user:item").
SPLIT_SEED = 12
#: Copies of one repeated rating row that are written out at a time.
COPY_CHUNK = 10_000
#: Ratings that one task sorts to split them at random.
ROWS_PER_SORT = 1_000_000


# ------------------------------------------------------------ rating input
def _copy_groups(raw: DataFrame) -> DataFrame:
    """Rated events collapsed to ``user_id, movie_id, rating, rated_at, copies``.

    Exact copies are counted map-side before the shuffle, so a group of
    copies holding a large share of the export costs one row per task.
    """
    return (raw.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(F.count(F.lit(1)).alias("copies")))


def _current_rows(groups: DataFrame) -> DataFrame:
    """The chosen ``user_id, movie_id, rating, rated_at`` of each pair: the
    latest time, then the highest rating at that time (hash aggregates)."""
    per_time = (groups.groupBy("user_id", "movie_id", "rated_at")
                .agg(F.max("rating").alias("rating")))
    return per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_at").alias("rating"),
        F.max("rated_at").alias("rated_at"))


def latest_ratings(raw: DataFrame, *extra: str) -> DataFrame:
    """One current ``(user, item, rating)`` per user and movie; ``extra`` may name
    ``rated_at``."""
    chosen = _current_rows(_copy_groups(raw))
    return chosen.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"),
                         "rating", *extra)


def split_time(raw: DataFrame, percent: int = 80) -> int | None:
    """The ``rated_at`` that ``percent`` per cent of the rated events do not pass.

    Exact: the value at position ceil(percent * n / 100) in ascending order.
    Events are counted per day, then per second of the one day that holds the
    position, so no task sorts the events.
    """
    times = raw.where(F.col("rating").isNotNull()).select(
        "rated_at", F.floor(F.col("rated_at") / 86_400).alias("day"))

    def reached(key: str, rows: DataFrame, position: int):
        running = F.sum("n").over(Window.orderBy(key))
        return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).withColumn("upto", running)
                .where(F.col("upto") >= position).orderBy(key).first())

    position = -(-times.count() * percent // 100)
    if not position:
        return None
    day = reached("day", times, position)
    return reached("rated_at", times.where(F.col("day") == day["day"]),
                   position - day["upto"] + day["n"])["rated_at"]


def rejected_ratings(raw: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Rows the current-rating set does not use, with ``reason``.

    ``null_rating`` for a missing rating, ``superseded`` for earlier
    re-ratings, tied rows with a lower rating and extra exact copies.  Rows
    come back unchanged and as often as they occur: each copy group is
    joined to its pair's chosen row and re-expanded to its count (minus the
    one copy that is kept).
    """
    nulls = (raw.where(F.col("rating").isNull())
             .select("user_id", "movie_id", "rating", "rated_at",
                     F.lit("null_rating").alias("reason")))
    groups = _copy_groups(raw)
    chosen = _current_rows(groups).select(
        F.col("user_id").alias("_u"), F.col("movie_id").alias("_m"),
        F.col("rating").alias("_r"), F.col("rated_at").alias("_t"))
    keys = ((F.col("user_id") == F.col("_u")) & (F.col("movie_id") == F.col("_m"))
            & (F.col("rating") == F.col("_r")) & F.col("rated_at").eqNullSafe(F.col("_t")))
    marked = groups.join(chosen, keys, "left").withColumn(
        "_extra", F.col("copies") - F.when(F.col("_u").isNotNull(), 1).otherwise(0))
    # A row with very many copies is written out in chunks, dealt over the tasks.
    columns = ("user_id", "movie_id", "rating", "rated_at")
    chunks = (marked.where(F.col("_extra") > 0)
              .select(*columns, "_extra", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.col("_extra") - 1, F.lit(chunk).cast("bigint"))).alias("_from"))
              .repartition(*columns, "_from"))
    copies = F.least(F.col("_extra") - F.col("_from"), F.lit(chunk)).cast("int")
    superseded = chunks.select(*columns, F.explode(
        F.array_repeat(F.lit("superseded"), copies)).alias("reason"))
    return nulls.unionByName(superseded)


def split_bucket(user: Column, item: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the MD5 of "seed:user:item": fixed per row, any partitioning."""
    key = F.concat_ws(":", F.lit(str(seed)), user.cast("string"), item.cast("string"))
    head = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(100))


def hash_split(ratings: DataFrame, train_percent: int = 80,
               seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ("train"/"test") from a per-row hash bucket."""
    bucket = split_bucket(F.col("user"), F.col("item"), seed)
    return ratings.withColumn(
        "split", F.when(bucket < train_percent, "train").otherwise("test"))


def random_split(ratings: DataFrame, train_fraction: float = 0.8,
                 seed: int = SPLIT_SEED, rows_per_sort: int = ROWS_PER_SORT) -> tuple[DataFrame, DataFrame]:
    """Seeded ``randomSplit``; its rows depend on the input partitioning.

    It sorts every partition, so ratings (stored ones: they are counted) in partitions of
    more than ``rows_per_sort`` on average are dealt to more of them first.
    """
    parts = math.ceil(ratings.count() / rows_per_sort)
    if parts > ratings.rdd.getNumPartitions():
        ratings = ratings.repartition(parts, "user", "item")
    train, test = ratings.randomSplit([train_fraction, 1 - train_fraction], seed)
    return train, test


def split_profile(split: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items of each side, in one row."""
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    return split.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_distinct(F.when(is_train, F.col("user"))).alias("train_users"),
        F.count_distinct(F.when(is_train, F.col("item"))).alias("train_items"),
        F.count_distinct(F.when(is_test, F.col("user"))).alias("test_users"),
        F.count_distinct(F.when(is_test, F.col("item"))).alias("test_items"),
    )


# ------------------------------------------------------------------ errors
def rmse(label: str = "rating", prediction: str = "prediction") -> Column:
    """Aggregate: square root of the mean squared error (null when empty)."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def train_mean(train: DataFrame) -> float | None:
    """Mean train rating, fetched as one scalar (a partial average per task)."""
    return train.agg(F.avg("rating").alias("m")).first()["m"]


def mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows with ``prediction`` = the mean train rating (a literal)."""
    return test.select("user", "item", "rating",
                       F.lit(train_mean(train)).cast("double").alias("prediction"))


def baseline_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row ``train_mean, rmse, n_test`` for the global-mean baseline."""
    mean = train_mean(train)
    return test.agg(F.lit(mean).cast("double").alias("train_mean"),
                    F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("rmse"),
                    F.count(F.lit(1)).alias("n_test"))


# ------------------------------------------------------------------- model
def item_norms(ratings: DataFrame) -> DataFrame:
    """``item, norm``: Euclidean norm of each item's ratings (all raters)."""
    return ratings.groupBy("item").agg(
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))


def co_rated_pairs(ratings: DataFrame) -> DataFrame:
    """``user, p1, p2, r1, r2`` for every pair p1 < p2 a user rated both of."""
    left = ratings.select("user", F.col("item").alias("p1"), F.col("rating").alias("r1"))
    right = ratings.select("user", F.col("item").alias("p2"), F.col("rating").alias("r2"))
    return split_join(left, right, "user").where(F.col("p1") < F.col("p2"))


def pair_dots(ratings: DataFrame) -> DataFrame:
    """``p1, p2, dot, n_common`` over users who rated both items."""
    return (co_rated_pairs(ratings).groupBy("p1", "p2")
            .agg(F.sum(F.col("r1") * F.col("r2")).alias("dot"),
                 F.count(F.lit(1)).alias("n_common")))


def cosine_similarity(dots: DataFrame, norms: DataFrame) -> DataFrame:
    """``p1, p2, sim, rank``: sim = (dot / norm1) / norm2, ranked per p1.

    Equal similarities share a rank.  Pairs with a zero norm are dropped.
    """
    n1 = norms.select(F.col("item").alias("p1"), F.col("norm").alias("norm1"))
    n2 = norms.select(F.col("item").alias("p2"), F.col("norm").alias("norm2"))
    return _ranked_similarity(dots.join(n1, "p1").join(n2, "p2"), "p1")


def _ranked_similarity(pairs: DataFrame, first: str) -> DataFrame:
    """``p1, p2, sim, rank`` of pairs with their norms; ``first`` names the column that tells
    the smaller items apart."""
    sims = (pairs.where((F.col("norm1") != 0) & (F.col("norm2") != 0))
            .withColumn("sim", (F.col("dot") / F.col("norm1")) / F.col("norm2")))
    order = Window.partitionBy(first).orderBy(F.col("sim").desc())
    return sims.select("p1", "p2", "sim", F.rank().over(order).cast("int").alias("rank"))


def truncate_neighbours(similarity: DataFrame, neighbours: int = 20) -> DataFrame:
    """Keep ``rank <= neighbours`` per p1; ties at the cut stay."""
    return similarity.where(F.col("rank") <= neighbours)


def two_way_edges(edges: DataFrame) -> DataFrame:
    """``item, nb, sim``: every kept edge in both directions, from one scan."""
    both = F.array(
        F.struct(F.col("p1").alias("item"), F.col("p2").alias("nb"), "sim"),
        F.struct(F.col("p2").alias("item"), F.col("p1").alias("nb"), "sim"))
    return edges.select(F.inline(both))


def _named(df: DataFrame, **columns: str) -> DataFrame:
    """The caller's columns under the model's names."""
    return df.select(*[F.col(f"`{theirs}`").alias(ours) for ours, theirs in columns.items()])


@dataclass(frozen=True)
class ItemModel:
    """Fitted model: its ratings (user, item, rating), item norms and the kept edges.

    ``dots`` and ``similarity`` list every co-rated pair; a model that was read
    back has neither.
    """

    ratings: DataFrame
    norms: DataFrame
    edges: DataFrame
    neighbours: int
    dots: DataFrame | None = None
    similarity: DataFrame | None = None

    # ---------------------------------------------------------- scoring
    def rated_neighbours(self, wanted: DataFrame) -> DataFrame:
        """``user, item, nb, rating, sim`` for the ``wanted`` (user, item) only.

        Goes from the wanted pairs over the edges of the item to the user's
        rating of each neighbour, so no other scores are built.  An item's edges meet the
        ratings in blocks of users: most neighbours are unrated, and cross no shuffle.
        """
        wanted = wanted.select("user", "item", F.col("item").alias("_item"))
        edges = two_way_edges(self.edges).withColumnRenamed("item", "_item")
        sizes = key_sizes(wanted, edges, "_item")
        near = join_in_blocks(wanted, edges, "_item", "user", sizes=sizes)
        rated = deal_in_blocks(self.ratings.select("user", "rating", F.col("item").alias("nb")), "user",
                               count_blocks(sizes))
        return near.join(rated, ["block", "user", "nb"]).select("user", "item", "nb", "rating", "sim")

    def score_sums(self, users_ratings: DataFrame | None = None) -> DataFrame:
        """``block, user, item, num, den, den_abs, seen`` over all rated neighbours.

        A rated item also stands for itself, without a similarity: it has a row even if it
        has no rated neighbour (null sums), and is ``seen``.  All rows of a user are in one
        partition, named by ``block``.
        """
        rated = (users_ratings if users_ratings is not None else self.ratings).select(
            "user", "rating", F.col("item").alias("nb"))
        itself = self.norms.select("item", F.col("item").alias("nb"), F.lit(None).cast("double").alias("sim"))
        c = join_in_blocks(rated, two_way_edges(self.edges).unionByName(itself), "nb", "user")
        return c.groupBy("block", "user", "item").agg(
            F.sum(F.col("rating") * F.col("sim")).alias("num"),
            F.sum("sim").alias("den"),
            F.sum(F.abs("sim")).alias("den_abs"),
            F.max(F.col("sim").isNull()).alias("seen"))

    def predict_all(self) -> DataFrame:
        """Bulk prediction for every reachable (user, item), rated items included.

        ``sum(rating*sim) / sum(|sim|)``, 0.0 when the denominator is 0.
        """
        s = self.score_sums().where(F.col("den_abs").isNotNull())
        return s.select("user", "item", F.when(F.col("den_abs") == 0, F.lit(0.0))
                        .otherwise(F.col("num") / F.col("den_abs")).alias("rating_pred"))

    def predict_pairs(self, pairs: DataFrame, user_col: str = "user",
                      item_col: str = "item") -> DataFrame:
        """Bulk predictions restricted to ``pairs``: ``user, item, rating_pred``."""
        wanted = _named(pairs, user=user_col, item=item_col).distinct()
        s = (self.rated_neighbours(wanted).groupBy("user", "item")
             .agg(F.sum(F.col("rating") * F.col("sim")).alias("num"),
                  F.sum(F.abs("sim")).alias("den_abs")))
        return s.select("user", "item", F.when(F.col("den_abs") == 0, F.lit(0.0))
                        .otherwise(F.col("num") / F.col("den_abs")).alias("rating_pred"))

    def predict_nearest(self, pairs: DataFrame, n: int | None = None, user_col: str = "user",
                        item_col: str = "item") -> DataFrame:
        """Score each pair from at most ``n`` most similar rated neighbours.

        Ties on similarity are broken by the smaller neighbour id.  Null when
        the user rated no neighbour or either sum is 0.  One row per pair.
        """
        n = self.neighbours if n is None else n
        wanted = _named(pairs, user=user_col, item=item_col).distinct()
        cand = self.rated_neighbours(wanted)
        order = Window.partitionBy("user", "item").orderBy(F.col("sim").desc(),
                                                           F.col("nb").asc())
        top = cand.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n)
        s = top.groupBy("user", "item").agg(
            F.sum(F.col("rating") * F.col("sim")).alias("num"),
            F.sum("sim").alias("den"))
        pred = F.when((F.col("num") != 0) & (F.col("den") != 0),
                      F.col("num") / F.col("den"))
        return wanted.join(s, ["user", "item"], "left").select(
            "user", "item", pred.alias("rating_pred"))

    def _ranked(self, users: DataFrame | None, n: int | None, seen: DataFrame | None) -> DataFrame:
        """``block, user, item, rating_pred, rank``, best first; items that do not qualify
        come last, with a null prediction, so every user has a row."""
        ratings = self.ratings
        if users is not None:
            ratings = ratings.join(users.select("user").distinct(), "user", "left_semi")
        s = self.score_sums(ratings)
        if seen is not None:
            listed = seen.select("user", "item").distinct().withColumn("_listed", F.lit(True))
            s = s.join(listed, ["user", "item"], "left").withColumn("seen", F.col("_listed").isNotNull())
        score = F.when(~F.col("seen") & (F.col("den") > 0), F.col("num") / F.col("den"))
        scored = s.select("block", "user", "item", score.alias("_score")).select(
            "block", "user", "item", F.when(F.col("_score") > 0, F.col("_score")).alias("rating_pred"))
        order = Window.partitionBy("block", "user").orderBy(
            F.round("rating_pred", 9).desc_nulls_last(), F.col("item").asc())
        ranked = scored.withColumn("rank", F.row_number().over(order).cast("int"))
        return ranked if n is None else ranked.where(F.col("rank") <= n)

    def recommend(self, users: DataFrame | None = None, n: int | None = None,
                  seen: DataFrame | None = None) -> DataFrame:
        """Unseen items per user ranked by score: ``user, item, rating_pred, rank``.

        Score = ``sum(rating*sim) / sum(sim)`` over the user's rated
        neighbours; kept when the similarity sum and the score are positive.
        Rank orders by the score rounded to 9 decimals, then item.  ``users``
        restricts the users (filtered before the fan-out join); ``seen``
        (default: the training ratings) lists the items to exclude.
        """
        return self._ranked(users, n, seen).where(F.col("rating_pred").isNotNull()).drop("block")

    def show_recommendations(self, rows: int = 20, users: DataFrame | None = None,
                             n: int | None = None, grouped: bool = False) -> None:
        """Print the first ``rows`` recommendation rows (flat or grouped).

        Only ``rows`` rows reach the driver; the ranking itself stays
        distributed.
        """
        recs = self.recommend_grouped(users, n) if grouped else self.recommend(users, n)
        order = ["user"] if grouped else ["user", "rank"]
        recs.orderBy(*order).show(rows, truncate=False)

    def recommend_grouped(self, users: DataFrame | None = None,
                          n: int | None = None) -> DataFrame:
        """One row per requested known user: ``user, recommendations``.

        ``recommendations`` is ``array<struct<item, rating_pred>>`` in rank
        order, empty (not null) when nothing qualifies.  Unknown users give
        no row.  Without ``n`` a list holds every qualifying item, so its
        length is bounded by the catalogue size.
        """
        entry = F.struct("rank", "item", "rating_pred")
        lists = self._ranked(users, n, None).groupBy("block", "user").agg(F.array_sort(
            F.collect_list(F.when(F.col("rating_pred").isNotNull(), entry))).alias("_l"))
        return lists.select("user", F.transform("_l", lambda x: F.struct(
            x["item"].alias("item"), x["rating_pred"].alias("rating_pred"))).alias("recommendations"))


def fit(ratings: DataFrame, neighbours: int = 20, user_col: str = "user",
        item_col: str = "item", rating_col: str = "rating") -> ItemModel:
    """Fit the item model on ratings with unique (user, item) pairs.

    Ranking runs per smaller id p1 only, keeping ties, and the kept edges are
    used in both directions afterwards, so an item can end up with more than
    ``neighbours`` partners.  Items are counted and numbered at once, the tables are
    unevaluated: use :func:`build_model` for a model that is used more than once.
    """
    ratings = _named(ratings, user=user_col, item=item_col, rating=rating_col)
    norms = item_norms(ratings)
    dots = all_dots(ratings, norms)
    similarity = _ranked_similarity(dots, "p1")
    edges = truncate_neighbours(similarity, neighbours)
    return ItemModel(ratings, norms, edges, neighbours, dots.select("p1", "p2", "dot", "n_common"), similarity)


def build_model(ratings: DataFrame, folder: str, neighbours: int = 20, user_col: str = "user",
                item_col: str = "item", rating_col: str = "rating") -> ItemModel:
    """Fit the model and keep it in ``folder``, which must be new.

    The ratings are written first and fitted from there, so they are resolved
    once.
    """
    own = written(_named(ratings, user=user_col, item=item_col, rating=rating_col),
                  f"{folder}/ratings")
    model = fit_stored(own, folder, neighbours)
    ratings.sparkSession.range(1).select(F.lit(neighbours).alias("neighbours")).write.parquet(
        f"{folder}/settings")
    return model


def fit_stored(ratings: DataFrame, folder: str, neighbours: int = 20) -> ItemModel:
    """Fit the model on ``user, item, rating`` that are stored already, and keep the norms
    and edges, but no second copy of the ratings, in ``folder``, which must be new.

    The norms are written before the pairs are made: Spark then knows their size, and
    joins them to the pairs without a shuffle where they are small.
    """
    norms = written(item_norms(ratings), f"{folder}/norms")
    similarity = _ranked_similarity(nearest_dots(ratings, norms, neighbours), "n1")
    edges = written(truncate_neighbours(similarity, neighbours), f"{folder}/edges")
    return ItemModel(ratings, norms, edges, neighbours)


def load_model(spark: SparkSession, folder: str) -> ItemModel:
    """The model that :func:`build_model` kept in ``folder``."""
    ratings, norms, edges, settings = (
        spark.read.parquet(f"{folder}/{part}") for part in ("ratings", "norms", "edges", "settings"))
    return ItemModel(ratings, norms, edges, settings.first()["neighbours"])


def holdout_scored(model: ItemModel, test: DataFrame) -> DataFrame:
    """Test rows with their bulk prediction; unscored rows are absent."""
    preds = model.predict_pairs(test)
    return test.select("user", "item", "rating").join(preds, ["user", "item"])


def holdout_error(model: ItemModel, test: DataFrame) -> DataFrame:
    """One row ``rmse, n_scored, n_test`` (rmse over scored rows only).

    One aggregate over the test rows left-joined to their predictions:
    unscored rows count in ``n_test`` only (``avg`` skips their null error).
    """
    preds = model.predict_pairs(test)
    rows = test.select("user", "item", "rating").join(preds, ["user", "item"], "left")
    return rows.agg(rmse("rating", "rating_pred").alias("rmse"),
                    F.count("rating_pred").alias("n_scored"),
                    F.count(F.lit(1)).alias("n_test"))


def holdout_coverage(model: ItemModel, test: DataFrame) -> DataFrame:
    """How much of the test set the model can score at all, in one row.

    ``n_test, n_scored, scored_share`` and, for users and items, how many
    appear in the test set and how many have at least one scored test row.
    """
    scored = model.predict_pairs(test).select("user", "item").withColumn("_s", F.lit(1))
    rows = test.select("user", "item").join(scored, ["user", "item"], "left")
    hit = F.col("_s").isNotNull()
    return rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(hit).alias("n_scored"),
        (F.count_if(hit) / F.count(F.lit(1))).alias("scored_share"),
        F.count_distinct("user").alias("test_users"),
        F.count_distinct(F.when(hit, F.col("user"))).alias("covered_users"),
        F.count_distinct("item").alias("test_items"),
        F.count_distinct(F.when(hit, F.col("item"))).alias("covered_items"),
    )

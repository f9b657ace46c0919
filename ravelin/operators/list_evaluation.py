"""How good recommended lists are, judged by what users went on to like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

LIKED = 4.0  # the least rating of a liked item


def popular_lists(ratings: DataFrame, n: int = 20) -> DataFrame:
    """``user, item, rank``: for every user the ``n`` most rated items that the user has not rated.

    Ties go to the smaller item.  Items are numbered by popularity once.  Of a user's own
    items only those matter that fewer than ``n`` others come before: with m of these, the
    list is the first n + m items without them.  No user meets the whole catalogue.
    """
    counts = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("raters"))
    order = Window.orderBy(F.desc("raters"), "item")  # one row an item
    placed = counts.withColumn("place", F.row_number().over(order)).select("item", "place")
    own = ratings.join(placed, "item").select("user", "place").withColumn(
        "nth", F.row_number().over(Window.partitionBy("user").orderBy("place")))
    skipped = own.where(F.col("place") - F.col("nth") < n).select("user", "place")
    lengths = own.groupBy("user").agg(F.count_if(F.col("place") - F.col("nth") < n).alias("m"))
    taken = lengths.select("user", F.explode(F.sequence(F.lit(1), (F.col("m") + n).cast("int"))).alias("place"))
    best = taken.join(skipped, ["user", "place"], "left_anti").join(placed, "place")
    return best.select("user", "item", F.row_number().over(
        Window.partitionBy("user").orderBy("place")).alias("rank"))


def judge_lists(lists: DataFrame, train: DataFrame, test: DataFrame, n: int = 20) -> DataFrame:
    """One row ``n_users, precision, recall, ndcg, n_movies`` for lists ``user, item, rank``.

    Judged are the users of ``train`` who like an item of ``test``, with or without a list.
    A hit is a liked item on the list.  The means are null if nobody is judged.
    """
    liked = test.where(F.col("rating") >= LIKED).join(train.select("user").distinct(), "user", "left_semi")
    users = liked.groupBy("user").agg(F.count(F.lit(1)).alias("liked"))
    listed = lists.where(F.col("rank") <= n).join(users, "user", "left_semi")
    gain = 1 / F.log2(F.col("rank") + F.lit(1.0))
    hits = listed.join(liked.select("user", "item"), ["user", "item"]).groupBy("user").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(gain).alias("gain"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(n), F.col("liked")).cast("int")), F.lit(0.0),
                       lambda total, rank: total + 1 / F.log2(rank + F.lit(1.0)))
    scores = users.join(hits, "user", "left").fillna(0, ["hits", "gain"]).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.col("hits") / n).alias("precision"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall"), F.avg(F.col("gain") / best).alias("ndcg"))
    n_movies = listed.agg(F.count_distinct("item")).first()[0]
    return scores.withColumn("n_movies", F.lit(n_movies).cast("bigint"))

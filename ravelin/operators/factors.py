"""Rating prediction from learned user and item factors.

A rating is taken as the mean, plus what the item and the user add to it on
average, plus the inner product of their factors.  The averages are pulled
towards zero where there are few ratings; the factors are learned from what they
leave unexplained.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, functions as F

from ..session import stored
from .recommend import train_mean
from .sequence import number_rows

#: Ratings' worth of evidence for "no different from the mean".
SHRINK = 5.0


def _offsets(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """``key, name``: the shrunken mean of ``rest`` for each user or item."""
    return ratings.groupBy(key).agg((F.sum("rest") / (F.count(F.lit(1)) + SHRINK)).alias(name))


def predict_from_factors(train: DataFrame, test: DataFrame, rank: int = 8, reg: float = 0.3,
                         iterations: int = 8, seed: int = 12) -> DataFrame:
    """``user, item, rating, rating_pred`` for every row of ``test``.

    Only ``train`` (user, item, rating) is learned from.  A user or item that it
    lacks gets the mean train rating.  Ids may be of any type: they are numbered
    for the factor model.  Without train rows the prediction is null.
    """
    mean = train_mean(train)
    rated = test.select("user", "item", "rating")
    if mean is None:
        return rated.withColumn("rating_pred", F.lit(None).cast("double"))
    rest = train.withColumn("rest", F.col("rating") - F.lit(mean))
    items = _offsets(rest, "item", "item_offset")
    rest = rest.join(items, "item").withColumn("rest", F.col("rest") - F.col("item_offset"))
    users = _offsets(rest, "user", "user_offset")
    users = stored(number_rows(users, ["user"], name="user_no"), "user-offsets")
    items = stored(number_rows(items, ["item"], name="item_no"), "item-offsets")

    def numbered(ratings: DataFrame, how: str) -> DataFrame:
        return (ratings.join(users, "user", how).join(items, "item", how)
                .withColumn("expected", F.lit(mean) + F.col("user_offset") + F.col("item_offset"))
                .withColumn("user_no", F.col("user_no").cast("int"))
                .withColumn("item_no", F.col("item_no").cast("int")))

    als = ALS(rank=rank, regParam=reg, maxIter=iterations, seed=seed, userCol="user_no",
              itemCol="item_no", ratingCol="rest").setPredictionCol("factor_part")
    model = als.fit(numbered(train, "inner").withColumn("rest", F.col("rating") - F.col("expected")))
    known = model.transform(numbered(rated, "inner"))
    found = known.select("user", "item", (F.col("expected") + F.nanvl(
        F.col("factor_part").cast("double"), F.lit(0.0))).alias("_pred"))
    return (rated.join(found, ["user", "item"], "left")
            .select("user", "item", "rating", F.coalesce("_pred", F.lit(mean)).alias("rating_pred")))

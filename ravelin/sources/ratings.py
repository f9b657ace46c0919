"""Rating export reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .tables import SCHEMAS


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet",
                 user_col: str = "user_id", item_col: str = "movie_id",
                 rating_col: str = "rating", time_col: str | None = "rated_at") -> DataFrame:
    """Rating events as ``user_id, movie_id, rating, rated_at`` with declared types.

    ``parquet`` reads the typed export.  ``csv`` reads a file with a header
    (for example ``userId,movieId,rating,timestamp``) and binds the caller's
    column names, casting with ``try_cast`` so malformed values become null.
    Without a time column every event gets time 0, so repeated pairs are
    resolved by the higher rating.
    """
    if fmt == "parquet" and (user_col, item_col) == ("user_id", "movie_id"):
        return spark.read.schema(SCHEMAS["movie_ratings"]).parquet(path)
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    raw = reader.format(fmt).load(path)
    when = (F.expr(f"try_cast(`{time_col}` AS BIGINT)") if time_col
            else F.lit(0).cast("bigint"))
    return raw.select(F.expr(f"try_cast(`{user_col}` AS BIGINT)").alias("user_id"),
                      F.expr(f"try_cast(`{item_col}` AS BIGINT)").alias("movie_id"),
                      F.expr(f"try_cast(`{rating_col}` AS DOUBLE)").alias("rating"),
                      when.alias("rated_at"))

"""Product rating report: mean rating per product, titles, low-rated lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .sequence import number_rows


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """``(asin, avg_rating, n_reviews)`` over reviews with asin and rating.

    Every row counts, repeats included.  The aggregate is computed partially
    in each task before the shuffle, so a hot product costs one partial row
    per task, not one shuffled row per review.
    """
    return (reviews.where(F.col("asin").isNotNull() & F.col("overall").isNotNull())
            .groupBy("asin")
            .agg(F.avg("overall").alias("avg_rating"),
                 F.count(F.lit(1)).alias("n_reviews")))


def with_titles(means: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of titled product lines to means: ``(asin, title, avg_rating)``.

    A product listed on two titled lines yields two rows.
    """
    titled = products.where(F.col("title").isNotNull()).select("asin", "title")
    return titled.join(means.select("asin", "avg_rating"), "asin").select(
        "asin", "title", "avg_rating")


def below(rated: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows with ``avg_rating`` strictly below ``threshold``."""
    return rated.where(F.col("avg_rating") < F.lit(threshold))


def report_order(ascending: bool = False) -> list:
    """Report ordering: mean rating, then asin, then title (code points)."""
    first = F.col("avg_rating").asc() if ascending else F.col("avg_rating").desc()
    return [first, F.col("asin").asc(), F.col("title").asc()]


def top_k(rated: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """First ``k`` rows in report order with ``rank`` 1..k (a top-k report).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps
    only its own best ``k`` rows.
    """
    best = rated.orderBy(*report_order(ascending)).limit(k)
    # The window below only sees the k kept rows.
    rank = F.row_number().over(Window.orderBy(*report_order(ascending)))
    return best.select(rank.cast("int").alias("rank"), "asin", "title", "avg_rating")


def positioned_report(rated: DataFrame, ascending: bool = False) -> DataFrame:
    """All rows numbered by ``position`` in report order, computed in parallel."""
    return number_rows(rated, report_order(ascending), name="position").select(
        F.col("position").cast("bigint"), "asin", "title", "avg_rating")

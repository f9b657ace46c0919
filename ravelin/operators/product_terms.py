"""Words that set the bad reviews of a product apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def review_words(reviews: DataFrame) -> DataFrame:
    """``asin, overall, word``: every word of a review once, in lower case.

    Words are unbroken runs of letters.
    """
    words = F.transform(F.regexp_extract_all("review_text", F.lit(r"\p{L}+"), 0), F.lower)
    return reviews.select("asin", "overall", F.explode(F.array_distinct(words)).alias("word"))


def telling_words(reviews: DataFrame, products: DataFrame, n: int = 10, bad_below: float = 3) -> DataFrame:
    """``asin, rank, word, n_reviews, score`` of the ``n`` best words of each of ``products``.

    ``score`` is the number of the product's bad reviews with the word, times the
    logarithm of how rare the word is in all ``reviews``.
    """
    reviews = reviews.where("asin is not null and overall is not null and review_text is not null")
    words = review_words(reviews)
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    bad = (words.where(F.col("overall") < bad_below).groupBy("asin", "word")
           .agg(F.count(F.lit(1)).alias("n_reviews"))
           .join(products.select("asin").distinct(), "asin", "left_semi"))
    score = F.col("n_reviews") * F.log(F.lit(float(max(1, reviews.count()))) / F.col("held"))
    order = Window.partitionBy("asin").orderBy(F.round("score", 9).desc(), "word")
    return (bad.join(held, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("asin", "rank", "word", "n_reviews", "score"))

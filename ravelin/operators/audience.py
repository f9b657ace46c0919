"""Distinct users and items over any range of days, from one small summary a day.

A day's summary holds HyperLogLog sketches of who rated and what was rated.  Sketches of
several days merge into that of all of them together, so a range of any length is
answered without the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SKETCH_BITS = 14  # 2 ** 14 registers: a standard error of 0.7 %


def daily_summaries(events: DataFrame) -> DataFrame:
    """``day, n_ratings, users, movies``: one row for each UTC day with rated events."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86_400).cast("int"))
    return (events.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
            .groupBy(day.alias("day")).agg(
                F.count(F.lit(1)).alias("n_ratings"),
                F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"),
                F.hll_sketch_agg("movie_id", F.lit(SKETCH_BITS)).alias("movies")))


def _merged() -> list:
    return [F.sum("n_ratings").alias("n_ratings"),
            *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("users", "movies")]]


def audience_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row ``n_ratings, users, movies`` for the days ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).agg(*_merged())


def trailing_audience(summaries: DataFrame, days: int = 30) -> DataFrame:
    """``day, n_ratings, users, movies`` of the ``days`` days that end with each summarised day."""
    ends = summaries.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("end"),
                            "n_ratings", "users", "movies")
    known = summaries.select(F.col("day").alias("end"))
    return (ends.join(known, "end", "left_semi").groupBy(F.col("end").alias("day")).agg(*_merged()))

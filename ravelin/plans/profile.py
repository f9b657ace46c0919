"""Profile of the raw exports, read before the reports run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.profile import numeric_profile
from ..sources.tables import read_table

EXPORTS = ("product_reviews", "movie_ratings", "bike_trips")


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and exact quartiles of every numeric column of the raw exports."""
    return reduce(DataFrame.unionByName, [
        numeric_profile(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in EXPORTS])

"""Review dump reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_SCHEMA = "asin string, overall double"


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed ``(asin, overall)`` rows of a review dump, every row kept.

    ``fmt`` is ``parquet`` for a columnar export or ``json`` for the original
    one-object-per-line dump; other fields are never read (the declared schema
    prunes them at the scan).
    """
    return spark.read.schema(REVIEW_SCHEMA).format(fmt).load(path).select("asin", "overall")

"""Exact quartiles of every numeric column of a table.

Equal values are counted where they are read.  The counted values are then range
partitioned by column and value, so each task holds one stretch of a column in order; a
small table of the stretches' totals tells which of them holds a wanted position, and
only those stretches are searched.  No task sees all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from ..session import stored

QUARTILES = ("min", "q1", "median", "q3", "max")


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer or floating-point type."""
    return [f.name for f in df.schema if isinstance(f.dataType, (IntegralType, FloatType, DoubleType))]


def numeric_profile(df: DataFrame) -> DataFrame:
    """``column_name, n_rows, n_missing, min, q1, median, q3, max`` for each numeric column.

    Nulls and NaNs are missing.  Of the n other values in ascending order, repeats
    counted, the quartiles are those at positions ceil(n/4), ceil(n/2) and ceil(3n/4).
    """
    names = numeric_columns(df)
    every = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in names])
    counted = (df.select(F.inline(every)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
               .repartitionByRange("column_name", "value").withColumn("stretch", F.spark_partition_id()))
    counted = stored(counted, "counted-values")
    missing = F.col("value").isNull() | F.isnan("value")
    totals = counted.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("n_missing"))
    present = counted.where(~missing)

    n = F.col("n_rows") - F.col("n_missing")
    wanted = totals.select("column_name", F.posexplode(F.array(*[
        F.greatest(F.lit(1), F.floor((n * i + 3) / 4)) for i in range(5)])).alias("quartile", "position"))
    stretches = present.groupBy("column_name", "stretch").agg(F.sum("n").alias("held")).withColumn(
        "upto", F.sum("held").over(Window.partitionBy("column_name").orderBy("stretch")))
    before = F.col("upto") - F.col("held")
    found = (wanted.join(stretches, "column_name")
             .where((F.col("position") > before) & (F.col("position") <= F.col("upto")))
             .select("column_name", "stretch", "quartile", (F.col("position") - before).alias("place")))
    searched = present.join(found.select("column_name", "stretch").distinct(), ["column_name", "stretch"]).withColumn(
        "upto", F.sum("n").over(Window.partitionBy("column_name", "stretch").orderBy("value")))
    values = (searched.join(found, ["column_name", "stretch"])
              .where((F.col("place") > F.col("upto") - F.col("n")) & (F.col("place") <= F.col("upto")))
              .groupBy("column_name").agg(*[F.max(F.when(F.col("quartile") == i, F.col("value"))).alias(name)
                                            for i, name in enumerate(QUARTILES)]))
    listed = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return (listed.join(totals, "column_name", "left").join(values, "column_name", "left")
            .fillna(0, ["n_rows", "n_missing"]).select("column_name", "n_rows", "n_missing", *QUARTILES))

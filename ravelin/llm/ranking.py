"""Running totals over large groups without one task per group.

Rows of a group are ordered by a uniform 63-bit key.  Its leading bits deal
the rows to buckets of about equal size, so a group of any size is spread
over many tasks; a small table of bucket totals gives each bucket its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_BITS = 12
KEY_BITS = 63


def shuffle_key(seed: int, *columns: Column | str) -> Column:
    """A reproducible uniform key in [0, 2**63) of the columns' values."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def add_running_total(df: DataFrame, group: str, key: str, value: Column, name: str,
                      ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows.

    ``group`` must not be null.  Rows are ordered by ``key``, then ``ties``;
    rows equal on all of these take adjacent places in any order.
    """
    cut = KEY_BITS - BUCKET_BITS
    rows = df.withColumn("_bucket", F.shiftright(key, cut)).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
              .drop("_total"))
    inside = (Window.partitionBy(group, "_bucket").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_bucket", "_start", "_value"))

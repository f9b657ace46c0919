"""Ordered numbering of rows without funnelling a group through one task.

``row_number()`` over a window sends every row of a partition key to one
task, and with no key the whole table.  Here the rows are range-partitioned
on the ordering (Spark samples the keys, so one hot group is spread over
many tasks), each task tags its rows with their position, and a small table
of per-task counts gives every task its starting offset within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import checkpoint_root

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index here


def number_rows(df: DataFrame, order: Sequence[Column | str],
                group: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in ``order``.

    ``order`` may hold ascending or descending Columns.  Rows equal on every
    ordering column take adjacent numbers in an arbitrary order.  The sorted
    and tagged rows are checkpointed to the session's checkpoint folder, so
    both uses below see the same tags even if a task is retried.
    """
    sort_keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o
                                              for o in order]
    tagged = (df.sort(*sort_keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit(_LOW_BITS))))
    checkpoint_root(df.sparkSession)  # the shared folder the checkpoint goes to
    tagged = tagged.checkpoint(eager=True)
    per_task = (tagged.groupBy("_part", *group)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(F.col("_part").alias("_opart"),
                             *[F.col(g).alias(f"_o_{g}") for g in group],
                             "_start", "_first")
    cond = F.col("_part") == F.col("_opart")
    for g in group:  # null-safe: a null group is a group of its own
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return (tagged.join(offsets, cond)
            .withColumn(name, F.col("_start") + F.col("_pos") - F.col("_first") + 1)
            .drop("_part", "_pos", "_start", "_first", "_opart",
                  *[f"_o_{g}" for g in group]))

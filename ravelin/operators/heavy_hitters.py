"""The most frequent values of a column with counts inside known bounds.

A summary keeps a fixed number of counters.  When there are more values than counters,
the count of the first value too many, in falling order, is taken off all of them and
those at zero go.  What has been taken off in total is how far a counter can be below the
true count: with k counters at most one in k + 1 of all rows.  Summaries are merged in
the same way, in any order, so memory does not depend on how many values there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Sent to Python workers by value, so tasks run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY = "part int, `values` array<string>, counts array<bigint>, taken bigint, n bigint"
FAN_IN = 64  # groups of summaries that are merged before the last step


class Summary:
    """Counters of at most ``size`` values; ``taken`` is what each may lack, ``n`` all rows."""

    def __init__(self, size: int) -> None:
        self.size, self.counts, self.taken, self.n = size, {}, 0, 0

    def merge(self, values: list[str], counts: list[int], taken: int, n: int) -> None:
        """Add another summary, or exact counts with nothing taken off."""
        self.n += n
        self.taken += taken
        for value, count in zip(values, counts):
            self.counts[value] = self.counts.get(value, 0) + count
        if len(self.counts) > self.size:
            cut = sorted(self.counts.values(), reverse=True)[self.size]
            self.taken += cut
            self.counts = {v: c - cut for v, c in self.counts.items() if c > cut}

    def row(self, part: int) -> pa.RecordBatch:
        columns = [[part], [list(self.counts)], [list(self.counts.values())], [self.taken], [self.n]]
        kinds = [pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["part", "values", "counts", "taken", "n"])


def summarise(df: DataFrame, column: str, size: int) -> DataFrame:
    """One row: the summary of all non-null values of a text column (none without rows)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Summary(size)
        part = 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            counted = pc.value_counts(batch.column("value"))
            found.merge(counted.field("values").to_pylist(), counted.field("counts").to_pylist(), 0, batch.num_rows)
        if found.n:
            yield found.row(part)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Summary(size)
        for batch in batches:
            for row in batch.to_pylist():
                found.merge(row["values"], row["counts"], row["taken"], row["n"])
        yield found.row(0)

    rows = df.where(F.col(column).isNotNull()).select(
        F.col(column).alias("value"), (F.spark_partition_id() % FAN_IN).alias("part"))
    some = rows.mapInArrow(count, SUMMARY).groupBy("part").applyInArrow(merge, SUMMARY)
    return some.groupBy("part").applyInArrow(merge, SUMMARY)


def frequent_values(summary: DataFrame, share: float) -> DataFrame:
    """``value, count_low, count_high`` of every value that can make up more than ``share`` of
    the rows.  All that do are listed if the summary has at least ``1 / share`` counters."""
    counters = summary.select("taken", "n", F.inline(F.arrays_zip("values", "counts")))
    return (counters.select(F.col("values").alias("value"), F.col("counts").alias("count_low"),
                            (F.col("counts") + F.col("taken")).alias("count_high"), "n")
            .where(F.col("count_high") > F.col("n") * share).drop("n"))

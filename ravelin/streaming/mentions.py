"""Sliding proper-noun counts over the message stream.

Spark counts every word by minute in its state store, which is part of the stream's
checkpoint: after a stop or a failure the counts go on where they were.  Each
micro-batch hands over the new totals of the minutes that it changed.  They are
appended to a table of minute counts; totals only grow, so of several rows of a
minute and word the largest is the current one, and a batch that is run again adds
nothing new.  The windows of the hours that a batch touched are then written anew.

By default no record is too late: it adds to its own minute, even days after it.
``forget_after`` bounds the state by dropping minutes, and later records of them,
that are so far behind the newest record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import mentions as ops

WINDOW_MINUTES = 30
SLIDE_MINUTES = 1
MINUTES_PER_DAY = 1_440


@dataclass(frozen=True)
class MentionStreamPaths:
    """Folders of one mention stream (all on shared storage); they belong together."""

    minutes: str      # totals by minute and word, partitioned by day
    checkpoint: str   # source offsets and the state store
    sliding: str | None = None    # sliding counts, partitioned by window hour
    snapshots: str | None = None  # ranked text snapshots, one folder per window


def count_by_minute(feed: DataFrame, stop_words: DataFrame, time_col: str = "arrival_time",
                    forget_after: str | None = None) -> DataFrame:
    """``minute, word, count`` of a feed, which may be a stream (minutes since 1970)."""
    words = ops.proper_nouns(ops.valid_messages(ops.decode_feed(feed)), stop_words, time_col)
    words = words.where(F.col(time_col).isNotNull())
    if forget_after:
        words = words.withWatermark(time_col, forget_after)
    return (words.groupBy(F.window(time_col, "1 minute").alias("minute"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(ops.minute_of(F.col("minute.start")).alias("minute"), "word", "count"))


def minute_totals(spark: SparkSession, minutes_dir: str) -> DataFrame:
    """Current ``minute, word, count`` rows of a table of minute counts."""
    table = spark.read.schema("minute bigint, word string, count bigint, day bigint").parquet(minutes_dir)
    return table.groupBy("day", "minute", "word").agg(F.max("count").alias("count"))


def _windows_for_hours(totals: DataFrame, hours: list[int]) -> DataFrame:
    """Final sliding counts of every window ending inside ``hours``."""
    # Minutes feeding those windows lie in [hour start - window, hour end).
    back = WINDOW_MINUTES // 60 + 1
    sources = sorted({h - k for h in hours for k in range(back + 1)})
    relevant = totals.where(F.col("day").isin(sorted({h // 24 for h in sources}))
                            & F.floor(F.col("minute") / 60).isin(sources))
    counts = ops.expand_to_windows(relevant, WINDOW_MINUTES, SLIDE_MINUTES)
    return counts.where(F.floor(F.unix_seconds("window_end") / 3600).isin(hours))


def start_mention_stream(spark: SparkSession, feed: DataFrame, stop_words: DataFrame,
                         paths: MentionStreamPaths, time_col: str = "arrival_time",
                         available_now: bool = True, interval: str = "1 minute",
                         forget_after: str | None = None) -> StreamingQuery:
    """Start the incremental job; ``time_col`` is ``arrival_time`` or ``date``."""

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("day", F.floor(F.col("minute") / MINUTES_PER_DAY)).persist()
        try:
            changed.write.mode("append").partitionBy("day").parquet(paths.minutes)
            # A minute m feeds windows ending at m+1 .. m+30: its own hour and perhaps the next.
            touched = changed.select(F.explode(F.array(*[
                F.floor((F.col("minute") + m) / 60) for m in (0, WINDOW_MINUTES)])).alias("hour")).distinct()
            hours = sorted(r.hour for r in touched.collect())  # bounded: hours spanned
        finally:
            changed.unpersist()
        if not hours or not (paths.sliding or paths.snapshots):
            return
        windows = _windows_for_hours(minute_totals(spark, paths.minutes), hours).persist()
        try:
            if paths.sliding:
                (windows.withColumn("window_hour", F.floor(F.unix_seconds("window_end") / 3600))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("window_hour").parquet(paths.sliding))
            if paths.snapshots:
                ops.write_snapshots(ops.snapshot_lines(ops.rank_in_window(windows)), paths.snapshots)
        finally:
            windows.unpersist()

    counts = count_by_minute(feed, stop_words, time_col, forget_after)
    writer = (counts.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def read_sliding(spark: SparkSession, sliding_dir: str) -> DataFrame:
    """The sliding-count table written by the stream."""
    return spark.read.schema(
        "window_end timestamp, word string, count bigint, window_hour bigint"
    ).parquet(sliding_dir).drop("window_hour")


def latest_top(spark: SparkSession, minutes_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` of the window closing at the first minute after the newest
    counted minute: ``rank, word, count, window_end``."""
    return ops.latest_top_from_minutes(minute_totals(spark, minutes_dir), k, WINDOW_MINUTES)

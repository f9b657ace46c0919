"""Proper-noun mention queries over the message feed (batch form).

The streaming jobs in :mod:`ravelin.streaming` compute the same results
incrementally; these batch queries define what they must converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import mentions as ops
from ..session import scratch_folder
from ..sources.outputs import new_run_path
from ..sources.tables import read_table


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_feed(read_table(spark, data_dir, "feed_records"))


def messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed messages of the records that carry usable text."""
    return ops.valid_messages(_decoded(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without usable text, raw value unchanged."""
    return ops.rejected_records(_decoded(spark, data_dir))


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of the stop-word file."""
    return ops.stop_word_set(read_table(spark, data_dir, "stopword_lines"))


def proper_noun_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stemmed proper-noun occurrence, placed by arrival time."""
    return ops.proper_noun_occurrences(messages_decode(spark, data_dir),
                                       stop_word_set(spark, data_dir))


def proper_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each stem over the whole feed."""
    return ops.stem_counts(proper_noun_occurrences(spark, data_dir))


def mentions_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem counts per 30-minute window sliding by one minute (arrival time)."""
    return ops.sliding_counts(proper_noun_occurrences(spark, data_dir))


def mentions_sliding_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 30-minute stem counts per channel: which channel drives a name.

    ``window_end, channel, word, count``; messages without a channel form
    their own (null) channel.  Counting per minute first keeps a channel that
    carries a large share of the feed to one partial row per task and key.
    """
    occ = ops.proper_noun_occurrences(messages_decode(spark, data_dir),
                                      stop_word_set(spark, data_dir), carry=("channel",))
    return ops.sliding_counts(occ, by=("channel",))


def mentions_window_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding counts ranked inside each window."""
    return ops.rank_in_window(mentions_sliding(spark, data_dir))


def mentions_latest_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten of the window closing right after the last occurrence."""
    return ops.latest_window_top(proper_noun_occurrences(spark, data_dir), 10)


def mentions_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stems rising most from the window an hour earlier to the latest one."""
    return ops.trending(proper_noun_occurrences(spark, data_dir), 10)


def mentions_tumbling_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem counts per whole UTC hour of arrival."""
    return ops.tumbling_counts(proper_noun_occurrences(spark, data_dir), "arrival_time", 60)


def mentions_snapshots(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write one ranked text snapshot per non-empty window; return the lines as written.

    Lines are ``word, count`` in rank order, one folder per window end
    (``window_epoch=<epoch seconds>``), inside a new run folder of
    ``out_dir``, so a rerun supersedes the earlier snapshots without adding
    lines to them.
    """
    out_dir = out_dir or scratch_folder(spark, "snapshots")
    lines = ops.snapshot_lines(mentions_window_ranked(spark, data_dir))
    run = new_run_path(out_dir)
    ops.write_snapshots(lines, run)
    return ops.read_snapshots(spark, run)

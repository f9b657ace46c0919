"""Streaming jobs run over a data folder: the feed and archive tables are
watched as file streams and drained (``availableNow``), then the outputs are
read back.  Against a live topic the same jobs run with a Kafka source and a
one-minute trigger.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import mentions as ops
from ..session import scratch_folder
from ..sources.tables import read_table
from ..streaming import mentions as mstream
from ..streaming.ingest import read_messages, start_feed_ingest
from ..streaming.publish import start_publish
from ..streaming.sources import require, table_feed


def feed_ingest_stream(spark: SparkSession, data_dir: str,
                       run_dir: str | None = None) -> DataFrame:
    """Land the feed as typed messages (quarantine beside them); return them."""
    run_dir = run_dir or scratch_folder(spark, "feed-ingest")
    q = start_feed_ingest(table_feed(spark, data_dir), f"{run_dir}/landed", f"{run_dir}/checkpoint")
    q.awaitTermination()
    return read_messages(spark, f"{run_dir}/landed")


def feed_publish_stream(spark: SparkSession, data_dir: str,
                        run_dir: str | None = None) -> DataFrame:
    """Publish archive posts as envelopes to a file topic; return the records."""
    run_dir = run_dir or scratch_folder(spark, "feed-publish")
    posts = table_feed(spark, data_dir, "channel_posts")
    q = start_publish(posts, f"{run_dir}/checkpoint", "parquet",
                      sink_path=f"{run_dir}/topic")
    q.awaitTermination()
    return spark.read.schema("post_id bigint, value string").parquet(f"{run_dir}/topic")


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stop_word_set(read_table(spark, data_dir, "stopword_lines"))


def _run_mentions(spark: SparkSession, data_dir: str, purpose: str, time_col: str,
                  sliding: bool, snapshots: bool,
                  run_dir: str | None) -> mstream.MentionStreamPaths:
    run_dir = run_dir or scratch_folder(spark, purpose)
    paths = mstream.MentionStreamPaths(
        minutes=f"{run_dir}/minute_counts", checkpoint=f"{run_dir}/checkpoint",
        sliding=f"{run_dir}/sliding" if sliding else None,
        snapshots=f"{run_dir}/snapshots" if snapshots else None)
    q = mstream.start_mention_stream(spark, table_feed(spark, data_dir),
                                     _stop_words(spark, data_dir), paths, time_col)
    q.awaitTermination()
    return paths


def mentions_sliding_stream(spark: SparkSession, data_dir: str,
                            run_dir: str | None = None) -> DataFrame:
    """Sliding counts by arrival time, computed incrementally from the stream."""
    paths = _run_mentions(spark, data_dir, "mentions-sliding", "arrival_time",
                          True, False, run_dir)
    return mstream.read_sliding(spark, paths.sliding)


def mentions_sliding_event_time(spark: SparkSession, data_dir: str,
                                run_dir: str | None = None) -> DataFrame:
    """Sliding counts keyed by each message's own date; late records count."""
    paths = _run_mentions(spark, data_dir, "mentions-event-time", "date",
                          True, False, run_dir)
    return mstream.read_sliding(spark, paths.sliding)


def mentions_snapshots_stream(spark: SparkSession, data_dir: str,
                              run_dir: str | None = None) -> DataFrame:
    """Ranked snapshots written while the feed streams; lines read back."""
    paths = _run_mentions(spark, data_dir, "mentions-snapshots", "arrival_time",
                          False, True, run_dir)
    return ops.read_snapshots(spark, paths.snapshots)


def stop_after(query: StreamingQuery, seconds: float) -> None:
    """Stop ``query`` after ``seconds``, once the batch that it is working on is done."""
    if not query.awaitTermination(seconds):
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.1)
        query.stop()


def mention_leaderboard(spark: SparkSession, feed: DataFrame, stop_words: DataFrame,
                        topic: str | None, output_dir: str | None,
                        stop_words_source: str | None, run_seconds: float | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Whole streaming job: snapshots every minute, then the final top ten.

    Refuses to start without a topic, an output folder and a stop-word
    source.  Runs until the input is drained, or for ``run_seconds`` with a
    one-minute trigger, then finishes its batch, stops and returns the top ten
    of the latest window.  State lives in the checkpoint, so a restart resumes where the
    last run committed.
    """
    require(topic=topic, output_dir=output_dir, stop_words=stop_words_source)
    paths = mstream.MentionStreamPaths(
        minutes=f"{output_dir}/minute_counts",
        checkpoint=checkpoint_dir or f"{output_dir}/checkpoint",
        snapshots=f"{output_dir}/snapshots")
    q = mstream.start_mention_stream(spark, feed, stop_words, paths, "arrival_time",
                                     available_now=run_seconds is None)
    if run_seconds is None:
        q.awaitTermination()
    else:
        stop_after(q, run_seconds)
    return mstream.latest_top(spark, paths.minutes, 10)


def mention_leaderboard_stream(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """The leaderboard job over the feed table read as a stream."""
    output_dir = output_dir or scratch_folder(spark, "leaderboard")
    return mention_leaderboard(spark, table_feed(spark, data_dir),
                               _stop_words(spark, data_dir), topic="feed_records",
                               output_dir=output_dir,
                               stop_words_source=f"{data_dir}/stopword_lines.parquet")

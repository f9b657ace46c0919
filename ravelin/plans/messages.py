"""Channel archive to topic envelopes, and the ordered backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import messages as ops
from ..session import scratch_folder, stored
from ..sources.outputs import new_run_path
from ..sources.tables import read_table

POSTS_AT_ONCE = 1_000_000  # of one channel


def messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``post_id, value`` envelope of every archived post."""
    return ops.encode_posts(read_table(spark, data_dir, "channel_posts"))


def publish_batch(records: DataFrame, fmt: str, options: dict[str, str],
                  path: str | None = None, posts_at_once: int = POSTS_AT_ONCE) -> None:
    """Publish every channel's posts in order: to ``kafka`` (value only, no key) or a new
    file folder ``path`` (never an existing one).

    A channel's posts go out in portions of ``posts_at_once``, one after the other, and
    one task writes a channel's portion.  So no later post can overtake an earlier one,
    and no task has to write a whole channel.  ``records`` is read once for each portion:
    pass stored rows.
    """
    last = records.agg(F.max("seq")).first()[0] or 1
    for start in range(1, last + 1, posts_at_once):
        portion = (records.where(F.col("seq").between(start, start + posts_at_once - 1))
                   .repartition("channel").sortWithinPartitions("channel", "seq"))
        if fmt == "kafka":
            portion = portion.select("value")
        writer = portion.write.format(fmt).options(**options)
        writer.mode("append" if fmt == "kafka" or start > 1 else "errorifexists").save(path)


def messages_backfill(spark: SparkSession, data_dir: str, sink_format: str = "parquet",
                      sink_options: dict[str, str] | None = None,
                      sink_path: str | None = None,
                      channels: list[str] | None = None) -> DataFrame:
    """Replay the archive channel by channel, oldest post first.

    Publishes ``channel, seq, post_id, value`` (``value`` alone to Kafka)
    and returns the published rows; ``channels`` limits the replay to those
    channels.  With a file sink each replay is a new
    run folder inside ``sink_path`` and the rows are read back from it.
    """
    records = stored(ops.replay_order(read_table(spark, data_dir, "channel_posts"), channels), "replay")
    if sink_format == "kafka":
        publish_batch(records, "kafka", sink_options or {})
        return records
    sink_path = new_run_path(sink_path or scratch_folder(spark, "backfill"))
    publish_batch(records, sink_format, sink_options or {}, sink_path)
    return spark.read.schema("channel string, seq bigint, post_id bigint, value string") \
        .format(sink_format).load(sink_path)

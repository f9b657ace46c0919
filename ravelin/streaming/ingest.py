"""Land the raw message topic as a typed table, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import mentions as ops

LANDED_SCHEMA = ("record_offset bigint, arrival_time timestamp, channel string, sender_id bigint, "
                 "message string, date timestamp, value string, valid boolean")


def start_feed_ingest(feed: DataFrame, landed_dir: str, checkpoint_dir: str,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Decode the feed into one table with a partition for valid records and one for the rest.

    Spark's file sink keeps a log of what it has committed, so every record lands once,
    across restarts too.  Valid records lose their raw ``value``; the others keep it.
    """
    decoded = ops.decode_feed(feed).select(
        *ops.MESSAGE_COLUMNS, F.when(~F.col("valid"), F.col("value")).alias("value"), "valid")
    writer = (decoded.writeStream.format("parquet").outputMode("append").partitionBy("valid")
              .option("path", landed_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def read_messages(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The typed messages that the ingest stream has landed."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landed_dir).where("valid").select(*ops.MESSAGE_COLUMNS)


def read_quarantine(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The feed records that it set aside, with their raw value."""
    return ops.rejected_records(spark.read.schema(LANDED_SCHEMA).parquet(landed_dir))

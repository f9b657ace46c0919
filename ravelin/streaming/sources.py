"""Streaming sources of the message topic and the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table_stream


def kafka_feed(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest",
               extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic``; rows shaped like the feed table.

    ``record_offset`` is the broker offset within its partition,
    ``arrival_time`` the broker timestamp and ``value`` the UTF-8 text.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"))


def table_feed(spark: SparkSession, data_dir: str, name: str = "feed_records",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of table files read as a stream (one micro-batch per new file
    when ``max_files_per_trigger`` is 1)."""
    return read_table_stream(spark, data_dir, name, max_files_per_trigger)


def require(**named: object) -> None:
    """Refuse to start when a required location is missing."""
    missing = [k for k, v in named.items() if not v]
    if missing:
        raise ValueError(f"missing required setting(s): {', '.join(missing)}")

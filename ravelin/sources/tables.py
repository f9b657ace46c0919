"""Declared schemas of the raw tables and a reader that binds them by name.

Reading with a declared schema keeps scans free of inference passes and lets
Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Raw table name -> declared column types, in file order.
SCHEMAS: dict[str, str] = {
    "product_reviews": (
        "reviewer_id string, asin string, reviewer_name string, "
        "helpful array<int>, review_text string, overall double, "
        "summary string, unix_review_time bigint, review_time string"),
    "product_meta_lines": "line_id bigint, line string",
    "bike_trips": (
        "tripduration int, starttime timestamp, stoptime timestamp, "
        "start_station_id bigint, start_station_name string, "
        "start_station_latitude double, start_station_longitude double, "
        "end_station_id bigint, end_station_name string, "
        "end_station_latitude double, end_station_longitude double, "
        "bikeid int, usertype string, birth_year int, gender int"),
    "feed_records": (
        "record_offset bigint, kafka_partition int, arrival_time timestamp, "
        "value string"),
    "channel_posts": (
        "post_id bigint, channel string, sender_id bigint, message string, "
        "posted_at timestamp"),
    "movie_ratings": (
        "user_id bigint, movie_id bigint, rating double, rated_at bigint"),
    "stopword_lines": "line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (one Parquet file each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table folder as a file stream.

    The file source watches everything named ``<name>*.parquet`` in ``data_dir``,
    single files and folders of part files alike, so each new file there arrives
    as new micro-batch input.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{name}*.parquet"))

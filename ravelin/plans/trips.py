"""Trip distance report over the bike-share trip export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import catchment, stations, trips as ops
from ..sources.tables import SCHEMAS, read_table, table_path

#: Columns of a CSV trip export (header names with spaces) and their types.
CSV_COLUMNS = {
    "tripduration": "int", "starttime": "timestamp", "stoptime": "timestamp",
    "start station id": "bigint", "start station name": "string",
    "start station latitude": "double", "start station longitude": "double",
    "end station id": "bigint", "end station name": "string",
    "end station latitude": "double", "end station longitude": "double",
    "bikeid": "int", "usertype": "string", "birth year": "int", "gender": "int",
}


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Trips with declared types, columns bound by name.

    ``parquet`` reads the typed export.  ``csv`` reads a file with a header
    and binds each column by its header name (never by position), casting
    with ``try_cast`` so a malformed value becomes null instead of failing;
    a column missing from the header reads as null.
    """
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS["bike_trips"]).parquet(path)
    raw = spark.read.option("header", "true").csv(path)
    present = set(raw.columns)
    return raw.select(*[
        (F.expr(f"try_cast(`{name}` AS {typ})") if name in present
         else F.lit(None).cast(typ)).alias(name.replace(" ", "_"))
        for name, typ in CSV_COLUMNS.items()])


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def trips_one_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way trips with their four coordinates."""
    return ops.one_way(_trips(spark, data_dir))


def trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips and one-way trips."""
    return ops.trip_counts(_trips(spark, data_dir))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance of every one-way trip."""
    return ops.with_distance(trips_one_way(spark, data_dir))


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, mean, sample stddev and lower median of one-way distances."""
    return ops.distance_stats(trip_distances(spark, data_dir))


def trip_distance_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median distance with a bounded rank error, and exact n."""
    return ops.median_approx(trip_distances(spark, data_dir))


def trip_distance_report(spark: SparkSession, data_dir: str,
                         trips_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Whole trip job: counts and distance statistics in one row.

    Both counts and the four statistics come from one scan: the counts are
    conditional aggregates over all trips and the statistics aggregate the
    distance, which is null for trips that are not one-way.
    """
    trips = read_trips(spark, trips_path or table_path(data_dir, "bike_trips"), fmt)
    dist = F.when(ops.is_one_way(), ops.haversine_m(
        "start_station_latitude", "start_station_longitude",
        "end_station_latitude", "end_station_longitude"))
    d = trips.select(ops.is_one_way().alias("_one_way"), dist.alias("d"))
    return d.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if("_one_way").alias("one_way_trips"),
        F.max("d").alias("max_m"),
        F.avg("d").alias("mean_m"),
        F.stddev_samp("d").alias("stddev_m"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").alias("median_m"),
    )


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each station is in the network of one-way trips."""
    return stations.station_importance(_trips(spark, data_dir))


def station_catchment(spark: SparkSession, data_dir: str, metres: float = 500) -> DataFrame:
    """Trips that start and end, and other stations, within walking distance of each station."""
    return catchment.station_catchment(_trips(spark, data_dir), metres)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stations between which bikes were moved other than by a trip."""
    return stations.bike_relocations(_trips(spark, data_dir))

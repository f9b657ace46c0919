"""Trip distance report: one-way filter, haversine distance, summary stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.geo import haversine_m

COORDINATE_NAMES = {
    "start_station_latitude": "StartLat",
    "start_station_longitude": "StartLong",
    "end_station_latitude": "EndLat",
    "end_station_longitude": "EndLong",
}


def is_one_way(start_id: str = "start_station_id", end_id: str = "end_station_id"):
    """Both station ids present and different (a null id drops the trip)."""
    return (F.col(start_id).isNotNull() & F.col(end_id).isNotNull()
            & (F.col(start_id) != F.col(end_id)))


def one_way(trips: DataFrame) -> DataFrame:
    """One-way trips with only the four coordinates, renamed; repeats kept."""
    return trips.where(is_one_way()).select(
        *[F.col(src).alias(dst) for src, dst in COORDINATE_NAMES.items()])


def trip_counts(trips: DataFrame) -> DataFrame:
    """One row: ``total_trips, one_way_trips, round_or_unknown``."""
    return (trips.agg(F.count(F.lit(1)).alias("total_trips"),
                      F.count_if(is_one_way()).alias("one_way_trips"))
            .withColumn("round_or_unknown",
                        F.col("total_trips") - F.col("one_way_trips")))


def with_distance(coords: DataFrame) -> DataFrame:
    """Add ``DistanceMeters`` between (StartLat, StartLong) and (EndLat, EndLong)."""
    return coords.withColumn(
        "DistanceMeters", haversine_m("StartLat", "StartLong", "EndLat", "EndLong"))


def distance_stats(distances: DataFrame, col: str = "DistanceMeters") -> DataFrame:
    """One row of ``max, mean, stddev, median`` over non-null distances.

    The median is the lower middle value (position ceil(n/2) in ascending
    order), never an interpolation.  All four come from a single aggregate:
    ``percentile_disc`` keeps a value->count map per task and merges maps,
    so its memory is bounded by the number of distinct distances (station
    pairs), not by the number of trips.
    """
    d = F.col(col)
    return distances.agg(
        F.max(d).alias("max"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("stddev"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)").alias("median"),
    )


def median_approx(distances: DataFrame, col: str = "DistanceMeters",
                  accuracy: int = 10_000) -> DataFrame:
    """One row ``median_approx, n``: a data value of rank within n/accuracy of
    the middle, from mergeable per-task sketches; ``n`` is exact."""
    d = F.col(col)
    return distances.where(d.isNotNull()).agg(
        F.percentile_approx(d, 0.5, accuracy).alias("median_approx"),
        F.count(F.lit(1)).alias("n"))

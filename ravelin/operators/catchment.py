"""Trips that start and end near each station, whichever station they name.

Points are placed in a grid of cubes around the globe, with edges as long as the search
distance.  Points that near are then in the same or in touching cubes, at the poles and
across the date line too, so a station is joined with 27 cubes instead of all points.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, functions as F

from ..functions.geo import grid_cube, haversine_m
from ..session import stored
from .skew import split_join


def trip_points(trips: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude, starts, ends``: valid end points of trips, counted."""
    ends = [F.struct(*[F.col(f"{end}_station_{c}").alias(c) for c in ("id", "latitude", "longitude")],
                     F.lit(int(end == "start")).cast("bigint").alias("starts"),
                     F.lit(int(end == "end")).cast("bigint").alias("ends")) for end in ("start", "end")]
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return (trips.select(F.inline(F.array(*ends))).where(valid)
            .groupBy(F.col("id").alias("station_id"), "latitude", "longitude")
            .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))


def station_positions(points: DataFrame) -> DataFrame:
    """``station_id, latitude, longitude``: where a station's trips start and end most often.

    Ties go to the smaller latitude, then the smaller longitude.
    """
    best = F.min(F.struct(-(F.col("starts") + F.col("ends")), "latitude", "longitude")).alias("best")
    return (points.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(best)
            .select("station_id", "best.latitude", "best.longitude"))


def near_pairs(stations: DataFrame, points: DataFrame, metres: float) -> DataFrame:
    """Every station with every point at most ``metres`` away, as ``station`` and ``point``.

    Both sides have ``latitude`` and ``longitude`` in degrees.
    """
    cube = grid_cube("latitude", "longitude", metres)
    around = F.array(*[F.struct(*[(cube[axis] + step).alias(axis) for axis, step in zip("xyz", steps)])
                       for steps in product((-1, 0, 1), repeat=3)])
    left = points.select(F.struct(*points.columns).alias("point"), cube.alias("cube"))
    right = stations.select(F.struct(*stations.columns).alias("station"), F.explode(around).alias("cube"))
    apart = haversine_m("station.latitude", "station.longitude", "point.latitude", "point.longitude")
    return split_join(left, right, "cube").where(apart <= metres).select("station", "point")


def station_catchment(trips: DataFrame, metres: float = 500) -> DataFrame:
    """``station_id, latitude, longitude, starts_near, ends_near, stations_near``.

    Start and end points within ``metres`` of a station's position count, whatever
    station they name, and so do the other stations there.
    """
    points = stored(trip_points(trips), "trip-points")
    stations = stored(station_positions(points), "station-positions")
    places = stored(points.groupBy("latitude", "longitude").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")), "trip-places")
    trips_near = near_pairs(stations, places, metres).groupBy("station.station_id").agg(
        F.sum("point.starts").alias("starts_near"), F.sum("point.ends").alias("ends_near"))
    others = near_pairs(stations, stations, metres).groupBy("station.station_id").agg(
        (F.count(F.lit(1)) - 1).alias("stations_near"))
    return stations.join(trips_near, "station_id").join(others, "station_id").select(
        "station_id", "latitude", "longitude", "starts_near", "ends_near", "stations_near")

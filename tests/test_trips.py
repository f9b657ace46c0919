"""Trip report: one-way filter, haversine distance, lower median."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ravelin.operators import trips as ops
from ravelin.plans import trips as plans
from ravelin.plans import trips_sql

from .conftest import duck, rows_of, sql_rows

# Made-up trips: station ids and coordinates chosen for round distances.
TRIPS = [
    (1, 2, 0.0, 0.0, 0.0, 1.0),
    (1, 3, 0.0, 0.0, 0.0, 2.0),
    (1, 4, 0.0, 0.0, 3.0, 0.0),
    (5, 6, 0.0, 178.0, 0.0, -178.0),
    (1, 1, 0.0, 0.0, 0.0, 0.0),
    (None, 2, 0.0, 0.0, 0.0, 1.0),
]
SCHEMA = ("start_station_id bigint, end_station_id bigint, start_station_latitude double, "
          "start_station_longitude double, end_station_latitude double, "
          "end_station_longitude double")


def test_distance_golden(spark):
    trips = spark.createDataFrame(TRIPS, SCHEMA)
    counts = ops.trip_counts(trips).first()
    assert (counts.total_trips, counts.one_way_trips, counts.round_or_unknown) == (6, 4, 2)
    dist = ops.with_distance(ops.one_way(trips))
    metres = sorted(round(r.DistanceMeters, 3) for r in dist.collect())
    assert metres == [111195.080, 222390.160, 333585.241, 444780.321]
    stats = ops.distance_stats(dist).first()
    assert round(stats["max"], 3) == 444780.321
    assert round(stats["mean"], 3) == 277987.701
    assert round(stats["stddev"], 3) == 143552.231
    assert round(stats["median"], 3) == 222390.160  # lower middle, not 277987.7


def test_distance_nulls_and_ranges(spark):
    rows = [(0.0, 0.0, None, 1.0), (95.0, 0.0, 0.0, 1.0), (0.0, 181.0, 0.0, 1.0),
            (90.0, 0.0, -90.0, 0.0)]
    df = spark.createDataFrame(rows, "StartLat double, StartLong double, EndLat double, "
                                     "EndLong double")
    got = [r.DistanceMeters for r in ops.with_distance(df).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == pytest.approx(math.pi * 6371008.8)


def test_distance_symmetric(spark, sf001):
    d = plans.trip_distances(spark, sf001)
    swapped = ops.with_distance(d.select(
        F.col("EndLat").alias("StartLat"), F.col("EndLong").alias("StartLong"),
        F.col("StartLat").alias("EndLat"), F.col("StartLong").alias("EndLong")))
    whole = F.round("DistanceMeters", 3)
    assert d.select(whole).exceptAll(swapped.select(whole)).count() == 0
    assert d.agg(F.min("DistanceMeters")).first()[0] >= 0


def test_lower_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "DistanceMeters double")
    assert ops.distance_stats(df).first()["median"] == 2.0


def test_empty_stats_are_null(spark):
    df = spark.createDataFrame([], "DistanceMeters double")
    row = ops.distance_stats(df).first()
    assert (row["max"], row["mean"], row["stddev"], row["median"]) == (None, None, None, None)


@pytest.mark.parametrize("name, sql", [
    ("trips_one_way", trips_sql.TRIPS_ONE_WAY_SQL),
    ("trip_counts", trips_sql.TRIP_COUNTS_SQL),
    ("trip_distances", trips_sql.TRIP_DISTANCES_SQL),
    ("trip_distance_stats", trips_sql.TRIP_DISTANCE_STATS_SQL),
    ("trip_distance_report", trips_sql.TRIP_DISTANCE_REPORT_SQL),
])
def test_against_sql(spark, odd, name, sql):
    assert rows_of(getattr(plans, name)(spark, odd)) == sql_rows(duck(odd), sql)


def test_median_approx_rank_bound(spark, sf001):
    values = sorted(r.DistanceMeters for r in plans.trip_distances(spark, sf001).collect()
                    if r.DistanceMeters is not None)
    row = plans.trip_distance_median_approx(spark, sf001).first()
    n = len(values)
    assert row.n == n
    positions = [i + 1 for i, v in enumerate(values) if v == row.median_approx]
    target = math.ceil(n / 2)
    assert positions and min(abs(p - target) for p in positions) <= 0.001 * n


def test_csv_binds_columns_by_name(spark, tmp_path):
    header = ("end station id,start station id,start station latitude,"
              "start station longitude,end station latitude,end station longitude")
    (tmp_path / "t.csv").write_text(header + "\n2,1,0,0,0,1\n3,3,0,0,0,1\nx,1,0,0,0,2\n")
    trips = plans.read_trips(spark, str(tmp_path / "t.csv"), "csv")
    counts = ops.trip_counts(trips).first()
    assert (counts.total_trips, counts.one_way_trips) == (3, 1)

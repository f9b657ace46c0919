"""Stations in the network of trips: their importance (PageRank), and bikes moved between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import stored
from .trips import is_one_way


def station_importance(trips: DataFrame, damping: float = 0.85,
                       tolerance: float = 1e-6) -> DataFrame:
    """``station_id, importance, trips_out, trips_in`` of every linked station.

    Each one-way trip is a link.  Importance sums to 1: a station passes its own
    on along its outgoing trips, or to all stations alike if it has none.  Trips
    are counted per pair of stations once; each step then joins those counts and
    is stored, until no importance changes by more than ``tolerance`` of itself.
    Without one-way trips the result is empty.
    """
    pairs = stored(trips.where(is_one_way())
                   .groupBy(F.col("start_station_id").alias("start"), F.col("end_station_id").alias("end"))
                   .agg(F.count(F.lit(1)).alias("n")), "station-pairs")
    ends = F.inline(F.array(
        F.struct(F.col("start").alias("station_id"), F.col("n").alias("out"), F.lit(0).cast("bigint").alias("in")),
        F.struct(F.col("end").alias("station_id"), F.lit(0).cast("bigint").alias("out"), F.col("n").alias("in"))))
    stations = stored(pairs.select(ends).groupBy("station_id").agg(
        F.sum("out").alias("trips_out"), F.sum("in").alias("trips_in")), "stations")
    total = stations.count()
    ranks = stations.withColumn("importance", F.lit(1.0 / max(total, 1)))
    while total:
        passed = (pairs.join(ranks, F.col("start") == F.col("station_id"))
                  .groupBy(F.col("end").alias("station_id"))
                  .agg(F.sum(F.col("importance") * F.col("n") / F.col("trips_out")).alias("passed")))
        step = stored(ranks.join(passed, "station_id", "left").fillna(0.0, ["passed"]),
                      "station-ranks")
        kept = step.agg(F.sum("passed")).first()[0]  # the rest was at stations without a way out
        new = F.lit((1 - damping + damping * (1 - kept)) / total) + damping * F.col("passed")
        change = step.agg(F.max(F.abs(new - F.col("importance")) / new)).first()[0]
        ranks = step.withColumn("importance", new).drop("passed")
        if change <= tolerance:
            break
    return ranks.select("station_id", "importance", "trips_out", "trips_in")


def bike_relocations(trips: DataFrame) -> DataFrame:
    """``from_station_id, to_station_id, n_moves, n_bikes``: bikes moved between trips.

    A bike was moved if a trip starts at another station than the one before it ended;
    trips without a station id keep their place in the order.  Repeated rows are one trip.
    """
    key = ["bikeid", "starttime", "stoptime", "start_station_id", "end_station_id"]
    order = Window.partitionBy("bikeid").orderBy(*key[1:])
    moved = (trips.select(*key).distinct()
             .select("bikeid", F.lag("end_station_id").over(order).alias("from_station_id"),
                     F.col("start_station_id").alias("to_station_id"))
             .where(F.col("from_station_id") != F.col("to_station_id")))
    return (moved.groupBy("from_station_id", "to_station_id", "bikeid").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_station_id", "to_station_id")
            .agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_bikes")))

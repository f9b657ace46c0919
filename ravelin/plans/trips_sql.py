"""DuckDB SQL stating what each trip query returns."""

_ONE_WAY = """
one_way AS (
    SELECT start_station_latitude AS StartLat, start_station_longitude AS StartLong,
           end_station_latitude AS EndLat, end_station_longitude AS EndLong
    FROM bike_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      AND start_station_id <> end_station_id),
with_h AS (
    SELECT *, power(sin(radians(EndLat - StartLat) / 2), 2)
              + cos(radians(StartLat)) * cos(radians(EndLat))
                * power(sin(radians(EndLong - StartLong) / 2), 2) AS h
    FROM one_way),
distances AS (
    SELECT StartLat, StartLong, EndLat, EndLong,
           CASE WHEN StartLat BETWEEN -90 AND 90 AND EndLat BETWEEN -90 AND 90
                 AND StartLong BETWEEN -180 AND 180 AND EndLong BETWEEN -180 AND 180
                THEN 2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) END
               AS DistanceMeters
    FROM with_h)
"""

TRIPS_ONE_WAY_SQL = "WITH " + _ONE_WAY + "SELECT * FROM one_way"

TRIP_COUNTS_SQL = """
SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
                        AND start_station_id <> end_station_id) AS one_way_trips,
       count(*) - count(*) FILTER (WHERE start_station_id IS NOT NULL
                                   AND end_station_id IS NOT NULL
                                   AND start_station_id <> end_station_id) AS round_or_unknown
FROM bike_trips
"""

TRIP_DISTANCES_SQL = "WITH " + _ONE_WAY + "SELECT * FROM distances"

TRIP_DISTANCE_STATS_SQL = "WITH " + _ONE_WAY + """
SELECT max(DistanceMeters) AS max, avg(DistanceMeters) AS mean,
       stddev_samp(DistanceMeters) AS stddev,
       quantile_disc(DistanceMeters, 0.5) AS median
FROM distances
"""

TRIP_DISTANCE_REPORT_SQL = "WITH " + _ONE_WAY + """
SELECT (SELECT count(*) FROM bike_trips) AS total_trips,
       (SELECT count(*) FROM one_way) AS one_way_trips,
       max(DistanceMeters) AS max_m, avg(DistanceMeters) AS mean_m,
       stddev_samp(DistanceMeters) AS stddev_m,
       quantile_disc(DistanceMeters, 0.5) AS median_m
FROM distances
"""

#: Every station with every point, within 500 m.
STATION_CATCHMENT_SQL = """
WITH points AS (
    SELECT * FROM (
        SELECT start_station_id AS id, start_station_latitude AS lat, start_station_longitude AS lon,
               1 AS s, 0 AS e FROM bike_trips
        UNION ALL
        SELECT end_station_id, end_station_latitude, end_station_longitude, 0, 1 FROM bike_trips) p
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
stations AS (
    SELECT id, lat, lon FROM points WHERE id IS NOT NULL GROUP BY id, lat, lon
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lat, lon) = 1),
places AS (SELECT lat, lon, sum(s) AS s, sum(e) AS e FROM points GROUP BY lat, lon),
near_trips AS (
    SELECT a.id, sum(p.s) AS s, sum(p.e) AS e FROM stations a JOIN places p
    ON 2 * 6371008.8 * asin(sqrt(power(sin(radians(p.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(p.lat)) * power(sin(radians(p.lon - a.lon) / 2), 2))) <= 500
    GROUP BY a.id),
near_stations AS (
    SELECT a.id, count(*) - 1 AS n FROM stations a JOIN stations p
    ON 2 * 6371008.8 * asin(sqrt(power(sin(radians(p.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(p.lat)) * power(sin(radians(p.lon - a.lon) / 2), 2))) <= 500
    GROUP BY a.id)
SELECT id AS station_id, lat AS latitude, lon AS longitude, s::BIGINT AS starts_near,
       e::BIGINT AS ends_near, n AS stations_near
FROM stations JOIN near_trips USING (id) JOIN near_stations USING (id)
"""

BIKE_RELOCATIONS_SQL = """
WITH moved AS (
    SELECT bikeid, start_station_id AS to_station_id,
           lag(end_station_id) OVER (
               PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST,
               start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS from_station_id
    FROM (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM bike_trips))
SELECT from_station_id, to_station_id, count(*) AS n_moves, count(DISTINCT bikeid) AS n_bikes
FROM moved WHERE from_station_id <> to_station_id GROUP BY ALL
"""

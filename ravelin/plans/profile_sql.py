"""DuckDB SQL stating what the profile query returns."""

EXPORT_PROFILE_SQL = """
WITH listed AS (
    SELECT 'product_reviews' AS table_name, * FROM (
        UNPIVOT (SELECT overall, unix_review_time::DOUBLE AS unix_review_time FROM product_reviews)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'movie_ratings', * FROM (
        UNPIVOT (SELECT user_id::DOUBLE AS user_id, movie_id::DOUBLE AS movie_id, rating,
                        rated_at::DOUBLE AS rated_at FROM movie_ratings)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL
    SELECT 'bike_trips', * FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (starttime, stoptime, start_station_name,
                                           end_station_name, usertype))::DOUBLE FROM bike_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE v)),
placed AS (
    SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY table_name, column_name) AS n
    FROM listed WHERE NOT isnan(v) WINDOW w AS (PARTITION BY table_name, column_name ORDER BY v)),
sizes AS (
    SELECT 'product_reviews' AS table_name, count(*) AS n_rows FROM product_reviews
    UNION ALL SELECT 'movie_ratings', count(*) FROM movie_ratings
    UNION ALL SELECT 'bike_trips', count(*) FROM bike_trips)
SELECT table_name, column_name, n_rows, n_rows - count(*) AS n_missing, min(v) AS min,
       min(v) FILTER (WHERE place >= n / 4) AS q1, min(v) FILTER (WHERE place >= n / 2) AS median,
       min(v) FILTER (WHERE place >= 3 * n / 4) AS q3, max(v) AS max
FROM placed JOIN sizes USING (table_name) GROUP BY table_name, column_name, n_rows
"""

"""DuckDB SQL stating what each recommender query returns.

Used by the tests as an independent statement of the results: the raw
tables are registered as views under their own names.
"""

#: Shared definitions: current ratings, hash split, model and contributions.
RECOMMENDER_CTES = """
WITH ranked_events AS (
    SELECT user_id, movie_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY rated_at DESC, rating DESC) AS pick
    FROM movie_ratings WHERE rating IS NOT NULL),
latest AS (
    SELECT user_id AS "user", movie_id AS item, rating FROM ranked_events WHERE pick = 1),
split AS (
    SELECT "user", item, rating,
           CASE WHEN ('0x' || substr(md5('12:' || "user" || ':' || item), 1, 8))::BIGINT
                     % 100 < 80 THEN 'train' ELSE 'test' END AS split
    FROM latest),
train AS (SELECT "user", item, rating FROM split WHERE split = 'train'),
test AS (SELECT "user", item, rating FROM split WHERE split = 'test'),
norms AS (SELECT item, sqrt(sum(rating * rating)) AS norm FROM train GROUP BY item),
dots AS (
    SELECT a.item AS p1, b.item AS p2, sum(a.rating * b.rating) AS dot, count(*) AS n_common
    FROM train a JOIN train b ON a."user" = b."user" AND a.item < b.item
    GROUP BY a.item, b.item),
sims AS (
    SELECT p1, p2, (dot / n1.norm) / n2.norm AS sim
    FROM dots JOIN norms n1 ON n1.item = p1 JOIN norms n2 ON n2.item = p2
    WHERE n1.norm <> 0 AND n2.norm <> 0),
similarity AS (
    SELECT p1, p2, sim, CAST(rank() OVER (PARTITION BY p1 ORDER BY sim DESC) AS INTEGER) AS rank
    FROM sims),
edges AS (SELECT * FROM similarity WHERE rank <= 20),
edges2 AS (SELECT p1 AS item, p2 AS nb, sim FROM edges
           UNION ALL SELECT p2 AS item, p1 AS nb, sim FROM edges),
contrib AS (
    SELECT t."user", e.item, e.nb, t.rating, e.sim
    FROM train t JOIN edges2 e ON e.nb = t.item),
predict_all AS (
    SELECT "user", item,
           CASE WHEN sum(abs(sim)) = 0 THEN 0.0 ELSE sum(rating * sim) / sum(abs(sim)) END
               AS rating_pred
    FROM contrib GROUP BY "user", item),
recommend AS (
    SELECT "user", item, rating_pred,
           CAST(row_number() OVER (PARTITION BY "user"
                ORDER BY round(rating_pred, 9) DESC, item ASC) AS INTEGER) AS rank
    FROM (SELECT "user", item, sum(rating * sim) / sum(sim) AS rating_pred
          FROM contrib GROUP BY "user", item HAVING sum(sim) > 0) s
    WHERE rating_pred > 0
      AND NOT EXISTS (SELECT 1 FROM train t WHERE t."user" = s."user" AND t.item = s.item)),
scored AS (
    SELECT t."user", t.item, t.rating, p.rating_pred
    FROM test t JOIN predict_all p ON p."user" = t."user" AND p.item = t.item)
"""

RATINGS_LATEST_SQL = RECOMMENDER_CTES + "SELECT * FROM latest"

RATINGS_REJECTS_SQL = """
SELECT user_id, movie_id, rating, rated_at, 'null_rating' AS reason
FROM movie_ratings WHERE rating IS NULL
UNION ALL
SELECT user_id, movie_id, rating, rated_at, 'superseded' AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY rated_at DESC, rating DESC) AS pick
      FROM movie_ratings WHERE rating IS NOT NULL) r
WHERE pick > 1
"""

RATINGS_SPLIT_SQL = RECOMMENDER_CTES + "SELECT * FROM split"

RATINGS_SPLIT_PROFILE_SQL = RECOMMENDER_CTES + """
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(DISTINCT "user") FILTER (WHERE split = 'train') AS train_users,
       count(DISTINCT item) FILTER (WHERE split = 'train') AS train_items,
       count(DISTINCT "user") FILTER (WHERE split = 'test') AS test_users,
       count(DISTINCT item) FILTER (WHERE split = 'test') AS test_items
FROM split
"""

BASELINE_PREDICTIONS_SQL = RECOMMENDER_CTES + """
SELECT "user", item, rating, (SELECT avg(rating) FROM train) AS prediction FROM test
"""

BASELINE_RMSE_SQL = RECOMMENDER_CTES + """
SELECT (SELECT avg(rating) FROM train) AS train_mean,
       sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) AS rmse,
       count(*) AS n_test
FROM test
"""

ITEM_NORMS_SQL = RECOMMENDER_CTES + "SELECT * FROM norms"
ITEM_PAIR_DOTS_SQL = RECOMMENDER_CTES + "SELECT * FROM dots"
ITEM_SIMILARITY_SQL = RECOMMENDER_CTES + "SELECT * FROM similarity"
ITEM_NEIGHBOURS_SQL = RECOMMENDER_CTES + "SELECT * FROM edges"
CF_PREDICT_ALL_SQL = RECOMMENDER_CTES + "SELECT * FROM predict_all"
CF_PREDICT_PAIRS_SQL = RECOMMENDER_CTES + 'SELECT "user", item, rating_pred FROM scored'
CF_HOLDOUT_SCORED_SQL = RECOMMENDER_CTES + "SELECT * FROM scored"

CF_PREDICT_NEAREST_SQL = RECOMMENDER_CTES + """,
cand AS (
    SELECT t."user", t.item, e.nb, r.rating, e.sim,
           row_number() OVER (PARTITION BY t."user", t.item ORDER BY e.sim DESC, e.nb ASC) AS k
    FROM test t JOIN edges2 e ON e.item = t.item
    JOIN train r ON r."user" = t."user" AND r.item = e.nb),
sums AS (
    SELECT "user", item, sum(rating * sim) AS num, sum(sim) AS den
    FROM cand WHERE k <= 20 GROUP BY "user", item)
SELECT t."user", t.item,
       CASE WHEN s.num <> 0 AND s.den <> 0 THEN s.num / s.den END AS rating_pred
FROM test t LEFT JOIN sums s ON s."user" = t."user" AND s.item = t.item
"""

CF_RECOMMEND_SQL = RECOMMENDER_CTES + "SELECT * FROM recommend"
CF_RECOMMEND_TOP20_SQL = RECOMMENDER_CTES + "SELECT * FROM recommend WHERE rank <= 20"

CF_RECOMMEND_GROUPED_SQL = RECOMMENDER_CTES + """
SELECT u."user",
       coalesce(l.recs, []) AS recommendations
FROM (SELECT DISTINCT "user" FROM train) u
LEFT JOIN (SELECT "user", list({'item': item, 'rating_pred': rating_pred} ORDER BY rank) AS recs
           FROM recommend GROUP BY "user") l ON l."user" = u."user"
"""

CF_RECOMMEND_REQUESTED_USERS_SQL = RECOMMENDER_CTES + """
SELECT u."user",
       coalesce(l.recs, []) AS recommendations
FROM (SELECT DISTINCT "user" FROM test
      WHERE "user" IN (SELECT "user" FROM train)) u
LEFT JOIN (SELECT "user", list({'item': item, 'rating_pred': rating_pred} ORDER BY rank) AS recs
           FROM recommend WHERE rank <= 20 GROUP BY "user") l ON l."user" = u."user"
"""

CF_RMSE_SQL = RECOMMENDER_CTES + """
SELECT (SELECT sqrt(avg(power(rating - rating_pred, 2))) FROM scored) AS rmse,
       (SELECT count(*) FROM scored) AS n_scored,
       (SELECT count(*) FROM test) AS n_test
"""

ITEM_CF_HOLDOUT_EVALUATION_SQL = RECOMMENDER_CTES + """
SELECT (SELECT count(*) FROM train) AS train_rows,
       (SELECT count(*) FROM test) AS test_rows,
       (SELECT avg(rating) FROM train) AS train_mean,
       (SELECT sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) FROM test)
           AS baseline_rmse,
       (SELECT sqrt(avg(power(rating - rating_pred, 2))) FROM scored) AS model_rmse,
       (SELECT count(*) FROM scored) AS n_scored,
       (SELECT count(*) FROM test) AS n_test
"""

CF_HOLDOUT_COVERAGE_SQL = RECOMMENDER_CTES + """
SELECT count(*) AS n_test,
       count(s.item) AS n_scored,
       count(s.item) / count(*) AS scored_share,
       count(DISTINCT t."user") AS test_users,
       count(DISTINCT CASE WHEN s.item IS NOT NULL THEN t."user" END) AS covered_users,
       count(DISTINCT t.item) AS test_items,
       count(DISTINCT CASE WHEN s.item IS NOT NULL THEN t.item END) AS covered_items
FROM test t LEFT JOIN scored s ON s."user" = t."user" AND s.item = t.item
"""

#: The model and recommendations fitted on every current rating (no split).
_FULL_MODEL = (RECOMMENDER_CTES
               .replace("train AS (SELECT \"user\", item, rating FROM split WHERE split = 'train')",
                        "train AS (SELECT \"user\", item, rating FROM latest)"))

ITEM_CF_MODEL_BUILD_SQL = _FULL_MODEL + "SELECT * FROM edges"
ITEM_CF_RECOMMENDATIONS_SQL = _FULL_MODEL + "SELECT * FROM recommend WHERE rank <= 20"

#: Edges of a model of the ratings up to the time that four fifths of them do not pass,
#: next to those of a model of all ratings.
ITEM_CF_MODEL_UPDATE_SQL = """
WITH rated AS (
    SELECT *, row_number() OVER (ORDER BY rated_at) <= ceil(0.8 * count(*) OVER ()) AS head
    FROM movie_ratings WHERE rating IS NOT NULL),
events AS (
    SELECT 'new' AS model, user_id, movie_id, rating, rated_at FROM rated
    UNION ALL
    SELECT 'old', user_id, movie_id, rating, rated_at FROM rated
    WHERE rated_at <= (SELECT max(rated_at) FROM rated WHERE head)),
latest AS (
    SELECT * FROM events QUALIFY row_number() OVER (
        PARTITION BY model, user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
norms AS (
    SELECT model, movie_id, sqrt(sum(rating * rating)) AS norm FROM latest GROUP BY ALL),
dots AS (
    SELECT a.model, a.movie_id AS p1, b.movie_id AS p2, sum(a.rating * b.rating) AS dot
    FROM latest a JOIN latest b
      ON a.model = b.model AND a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL),
sims AS (
    SELECT d.model, p1, p2, (dot / m.norm) / n.norm AS sim
    FROM dots d JOIN norms m ON m.model = d.model AND m.movie_id = p1
                JOIN norms n ON n.model = d.model AND n.movie_id = p2
    WHERE m.norm <> 0 AND n.norm <> 0),
edges AS (
    SELECT *, CAST(rank() OVER (PARTITION BY model, p1 ORDER BY sim DESC) AS INTEGER) AS rank
    FROM sims QUALIFY rank <= 20)
SELECT p1, p2, o.sim AS old_sim, o.rank AS old_rank, n.sim, n.rank
FROM (SELECT * FROM edges WHERE model = 'old') o
FULL JOIN (SELECT * FROM edges WHERE model = 'new') n USING (p1, p2)
"""

#: Item-model lists and lists of the most rated unseen movies, judged by liked test rows.
ITEM_CF_LIST_EVALUATION_SQL = RECOMMENDER_CTES + """,
raters AS (SELECT item, count(*) AS n FROM train GROUP BY item),
popular AS (
    SELECT u."user", r.item, row_number() OVER (PARTITION BY u."user" ORDER BY r.n DESC, r.item) AS rank
    FROM (SELECT DISTINCT "user" FROM train) u CROSS JOIN raters r
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t."user" = u."user" AND t.item = r.item)
    QUALIFY rank <= 20),
lists AS (
    SELECT 'item_model' AS recommender, "user", item, rank FROM recommend WHERE rank <= 20
    UNION ALL SELECT 'popular', "user", item, rank FROM popular),
liked AS (
    SELECT "user", item, count(*) OVER (PARTITION BY "user") AS n FROM test
    WHERE rating >= 4 AND "user" IN (SELECT "user" FROM train)),
judged AS (
    SELECT recommender, l."user", l.n, count(s.item) AS hits, coalesce(sum(1 / log2(s.rank + 1)), 0) AS gain,
           list_sum(list_transform(range(1, least(20, l.n) + 1), lambda r: 1 / log2(r + 1))) AS best
    FROM (SELECT 'item_model' AS recommender UNION ALL SELECT 'popular') m
    CROSS JOIN liked l LEFT JOIN lists s USING (recommender, "user", item)
    GROUP BY recommender, l."user", l.n)
SELECT recommender, count(*) AS n_users, avg(hits / 20) AS precision, avg(hits / n) AS recall,
       avg(gain / best) AS ndcg,
       (SELECT count(DISTINCT item) FROM lists s
        WHERE s.recommender = j.recommender AND s."user" IN (SELECT "user" FROM liked)) AS n_movies
FROM judged j GROUP BY recommender
"""

"""DuckDB SQL stating what the review queries return, given their low-rated products."""

#: Expects the low-rated products as a view ``low_rated``.
LOW_RATED_PRODUCT_TERMS_SQL = """
WITH reviews AS (
    SELECT row_number() OVER () AS id, asin, overall, review_text FROM product_reviews
    WHERE asin IS NOT NULL AND overall IS NOT NULL AND review_text IS NOT NULL),
words AS (
    SELECT DISTINCT id, asin, overall, lower(unnest(regexp_extract_all(review_text, '\\p{L}+'))) AS word
    FROM reviews),
held AS (SELECT word, count(*) AS d FROM words GROUP BY word),
scored AS (
    SELECT asin, word, count(*) AS n_reviews,
           count(*) * ln((SELECT count(*) FROM reviews) / any_value(d)) AS score
    FROM words JOIN held USING (word)
    WHERE overall < 3 AND asin IN (SELECT asin FROM low_rated) GROUP BY asin, word)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank,
       word, n_reviews, score
FROM scored QUALIFY rank <= 10
"""

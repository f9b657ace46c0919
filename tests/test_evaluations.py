"""List evaluation, telling words and bike moves against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ravelin.operators.list_evaluation import judge_lists, popular_lists
from ravelin.operators.product_terms import telling_words
from ravelin.operators.stations import bike_relocations

from .conftest import rows_of


def test_popular_lists_skip_own_items(spark):
    ratings = [(u, i) for i in range(1, 9) for u in range(i, 9)]  # item 1 is rated most
    lists = popular_lists(spark.createDataFrame(ratings, "user int, item int"), 3).collect()
    by_user = {u: [r.item for r in sorted(lists, key=lambda r: r["rank"]) if r.user == u] for u in range(1, 9)}
    assert by_user == {1: [2, 3, 4], 2: [3, 4, 5], 3: [4, 5, 6], 4: [5, 6, 7], 5: [6, 7, 8], 6: [7, 8], 7: [8], 8: []}


def test_nobody_to_judge(spark):
    rated = spark.createDataFrame([(1, 1, 5.0)], "user int, item int, rating double")
    lists = spark.createDataFrame([(1, 2, 1)], "user int, item int, rank int")
    assert tuple(judge_lists(lists, rated, rated.limit(0)).first()) == (0, None, None, None, 0)
    assert tuple(judge_lists(lists, rated, rated.selectExpr("user", "2 item", "rating")).first()) == (
        1, 0.05, 1.0, 1.0, 1)


def test_words_count_once_a_review(spark):
    df = spark.createDataFrame([("A", 1.0, "Broken, broken BROKEN box"), ("A", 2.0, "box"), ("B", 5.0, "good box")],
                               "asin string, overall double, review_text string")
    found = telling_words(df, spark.createDataFrame([("A",)], "asin string")).orderBy("rank").collect()
    assert [(r.word, r.n_reviews) for r in found] == [("broken", 1), ("box", 2)]
    assert found[1].score == 0


def test_moves_between_trips(spark):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour)

    rows = [(1, at(1), at(2), 10, 20), (1, at(3), at(4), 30, 30), (1, at(5), at(6), 30, 20), (1, at(7), at(8), None, 5),
            (1, at(9), at(10), 6, 6), (2, at(1), at(2), 30, 20), (2, at(3), at(4), 30, 1)]
    df = spark.createDataFrame(rows * 2, "bikeid int, starttime timestamp, stoptime timestamp, "
                                         "start_station_id long, end_station_id long")
    assert rows_of(bike_relocations(df)) == [(20, 30, 2, 2), (5, 6, 1, 1)]

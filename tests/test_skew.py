"""Joins of keys that make many rows: split by exact counts, result unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from ravelin.operators.skew import frequent_keys, join_in_blocks, key_sizes, key_slices, split_join

from .conftest import rows_of


def _skewed(spark):
    # Key 1 makes most joined rows, key 5000000000 some; light keys and a null key besides.
    left = [(1, i, float(i)) for i in range(2000)] + [(5_000_000_000, i, 0.0) for i in range(90)] + \
           [(k, i, 1.0) for k in range(2, 40) for i in range(3)] + [(None, 0, 0.0)]
    right = [(1, j, 0.5) for j in range(4)] + [(5_000_000_000, j, 1.5) for j in range(20)] + \
            [(k, 0, 2.0) for k in range(2, 40)] + [(None, 1, 1.0)]
    return (spark.createDataFrame(left, "k bigint, a int, v double"),
            spark.createDataFrame(right, "k bigint, b int, w double"))


def test_slices_follow_the_rows_that_a_key_makes(spark):
    left, right = _skewed(spark)
    found = {r.k: r._slices for r in key_slices(left, right, "k", 1000).collect()}
    assert found == {1: 8, 5_000_000_000: 2}


def test_split_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    plain = rows_of(left.join(right, "k"))
    assert rows_of(split_join(left, right, "k", 1000)) == plain
    assert rows_of(split_join(left, right, "k")) == plain


def test_thousands_of_keys_are_split(spark):
    left = spark.range(12_000).selectExpr("id div 4 as k", "id as a")
    right = left.withColumnRenamed("a", "b")
    assert key_slices(left, right, "k", 8).count() == 3_000
    assert split_join(left, right, "k", 8).count() == 48_000


def test_join_in_blocks_equals_plain_join_and_keeps_owners_together(spark):
    left = spark.createDataFrame([(i % 7, i % 50, float(i)) for i in range(400)], "k int, owner int, a double")
    right = spark.createDataFrame([(i % 9, i) for i in range(60)], "k int, b int")
    made = join_in_blocks(left, right, "k", "owner", 100)
    assert rows_of(made.drop("block")) == rows_of(left.join(right, "k").drop("k"))
    parts = made.select("owner", "block", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == 50 and parts.select("block").distinct().count() > 8
    assert join_in_blocks(left, right.where("k > 99"), "k", "owner").isEmpty()


def test_right_rows_of_frequent_keys_are_not_sent_to_each_block(spark):
    # Key 0 has most left rows, keys from 20 on have one each; a null key besides.
    left = spark.createDataFrame([(0, i) for i in range(300)] + [(k, k) for k in range(20, 60)] + [(None, 1)],
                                 "k bigint, owner int")
    right = spark.createDataFrame([(k, i) for k in (0, *range(20, 60)) for i in range(5)] + [(None, 2)], "k bigint, b int")
    assert [r.k for r in frequent_keys(key_sizes(left, right, "k"), "k").collect()] == [0]
    assert frequent_keys(key_sizes(left, right, "k"), "k", 4) is None
    want = rows_of(left.join(right, "k").drop("k"))
    for rows_for_all in (4, 5):
        made = join_in_blocks(left, right, "k", "owner", 20, rows_for_all=rows_for_all)
        assert rows_of(made.drop("block")) == want
        plan = made._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan[:plan.index("shufflepartitionidpassthrough")]) == (rows_for_all == 5)


def test_left_rows_are_shuffled_once_before_the_join(spark):
    left = spark.createDataFrame([(i % 7, i % 50, float(i)) for i in range(400)], "k int, owner int, a double")
    right = spark.createDataFrame([(i % 9, i, None if i % 2 else "x") for i in range(60)], "k int, b int, c string")
    made = join_in_blocks(left, right, "k", "owner", 100)
    assert rows_of(made.drop("block")) == rows_of(left.join(right, "k").drop("k"))
    shuffles = [line for line in made._jdf.queryExecution().executedPlan().toString().splitlines()
                if "Exchange hashpartitioning" in line]
    assert shuffles and not any("block" in line or "_groupingexpression" in line for line in shuffles)

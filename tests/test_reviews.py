"""Review report: literal parsing, means, titles, ordering and round trip."""

from __future__ import annotations

import ast
import os

import pandas as pd
import pytest

from ravelin.operators import reviews as ops


def test_duplicate_titled_lines_multiply(spark):
    reviews = spark.createDataFrame([("X", 2.0)], "asin string, overall double")
    products = spark.createDataFrame([(1, "X", "one"), (2, "X", "two"), (3, "X", None)],
                                     "line_id bigint, asin string, title string")
    rows = ops.with_titles(ops.mean_ratings(reviews), products).collect()
    assert sorted(r.title for r in rows) == ["one", "two"]

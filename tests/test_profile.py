"""Exact quartiles of numeric columns against sorted values."""

from __future__ import annotations

import math
import random

import pytest

from ravelin.operators.profile import numeric_profile
from ravelin.plans import profile, profile_sql

from .conftest import duck, rows_of, sql_rows


def expected(values):
    kept = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(kept)
    places = [1, -(-n // 4), -(-n // 2), -(-3 * n // 4), n]
    return (len(values), len(values) - n, *([kept[p - 1] for p in places] if n else [None] * 5))


def test_quartiles_equal_sorted_positions(spark):
    rng = random.Random(2)
    odd = [math.inf, -math.inf, math.nan, None, 5e-324, -1.7e308]
    columns = {"x": [rng.choice(odd) if rng.random() < 0.1 else rng.gauss(0, 1e9) for _ in range(3_001)],
               "hot": [7.5 if rng.random() < 0.8 else rng.random() for _ in range(3_001)],
               "none": [None] * 3_001}
    df = spark.createDataFrame(list(zip(*columns.values(), map(str, range(3_001)))),
                               "x double, hot double, none double, text string")
    got = {r.column_name: tuple(r)[1:] for r in numeric_profile(df.repartition(5)).collect()}
    assert got == {name: expected(values) for name, values in columns.items()}


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(3, 1.5), (1, None)], "n int, x float")
    assert rows_of(numeric_profile(df)) == [("n", 2, 0, 1.0, 1.0, 1.0, 3.0, 3.0), ("x", 2, 1, *[1.5] * 5)]
    assert rows_of(numeric_profile(df.limit(0))) == [("n", 0, 0, *[None] * 5), ("x", 0, 0, *[None] * 5)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exports_against_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(profile.export_profile(spark, data_dir)) == sql_rows(
        duck(data_dir), profile_sql.EXPORT_PROFILE_SQL)

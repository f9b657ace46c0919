from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ravelin.llm import topk_search
from ravelin.llm.topk_search import Block, quantised, top_k


def brute(rows, queries, k):
    out = []
    for q, query in queries:
        scores = sorted((-int(np.dot(query, v)), i) for i, v in rows
                        if i != q and len(v) == len(query))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_block_finds_the_best_rows_with_ties():
    rng = np.random.default_rng(1)
    for low, high, n, k in ((-3, 4, 200, 20), (-40, 40, 130, 7), (0, 1, 9, 20), (-9, -2, 70, 5)):
        vectors, ids = rng.integers(low, high, (n, 6)), rng.permutation(n) * 3
        block = Block(ids, vectors)
        for q in range(0, n, 11):
            found, scores = block.best(int(ids[q]), vectors[q], k)
            expected = brute(list(zip(ids.tolist(), vectors)), [(int(ids[q]), vectors[q])], k)
            assert sorted(zip((-scores).tolist(), found.tolist())) == [
                (-score, i) for _, _, i, score in expected]


def test_top_k_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-4, 5, 5 if i % 9 else 3).tolist()) for i in range(150)]
    df = spark.createDataFrame([*rows, (500, None), (None, [1, 2, 3, 4, 5]), (501, [])],
                               "id long, vector array<int>")
    found = top_k(df, df.filter("id % 7 = 0 or id > 499"), k=6)
    assert sorted(map(tuple, found.collect())) == brute(rows, [r for r in rows if r[0] % 7 == 0], 6)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, vector array<int>")
    assert top_k(df, df).count() == 0


def test_quantised_rounds_down_and_rejects_what_is_not_finite(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf")],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(quantised(df.v)).collect()] == [[32, -1], None, None, None, None]


def test_large_components_take_part_unless_scores_overflow(spark):
    df = spark.createDataFrame([(1, [2.0 ** 25, 1.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0])],
                               "id long, v array<double>").select("id", quantised(F.col("v")).alias("vector"))
    found = top_k(df, df.filter("id < 3"), k=1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 2 ** 31 * 128), (2, 1, 1, 2 ** 31 * 64)]
    huge = spark.createDataFrame([(1, [2 ** 40]), (2, [2 ** 40])], "id long, vector array<long>")
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_k(huge, huge).collect()

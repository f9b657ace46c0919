"""Dot products of item pairs: of all, or of those that can be among an item's nearest.

Items in order are cut into ranges, and a task gets the ratings of two ranges.  It sums
up the pairs between them and passes on the best of every item, so neither co-rated
pairs nor their sums are shuffled, only ratings, once a range.  An item's best of all
ranges are cut to the best of them before anything is joined to them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from .sequence import number_rows

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ratings that one task gets, and pairs that it multiplies at a time.
RATINGS_PER_TASK, PAIRS_AT_ONCE = 8_000_000, 4_000_000
#: Ranges of items at least, for tasks enough.
LEAST_RANGES = 8
#: Pairs that one task cuts to the best of every item.
PAIRS_PER_CUT = 2_000_000
#: Pairs that a task passes on at a time where all are listed.
PAIRS_PER_BATCH = 100_000
#: Share by which similarities may differ through rounding.
ROUNDING = 1e-9


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, ascending, with the sum of each one's values and their number."""
    size = int(keys.max()) + 1
    if size <= 8 * len(keys):
        n = np.bincount(keys, minlength=size)
        found = np.flatnonzero(n)
        return found, np.bincount(keys, values, size)[found], n[found]
    found, place, n = np.unique(keys, return_inverse=True, return_counts=True)
    return found, np.bincount(place, values), n


def _norms(items: np.ndarray, ratings: np.ndarray) -> tuple[int, np.ndarray]:
    first = int(items.min())
    return first, np.sqrt(np.bincount(items - first, ratings * ratings))


def pair_sums(user1, item1, rating1, user2, item2, rating2) -> Iterator[tuple]:
    """``p1, p2, dot, n_common`` arrays of the pairs item1 < item2 that a user rated both of; all
    pairs of an item1 come together."""
    order = np.argsort(item1, kind="stable")
    user1, item1, rating1 = user1[order], item1[order], rating1[order]
    order = np.argsort(user2, kind="stable")
    user2, item2, rating2 = user2[order], item2[order], rating2[order]
    start = np.searchsorted(user2, user1)
    n = np.searchsorted(user2, user1, "right") - start
    upto = np.concatenate([[0], np.cumsum(n)])
    borders = np.concatenate([np.flatnonzero(np.diff(item1, prepend=-1)), [len(item1)]])
    first2, at = int(item2.min()), 0
    width = int(item2.max()) - first2 + 1
    while at < len(borders) - 1:
        # Whole items, as many as make PAIRS_AT_ONCE pairs, but one at least.
        to = max(at + 1, int(np.searchsorted(upto[borders], upto[borders[at]] + PAIRS_AT_ONCE, "right")) - 1)
        rows = np.arange(borders[at], borders[to])
        at = to
        left = np.repeat(rows, n[rows])
        right = np.arange(len(left)) + np.repeat(start[rows] - upto[rows] + upto[rows[0]], n[rows])
        ordered = item1[left] < item2[right]
        left, right = left[ordered], right[ordered]
        if len(left):
            low = int(item1[rows[0]])
            keys, dot, common = _sums((item1[left] - low) * width + item2[right] - first2,
                                      rating1[left] * rating2[right])
            yield keys // width + low, keys % width + first2, dot, common


def best_pairs(user1, item1, rating1, user2, item2, rating2, neighbours: int) -> Iterator[tuple]:
    """``p1, p2, dot, sim`` arrays of the pairs item1 < item2 that a user rated both of: for each
    item1 the ``neighbours`` most similar, with ties, and a few more where rounding could matter.
    """
    (first1, norm1), (first2, norm2) = _norms(item1, rating1), _norms(item2, rating2)
    for p1, p2, dot, _ in pair_sums(user1, item1, rating1, user2, item2, rating2):
        lengths = norm1[p1 - first1] * norm2[p2 - first2]
        p1, p2, dot, lengths = (x[lengths != 0] for x in (p1, p2, dot, lengths))
        if not len(p1):
            continue
        sim = np.nan_to_num(dot / lengths, nan=np.inf, posinf=np.inf, neginf=-np.inf)
        begin = np.flatnonzero(np.diff(p1, prepend=-1))
        count = np.diff(np.append(begin, len(p1)))
        ranked = sim[np.lexsort((-sim, p1))]
        least = np.repeat(ranked[begin + np.minimum(count, neighbours) - 1], count)
        kept = (sim >= least) | (sim >= least - ROUNDING * np.abs(least))
        yield p1[kept], p2[kept], dot[kept], sim[kept]


def _dealt(ratings: DataFrame, items: DataFrame, n_items: int, *more: str) -> tuple[DataFrame, int]:
    """The ratings of every two ranges of items, a task each, with the columns ``more`` of
    ``items``, and the number of ranges."""
    ranges = max(LEAST_RANGES, math.ceil(2 * ratings.count() / RATINGS_PER_TASK))
    own = F.floor((F.col("number") - 1) * ranges / max(n_items, 1)).cast("int")
    # A user's ratings leave one task together, so the row's id names the user.
    users = (ratings.where(F.col("user").isNotNull() & F.col("rating").isNotNull())
             .select("user", "item", "rating").join(items, "item")
             .groupBy("user").agg(F.collect_list(F.struct("number", "rating", *more)).alias("rated"))
             .select(F.monotonically_increasing_id().alias("user"), "rated").select("user", F.inline("rated"))
             .withColumn("own", own)
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("other")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = users.select((high * (high + 1) / 2 + low).cast("int").alias("task"), "user", "number", "rating",
                         (F.col("own") <= F.col("other")).alias("first"),
                         (F.col("own") >= F.col("other")).alias("second"), *more)
    return dealt.repartitionById(ranges * (ranges + 1) // 2, "task"), ranges


def all_dots(ratings: DataFrame, norms: DataFrame) -> DataFrame:
    """``p1, p2, dot, n_common, norm1, norm2`` for every pair p1 < p2 that a user rated both of.

    Ids and norms travel with the ratings, so that nothing is joined to the pairs."""
    items = number_rows(norms.where(F.col("item").isNotNull()), ["item"], name="number")
    dealt, _ = _dealt(ratings, items, items.count(), "item", "norm")
    columns = ["p1", "p2", "dot", "n_common", "norm1", "norm2"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if b.num_rows]
        if not full:
            return
        rows = pa.Table.from_batches(full)
        task, user, number, rating, first, second = (c.to_numpy() for c in rows.columns[:6])
        known, place = np.unique(number, return_index=True)
        about = rows.select(["item", "norm"]).take(pa.array(place)).combine_chunks()
        item, norm = (about[c].combine_chunks() for c in ("item", "norm"))
        for t in np.unique(task):
            one, two = first & (task == t), second & (task == t)
            if one.any() and two.any():
                for p1, p2, dot, common in pair_sums(user[one], number[one], rating[one],
                                                     user[two], number[two], rating[two]):
                    for at in range(0, len(p1), PAIRS_PER_BATCH):
                        part = slice(at, at + PAIRS_PER_BATCH)
                        i, j = (pa.array(np.searchsorted(known, p[part])) for p in (p1, p2))
                        yield pa.RecordBatch.from_arrays(
                            [item.take(i), item.take(j), pa.array(dot[part]), pa.array(common[part]),
                             norm.take(i), norm.take(j)], columns)

    kind = norms.schema["item"].dataType.simpleString()
    return dealt.mapInArrow(pairs, f"p1 {kind}, p2 {kind}, dot double, n_common bigint, norm1 double, norm2 double")


def nearest_dots(ratings: DataFrame, norms: DataFrame, neighbours: int) -> DataFrame:
    """``p1, p2, dot, norm1, norm2`` for every pair p1 < p2 that can be among the ``neighbours``
    most similar of p1, and a few more.  ``ratings`` and ``norms`` (one row an item) are stored.

    All pairs of a p1 are in one partition, by its number ``n1``."""
    items = number_rows(norms.where(F.col("item").isNotNull()), ["item"], name="number")
    n_items = norms.count()
    dealt, ranges = _dealt(ratings, items, n_items)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not rows:
            return
        task, user, number, rating, first, second = (np.concatenate(c) for c in zip(*rows))
        for t in np.unique(task):
            one, two = first & (task == t), second & (task == t)
            if one.any() and two.any():
                for found in best_pairs(user[one], number[one], rating[one],
                                        user[two], number[two], rating[two], neighbours):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["n1", "n2", "dot", "sim"])

    found = dealt.mapInArrow(pairs, "n1 bigint, n2 bigint, dot double, sim double")
    # Each range gave an item's best there: at most so many pairs, but for ties.
    cuts = max(ratings.sparkSession.sparkContext.defaultParallelism,
               math.ceil(n_items * neighbours * (ranges + 1) / 2 / PAIRS_PER_CUT))
    order = Window.partitionBy("n1").orderBy(F.desc("sim")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    least = F.nth_value("sim", neighbours).over(order)
    best = (found.repartition(cuts, "n1").withColumn("least", least)
            .where(F.col("least").isNull() | (F.col("sim") >= F.col("least"))
                   | (F.col("sim") >= F.col("least") - ROUNDING * F.abs("least"))))
    first, second = (items.select(F.col("number").alias(f"n{i}"), F.col("item").alias(f"p{i}"),
                                  F.col("norm").alias(f"norm{i}")) for i in (1, 2))
    return best.select("n1", "n2", "dot").join(second, "n2").join(first, "n1").select(
        "n1", "p1", "p2", "dot", "norm1", "norm2")

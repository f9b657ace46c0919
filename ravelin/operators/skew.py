"""Joins that split keys by the number of rows they make.

A key with many rows on both sides makes their product, all of it in one task.
Adaptive skew handling looks at the bytes that a task reads, so it misses keys
whose input is small and whose output is not.  Here every key's output is
counted exactly first.  Where it is large, the rows of the left side are spread
over slices by a hash and the right side's rows are repeated once a slice, so
that every pair of rows still meets exactly once.

Where the joined rows are only summed up, :func:`join_in_blocks` makes them in the
task that sums them, so that they cross no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from ..session import stored

#: Joined rows of one key that a single task makes.
ROWS_PER_SLICE = 4_000_000
#: Joined rows that a task makes and sums up at once, so that its sums fit into memory.
ROWS_PER_BLOCK = 2_000_000
#: Right rows that every executor gets, instead of a copy in nearly every block, and the left rows
#: from which a key is worth that.
ROWS_FOR_ALL, LEAST_FOR_ALL = 2_000_000, 8


def key_slices(left: DataFrame, right: DataFrame, key: str,
               rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """``key, _slices`` for the keys that make over ``rows_per_slice`` rows."""
    both = left.select(key, F.lit(True).alias("_is_left")).unionAll(
        right.select(key, F.lit(False).alias("_is_left")))
    counts = both.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if("_is_left").alias("_left"), F.count_if(~F.col("_is_left")).alias("_right"))
    made = F.col("_left").cast("double") * F.col("_right")
    slices = F.least(F.ceil(made / rows_per_slice), F.col("_left")).cast("int")
    return counts.select(key, slices.alias("_slices")).where(F.col("_slices") > 1)


def split_join(left: DataFrame, right: DataFrame, key: str,
               rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Inner equi-join on ``key``; no task makes many more than ``rows_per_slice``
    rows of one key.

    Both sides are read twice, once to count: pass stored rows where they are
    costly to make.  The split keys are stored, so Spark knows their size when it
    chooses how to join them.
    """
    heavy = stored(key_slices(left, right, key, rows_per_slice), "split-keys")
    if heavy.isEmpty():
        return left.join(right, key)
    slices = F.coalesce("_slices", F.lit(1))
    spread = F.pmod(F.xxhash64(*left.columns), slices).cast("int")
    every = F.explode(F.sequence(F.lit(0), slices - 1))
    dealt = left.join(heavy, key, "left").select(*left.columns, spread.alias("_slice"))
    repeated = right.join(heavy, key, "left").select(*right.columns, every.alias("_slice"))
    return dealt.join(repeated, [key, "_slice"]).drop("_slice")


def key_sizes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``key, _left, _right``: how many rows each side has, for the keys of both; stored."""
    sizes = [side.groupBy(key).agg(F.count(F.lit(1)).alias(name)) for side, name in ((left, "_left"), (right, "_right"))]
    return stored(sizes[0].join(sizes[1], key), "key-sizes")


def count_blocks(sizes: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """In how many blocks the two sides make about ``rows_per_block`` joined rows each."""
    made = sizes.agg(F.sum(F.col("_left").cast("double") * F.col("_right"))).first()[0] or 0
    return max(math.ceil(made / rows_per_block), sizes.sparkSession.sparkContext.defaultParallelism)


def frequent_keys(sizes: DataFrame, key: str, rows_for_all: int = ROWS_FOR_ALL) -> DataFrame | None:
    """The keys with the most left rows that have ``rows_for_all`` right rows at most together."""
    grade = F.floor(4 * F.log2("_left"))
    grades = sizes.where(F.col("_left") >= LEAST_FOR_ALL).groupBy(grade.alias("grade")).agg(F.sum("_right").alias("rows"))
    least, total = None, 0
    for row in sorted(grades.collect(), reverse=True):
        total += row["rows"]
        if total > rows_for_all:
            break
        least = row["grade"]
    return None if least is None else sizes.where((F.col("_left") >= LEAST_FOR_ALL) & (grade >= least)).select(key)


def _block(owner: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(owner), F.lit(blocks)).cast("int").alias("block")


def deal_in_blocks(df: DataFrame, owner: str, blocks: int) -> DataFrame:
    """``df`` with the ``block`` of each owner, a partition each: joined by ``block`` to rows of
    :func:`join_in_blocks` with as many blocks, it leaves those where they are."""
    return df.select("*", _block(owner, blocks)).repartitionById(blocks, "block")


def _columns(rows: str, names: list[str]) -> Column:
    """A list of rows as one list a column, which takes less room in a shuffle."""
    return F.struct(*[F.col(rows)[name].alias(name) for name in names])


def _rows(columns: str, names: list[str]) -> Column:
    """The rows that :func:`_columns` took apart."""
    return F.arrays_zip(*[F.col(columns)[name].alias(name) for name in names])


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, owner: str, rows_per_block: int = ROWS_PER_BLOCK,
                   sizes: DataFrame | None = None, rows_for_all: int = ROWS_FOR_ALL) -> DataFrame:
    """Inner equi-join on ``key`` without the key, dealt by the left column ``owner``.

    The new column ``block`` follows from ``owner``, and a block is one partition: an
    aggregate or window by ``block, owner, ...`` needs no further shuffle.  Lists of left
    rows and of right rows are shuffled instead of their products.  A block makes about
    ``rows_per_block`` rows, or those of one owner if they are more.

    The right rows of frequent keys are wanted in nearly every block.  Up to ``rows_for_all``
    of them are broadcast, so that they are not shuffled once a block.  ``sizes`` gives the
    :func:`key_sizes` if they are known.
    """
    sizes = key_sizes(left, right, key) if sizes is None else sizes
    blocks, frequent = count_blocks(sizes, rows_per_block), frequent_keys(sizes, key, rows_for_all)
    ours, theirs = ([c for c in side.columns if c != key] for side in (left, right))
    # Dealt by key alone, the rows are shuffled once for both the lists and the join.
    lefts = left.repartition(key).groupBy(key, _block(owner, blocks)).agg(F.collect_list(F.struct(*ours)).alias("_left"))
    rights = right.groupBy(key).agg(F.collect_list(F.struct(*theirs)).alias("_right")).select(
        key, _columns("_right", theirs).alias("_right"))
    if frequent is None:
        dealt = lefts.join(rights, key).select("block", "_left", "_right").repartitionById(blocks, "block")
    else:
        wanted = right.join(F.broadcast(frequent), key, "left_semi").groupBy(key).agg(
            F.collect_list(F.struct(*theirs)).alias("_all")).select(key, _columns("_all", theirs).alias("_all"))
        for_all = stored(wanted, "lists-for-all").withColumnRenamed(key, "_key")
        marked = rights.join(frequent.withColumn("_key", F.col(key)), key, "left").select(
            key, "_key", F.when(F.col("_key").isNull(), F.col("_right")).alias("_right"))
        dealt = (lefts.join(marked, key).select("block", "_left", "_key", "_right").repartitionById(blocks, "block")
                 .join(F.broadcast(for_all), "_key", "left")
                 .select("block", "_left", F.coalesce("_right", "_all").alias("_right")))
    return dealt.select("block", "_right", F.inline("_left")).select("block", *ours, F.inline(_rows("_right", theirs)))

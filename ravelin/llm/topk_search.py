"""Exact top-k inner products with a bit-sliced index.

The components of all vectors are quantised to integers and stored by bit: one
bitmap for each component and binary digit, with a bit for every row.  A
query's score of all rows at once is a sum of shifted bitmaps, added with
bitwise operations only.  The best rows are then selected from the score's
most significant slice downward; rows still level with the last place at the
end have equal scores and are taken by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import ship_package
BLOCK_ROWS = 1 << 16  # rows in one bitmap
QUERY_ROWS = 1 << 14  # queries that meet a block in one task, at most
LEAST_QUERIES = 64  # and at least, where there are too few blocks for all cores


def quantised(vector: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite.

    A finite component that does not fit 62 bits is an error.
    """
    def whole_number(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0 ** 62, F.floor(scaled)).otherwise(
            F.raise_error(F.lit("a vector component is too large for whole numbers")).cast("long"))

    whole = F.transform(vector, whole_number)
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x.cast("double")) < float("inf")))
    return F.when(F.coalesce(fine, F.lit(False)), whole)


def slices(values: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the binary digits of non-negative ``values``, lowest first."""
    digits = int(values.max(initial=0)).bit_length()
    padded = np.zeros((len(values) + 63) // 64 * 64, np.int64)
    padded[:len(values)] = values
    return [np.packbits((padded >> d & 1).astype(bool), bitorder="little").view(np.uint64)
            for d in range(digits)]


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add numbers given by digit: ``columns[d]`` holds bitmaps worth 2**d each.

    Three bitmaps of one digit become a sum there and a carry in the next, until
    every digit has one.
    """
    total, d = [], 0
    columns = [list(c) for c in columns]
    while d < len(columns):
        column = columns[d]
        if len(column) > 1 and d + 1 == len(columns):
            columns.append([])
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            both = a ^ b
            columns[d + 1].append(a & b | both & c)
            column.append(both ^ c)
        if len(column) == 2:
            a, b = column.pop(), column.pop()
            columns[d + 1].append(a & b)
            column.append(a ^ b)
        total.append(column[0] if column else None)
        d += 1
    zero = next((np.zeros_like(t) for t in total if t is not None), np.zeros(0, np.uint64))
    return [zero if t is None else t for t in total]


def top_rows(score: list[np.ndarray], rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the rows surely among the ``k`` best, and of those level at the end.

    ``rows`` marks the rows that take part.  Going down from the highest slice,
    rows with the digit set are better than all other open rows.
    """
    sure, open_ = np.zeros_like(rows), rows
    found = 0
    for digit in reversed(score):
        better = open_ & digit
        n = int(np.bitwise_count(better).sum())
        if found + n <= k:
            sure, found = sure | better, found + n
            open_ = open_ & ~digit
        else:
            open_ = better
    return sure, open_


class Block:
    """The bit-sliced index of up to ``BLOCK_ROWS`` vectors, ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.slices = [slices(column) for column in (self.vectors - self.vectors.min(0)).T]
        self.complements = [[~bits for bits in digits] for digits in self.slices]
        rows = np.zeros((len(ids) + 63) // 64 * 64, bool)
        rows[:len(ids)] = True
        self.rows = np.packbits(rows, bitorder="little").view(np.uint64)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own, ties to smaller ids."""
        columns: list[list[np.ndarray]] = [[np.zeros_like(self.rows)]]
        for weight, plain, turned in zip(query.tolist(), self.slices, self.complements):
            # A negative weight adds the complement: w * v = |w| * (top - v) - |w| * top.
            digits = plain if weight > 0 else turned
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    columns += [[] for _ in range(shift + len(digits) - len(columns))]
                    for d, bits in enumerate(digits):
                        columns[shift + d].append(bits)
        own = np.searchsorted(self.ids, [query_id, query_id + 1])
        rows = self.rows
        if own[0] < own[1]:
            mask = np.unpackbits(rows.view(np.uint8), bitorder="little")
            mask[own[0]:own[1]] = 0
            rows = np.packbits(mask, bitorder="little").view(np.uint64)
        sure, level = (np.flatnonzero(np.unpackbits(b.view(np.uint8), bitorder="little"))
                       for b in top_rows(add_slices(columns), rows, k))
        places = np.concatenate([sure, level[:max(0, k - len(sure))]])
        return self.ids[places], self.vectors[places].astype(np.int64) @ query.astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, dims).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both have an ``id`` (long) and a ``vector`` (array of int or long); rows with a
    null take no part, and scores that may not fit 64 bits are an error.  Returns query_id, rank (from 1), id and score.  Rows with the
    query's own id or another length are left out, equal scores go to the smaller
    id, and a query with fewer than ``k`` other rows gets all.  Repeated query
    rows count once; repeated ids among ``vectors`` are rows like others.

    Vectors are dealt to blocks and queries to lanes; each pair of them meets in
    one task, and only each query's best rows of a block leave it.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select("id", "vector", F.size("vector").alias("dims"))
                .filter("id is not null and dims > 0"))

    vectors, queries = usable(vectors), usable(queries).distinct()
    rows, asked = vectors.count(), queries.count()
    blocks = max(1, -(-rows // BLOCK_ROWS))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    lanes = max(-(-asked // QUERY_ROWS), min(-(-asked // LEAST_QUERIES), -(-2 * cores // blocks)), 1)

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = (vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))
            .withColumn("lane", everywhere(lanes)))
    right = (queries.withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int"))
             .withColumn("block", everywhere(blocks)))

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            dims = own["dims"][0].as_py()
            vectors, wanted = _matrix(own["vector"], dims), _matrix(asking["vector"], dims)
            if np.abs(vectors).max(0).astype(float) @ np.abs(wanted).max(0).astype(float) >= 2.0 ** 63:
                raise OverflowError("inner products of these vectors may not fit 64 bits")
            block = Block(own["id"].to_numpy(), vectors)
            for q, vector in zip(asking["id"].to_pylist(), wanted):
                ids, scores = block.best(q, vector, k)
                found.append((np.full(len(ids), q), ids, scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(list(columns), ["query_id", "id", "score"])

    ship_package(vectors.sparkSession)
    keys = ("dims", "block", "lane")
    best = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))

"""Whitening of embeddings: uncorrelated components of variance one.

Two passes over the vectors give their mean and their covariance, which is centred
before it is multiplied.  Tasks add up their own vectors, and the sums of one row of the
covariance meet in one task.  The covariance itself, whose size depends on the number of
dimensions alone, is solved where the program runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .feast import largest_components
from .storage import map_batches, with_fields

BATCH_ROWS = 8_192


class Whitening(NamedTuple):
    """``n`` vectors with ``sums`` by dimension; components as columns of ``vectors``, with
    their variances ``values``; ``total`` variance of all dimensions."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and at least one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double"))
                   | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


def moments(df: DataFrame, column: str, centre: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums by dimension and, with a ``centre``, the sums of the
    products of what their components differ from it.

    All vectors are :func:`usable` and of one length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        products = None if centre is None else np.zeros((len(centre), len(centre)))
        for part, values in _blocks(batches, column):
            n += part.num_rows
            sums = sums + values.sum(axis=0)
            if products is not None:
                apart = values - centre
                products += apart.T @ apart
        if n:
            rows = [[n], sums, *([] if products is None else products)]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(rows)), pa.int32()),
                pa.array([np.asarray(r, float) for r in rows], pa.list_(pa.float64()))],
                ["line", "part"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = line = None
        for part, values in _blocks(batches, "part"):
            line = part.column("line")[:1]
            total = values.sum(axis=0) + (0 if total is None else total)
        yield pa.RecordBatch.from_arrays([line, pa.array([total], pa.list_(pa.float64()))],
                                         ["line", "total"])

    parts = map_batches(df.select(column), run, "line int, part array<double>")
    lines = parts.groupBy("line").applyInArrow(add_up, "line int, total array<double>").collect()
    found = [np.array(row["total"]) for row in sorted(lines)]
    if not found:
        return 0, np.zeros(0), np.zeros((0, 0))
    return int(found[0][0]), found[1], np.array(found[2:])


def fit_whitening(df: DataFrame, column: str, components: int = 32) -> Whitening:
    """Fit on all vectors of ``column``, which are :func:`usable` and of one length.

    Components without variance are left out; without vectors there are none.  ``sums``
    are exact for whole numbers while they stay below 2 ** 53.
    """
    n, sums, _ = moments(df, column)
    if not n:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = moments(df, column, sums / n)[2] / n
    values, vectors = largest_components(covariance, components)
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whiten(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened`` (array of double): each vector's components, divided by their
    standard deviations.

    The vectors are as :func:`fit_whitening` takes them.  Repeated vectors have equal
    results.  An existing column ``whitened`` is replaced.
    """
    base = df.drop(*[c for c in df.columns if c.lower() == "whitened"])
    centre = model.sums / max(1, model.n)
    scaled = model.vectors / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _blocks(batches, column):
            found = (values - centre) @ scaled
            bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))],
                [*part.schema.names, "whitened"])

    return map_batches(base, run, with_fields(base, "whitened array<double>"))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at most."""
    n, sums, _ = moments(whitened, column)
    if not n or not len(sums):
        return 0.0
    covariance = moments(whitened, column, sums / n)[2] / n
    return float(np.abs(covariance - np.eye(len(covariance))).max())

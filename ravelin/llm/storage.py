"""Reading tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import scratch_folder

BATCH_BYTES = 8 << 20


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and reread.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on the executors that did it.
    """
    spark, key = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = scratch_folder(spark, purpose), spark.conf.get(key)
    spark.conf.set(key, "true")  # the shuffle files of this step are not needed after it
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each.

    A single value larger than that stays whole, in a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * max_bytes /
                          max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with more fields at its end."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, so that their Python
    workers can import it wherever the program was started from."""
    context = spark.sparkContext
    if getattr(context, "_ravelin_shipped", False):
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="ravelin-package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._ravelin_shipped = True


def release_memory() -> None:
    """Give freed memory back to the system: workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with batches of :data:`BATCH_BYTES` at most.

    Spark's own limit is by rows, which long texts can make too large for a
    worker's memory.  The session keeps the new limit unless it had a lower one.
    """
    ship_package(df.sparkSession)
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    limit = conf.get(key, None)
    if limit is None or not limit.isdigit() or int(limit) > BATCH_BYTES:
        conf.set(key, str(BATCH_BYTES))

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return df.mapInArrow(tidy, schema)

"""Groups of equal texts by Grace hash deduplication.

Texts are compared whole, in hash tables of bounded size.  Each task first finds the
copies among its own rows, so that a text sends one record on however often it occurs
there.  The records are then partitioned by hash to buckets, and buckets whose
different texts do not fit a table are partitioned again by further digits of the hash,
until all fit.  Spark's shuffle files are the spill files; a text moves once, as the
sizes of all buckets are known before.

The tables are Python dictionaries: open addressing, and a comparison of whole keys
where hashes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from .storage import map_batches, pieces, release_memory, stored

TABLE_BYTES = 32 << 20  # of different texts in one table
FAN_OUT = 16  # parts of a bucket that does not fit
_RECORD = ("row_no long, first long, text binary, hash long, size long, least_id long, "
           "least_row long, copies long")
_GROUP = "first long, keep_id long, keep_row long, group_size long, text_sha256 string"


def order_of(doc: int | None, row: int) -> tuple[bool, int, int]:
    """Where a row stands in its group: by id, without an id last."""
    return doc is None, doc or 0, row


class Table:
    """Different texts, each with its first row, its least row by id and its number of rows."""

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.found: list[list] = []
        self.bytes = 0

    def add(self, text: bytes, first: int, doc: int | None, row: int, copies: int) -> int:
        """Count rows of ``text``; returns its place in ``found``."""
        place = self.places.setdefault(text, len(self.found))
        if place == len(self.found):
            self.found.append([first, doc, row, copies])
            self.bytes += len(text)
        else:
            entry = self.found[place]
            if order_of(doc, row) < order_of(entry[1], entry[2]):
                entry[1:3] = doc, row
            entry[3] += copies
        return place


def _own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the first row of its text in this task, and a record for each text."""
    names = ["row", *(field.split()[0] for field in _RECORD.split(", "))]
    number = TaskContext.get().partitionId() << 33
    table, hashes = Table(), []

    def records(kind: pa.DataType) -> pa.RecordBatch:
        none = pa.nulls(len(hashes), pa.int64())
        firsts, ids, rows, copies = (pa.array(c, pa.int64()) for c in zip(*table.found))
        return pa.RecordBatch.from_arrays([
            pa.nulls(len(hashes), kind), none, firsts, pa.array(table.places, pa.binary()),
            pa.array(hashes, pa.int64()), pa.array(map(len, table.places), pa.int64()),
            ids, rows, copies], names)

    for batch in pieces(batches, "text"):
        firsts = []
        for text, code, doc in zip(*(batch.column(c).to_pylist() for c in ("text", "hash", "id"))):
            row = number + len(firsts)
            place = table.add(text, row, doc, row, 1)
            if place == len(hashes):
                hashes.append(code)
            firsts.append(table.found[place][0])
        n = len(firsts)
        none = pa.nulls(n, pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(range(number, number + n), pa.int64()),
            pa.array(firsts, pa.int64()), pa.nulls(n, pa.binary()), *[none] * 5], names)
        number += n
        if table.bytes >= TABLE_BYTES:
            yield records(batch.column("row").type)
            table, hashes = Table(), []
    if hashes:
        yield records(batch.column("row").type)


def _one_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of every record of a bucket."""
    table, firsts, places = Table(), [], []
    for batch in batches:
        for text, first, *least in zip(*(batch.column(c).to_pylist() for c in (
                "text", "first", "least_id", "least_row", "copies"))):
            firsts.append(first)
            places.append(table.add(text, first, *least))
    digests = [hashlib.sha256(text).hexdigest() for text in table.places]
    for i in range(0, len(firsts), 10_000):
        part = places[i:i + 10_000]
        _, ids, rows, sizes = zip(*(table.found[p] for p in part))
        yield pa.RecordBatch.from_arrays([
            *(pa.array(c, pa.int64()) for c in (firsts[i:i + 10_000], ids, rows, sizes)),
            pa.array([digests[p] for p in part], pa.string())],
            ["first", "keep_id", "keep_row", "group_size", "text_sha256"])
    del table, digests
    release_memory()


def _in_buckets(records: DataFrame, buckets: int, too_large: list[DataFrame]) -> DataFrame:
    """Add ``bucket``; ``too_large`` has the buckets to partition again, by depth."""
    records = records.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    for depth, full in enumerate(too_large):
        part = F.pmod(F.xxhash64(F.lit(depth), "hash"), F.lit(FAN_OUT))
        records = records.join(full, "bucket", "left").withColumn("bucket", F.when(
            F.col("full"), F.xxhash64("bucket", part)).otherwise(F.col("bucket"))).drop("full")
    return records


def exact_groups(df: DataFrame, id_col: str = "doc_id", text: Column | str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group the rows of ``df`` by equal text and choose the one that stays.

    Returns every row's columns, without a column named by ``text``, and: ``keep_id``,
    the id of the group's row that stays; ``group_size``, its number of rows; ``kept``,
    whether this row stays; ``text_sha256``, of the text in UTF-8.  The row with the
    smallest id stays; rows without an id come last, and of rows with the same id any
    one stays.  A null text is an empty one.  Texts of any length are compared whole;
    one that is larger than a table has a table of its own.  Existing columns of the
    new names are replaced.
    """
    new = ("keep_id", "group_size", "kept", "text_sha256")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new and c != text]
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
    rows = df.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"),
                     F.col(f"`{id_col}`").cast("long").alias("id"), content.alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    schema = StructType([StructField("row", rows.schema["row"].dataType),
                         *StructType.fromDDL(_RECORD).fields])
    found = stored(map_batches(rows, _own_copies, schema), "own-copies")

    records = found.filter("text is not null")
    sizes = found.filter("hash is not null").groupBy("hash").agg(F.max("size").alias("size"))
    buckets = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // table_bytes) * 2)
    too_large: list[DataFrame] = []
    while True:
        full = stored(_in_buckets(sizes, buckets, too_large).groupBy("bucket")
                      .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
                      .filter((F.col("size") > table_bytes) & (F.col("texts") > 1))
                      .select("bucket", F.lit(True).alias("full")), "large-buckets")
        if full.isEmpty():
            break
        too_large.append(full)
    groups = (_in_buckets(records, buckets, too_large)
              .select("bucket", "text", "first", "least_id", "least_row", "copies")
              .groupBy("bucket").applyInArrow(_one_bucket, _GROUP))
    return (found.filter("row_no is not null").select("row", "row_no", "first").join(groups, "first")
            .select(*[F.col(f"row.`{c}`") for c in found.schema["row"].dataType.names if c != "_"],
                    "keep_id", "group_size", (F.col("row_no") == F.col("keep_row")).alias("kept"),
                    "text_sha256"))

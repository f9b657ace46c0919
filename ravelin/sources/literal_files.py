"""Files of Python dict literals as a Spark data source.

``spark.read.format("dict_literals")`` reads text files with one dict display
a line, as product metadata dumps have them, straight into typed columns::

    register(spark)
    spark.read.format("dict_literals").schema(
        "asin string, title string, price double, _corrupt_record string").load(path)

Every column takes the value under its name; a missing value, or one of
another type, is null.  A line that is no dict literal, or lacks a key that
the option ``required`` names (several: with commas), fills ``_corrupt_record`` with its text and
leaves the rest null; without such a column it is left out.  Blank lines are
lines too.  Nothing in a file is evaluated.

Files are cut into ranges of ``splitBytes`` bytes, one task each; compressed
files are read whole.  Paths may be files or folders on any file system that
Arrow opens (local or mounted, hdfs, s3, gs).
"""

from __future__ import annotations

import io
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from .product_literals import literal_dict, typed_value

# Like the parser, the reader travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_LINE = "_corrupt_record"
SPLIT_BYTES = 64 << 20
COMPRESSED = (".gz", ".bz2", ".zst", ".lz4")
TYPES = ("string", "bigint", "int", "double", "boolean")


@dataclass
class FileRange(InputPartition):
    """The lines of a file that start at a byte from ``start`` up to ``end``."""

    path: str
    start: int
    end: int | None  # None: a compressed file, read whole


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def lines_of(part: FileRange) -> Iterator[str]:
    """The lines of a range, without their ends."""
    system, path = file_system(part.path)
    if part.end is None:
        with system.open_input_stream(path, compression="detect") as file:
            for line in io.BufferedReader(file, 1 << 20):
                yield line.rstrip(b"\r\n").decode("utf-8", "replace")
        return
    with system.open_input_file(path) as file:
        file.seek(max(0, part.start - 1))
        reader = io.BufferedReader(file, 1 << 20)
        at = max(0, part.start - 1)
        if part.start:  # up to the end of the line that an earlier range has
            at += len(reader.readline())
        while at < part.end:
            line = reader.readline()
            if not line:
                return
            at += len(line)
            yield line.rstrip(b"\r\n").decode("utf-8", "replace")


class LiteralReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        for name, kind in self.columns:
            if kind not in TYPES or (name == BAD_LINE and kind != "string"):
                raise ValueError(f"dict_literals: column {name} cannot be {kind}")
        if not options.get("path"):
            raise ValueError("dict_literals: no path to load")
        self.types = dict(self.columns)
        self.path = options["path"]
        self.split = int(options.get("splitBytes", SPLIT_BYTES))
        self.required = [k.strip() for k in options.get("required", "").split(",") if k.strip()]

    def partitions(self) -> list[FileRange]:
        system, path = file_system(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found]
        if found.type == fs.FileType.Directory:
            files = [f for f in system.get_file_info(fs.FileSelector(path, recursive=True))
                     if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
        prefix = self.path[:self.path.index("://") + 3] if "://" in self.path else ""
        ranges = []
        for file in sorted(files, key=lambda f: f.path):
            name = prefix + file.path
            if file.path.endswith(COMPRESSED):
                ranges.append(FileRange(name, 0, None))
            else:
                ranges += [FileRange(name, at, min(at + self.split, file.size))
                           for at in range(0, file.size, self.split)]
        return ranges or [FileRange("", 0, 0)]

    def has(self, found: dict, key: str) -> bool:
        """Whether a line has a value under ``key``, one of the column's type if it is read."""
        value = found.get(key)
        return value is not None and (
            key not in self.types or typed_value(value, self.types[key]) is not None)

    def read(self, partition: FileRange) -> Iterator[tuple]:
        if not partition.path:  # an empty folder
            return
        keeps_bad = any(name == BAD_LINE for name, _ in self.columns)
        for line in lines_of(partition):
            found = literal_dict(line)
            good = found is not None and all(self.has(found, key) for key in self.required)
            if good:
                yield tuple(None if name == BAD_LINE else typed_value(found.get(name), kind)
                            for name, kind in self.columns)
            elif keeps_bad:
                yield tuple(line if name == BAD_LINE else None for name, _ in self.columns)


class DictLiterals(DataSource):
    """The format ``dict_literals``."""

    @classmethod
    def name(cls) -> str:
        return "dict_literals"

    def schema(self) -> str:
        return f"asin string, title string, {BAD_LINE} string"

    def reader(self, schema: StructType) -> LiteralReader:
        return LiteralReader(schema, self.options)


def register(spark: SparkSession) -> None:
    """Make ``dict_literals`` a format of this session."""
    spark.dataSource.register(DictLiterals)

"""Files of dict literals read through Spark's data source interface."""

from __future__ import annotations

import gzip

import pytest
from ravelin.sources.literal_files import register
from ravelin.sources.tables import read_table

# Made-up metadata lines, good and bad ones.
LINES = ["{'asin': 'A', 'title': u'Caf\\xe9', 'price': 12, 'rank': 3}", "", "not a dict", "[1]",
         "{'title': 'no key'}", "{'asin': 'B', 'price': 'n/a', 'rank': True}",
         "{'asin': 'Ç', 'title': None, 'rank': 99999999999999999999}"]
SCHEMA = "asin string, title string, price double, rank bigint, _corrupt_record string"
ROWS = [("A", "Café", 12.0, 3, None), *((None, None, None, None, LINES[i]) for i in (1, 2, 3, 4)),
        ("B", None, None, None, None), ("Ç", None, None, None, None)]


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("split", [1, 7, 64, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_line_is_read_once_however_files_are_cut(spark, tmp_path, split, end):
    register(spark)
    (tmp_path / "a.txt").write_bytes(end.join(LINES).encode())  # no line end at the end
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress((end.join(LINES) + end).encode()))
    (tmp_path / "_SUCCESS").write_text("no data")
    (tmp_path / "empty.txt").write_text("")
    read = (spark.read.format("dict_literals").schema(SCHEMA).option("splitBytes", split)
            .option("required", "asin"))
    assert by_text(read.load(str(tmp_path)).collect()) == by_text(ROWS * 2)


def test_bad_lines_are_left_out_without_their_column(spark, tmp_path):
    register(spark)
    (tmp_path / "a.txt").write_text("\n".join(LINES))
    read = spark.read.format("dict_literals").schema("asin string").load(f"file:{tmp_path}/a.txt")
    assert by_text(read.collect()) == by_text([("A",), (None,), ("B",), ("Ç",)])
    with pytest.raises(Exception, match="cannot be"):
        spark.read.format("dict_literals").schema("asin array<int>").load(str(tmp_path)).collect()

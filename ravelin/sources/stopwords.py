"""Stop-word list reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.mentions import stop_word_set


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Distinct stop words (``word``) of a text file with one word per line.

    Lines are trimmed of white space (CRLF endings included) and blank lines
    dropped.  Spark's line reader removes a byte-order mark at the very start
    of the file; a mark stored inside a table's text is kept by
    :func:`ravelin.operators.mentions.stop_word_set`.
    """
    return stop_word_set(spark.read.text(path), "value")

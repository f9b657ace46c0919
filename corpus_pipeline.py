"""A training corpus from raw documents, in stages.

Every stage takes (spark, docs, data_dir) and returns the documents that go on,
with the columns of ``documents``; the last returns token ids and their text.
``run`` writes each stage's result to the shared folder and reads it for the
next, so that a stage is never repeated for a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ravelin.llm import bpe
from ravelin.llm.language import identify_language, language_samples
from ravelin.llm.line_quality import clean_lines
from ravelin.llm.mixing import mix_sources, repeat_rows
from ravelin.llm.near_dedup import near_duplicates
from ravelin.llm.queries import tokenizer_file, word_count
from ravelin.llm.storage import read, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that lose over half of their text with them."""
    return (clean_lines(docs.select(*COLUMNS)).filter("quality_kept")
            .withColumn("text", F.col("clean_text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*COLUMNS))


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language; documents in no clear language go."""
    docs = docs.select(*COLUMNS)
    found = identify_language(docs, language_samples(docs))
    return found.filter("lang_accepted").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Of rows with the same id and text one is kept.  Documents without an id are told
    apart by their text, and come after all others.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.select(*COLUMNS, F.coalesce(F.col("doc_id").cast("long"), by_text).alias("_key"))
    groups = near_duplicates(keyed, "_key")
    copies = groups.filter("doc != component").select(F.col("doc").alias("_key")).distinct()
    return (keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key", "text"])
            .select(*COLUMNS))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    sized = docs.select(*COLUMNS, word_count(F.col("text")).alias("n_words"))
    return repeat_rows(mix_sources(sized, "n_words")).select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.round_trip(docs.select("doc_id", "source", "text"),
                          tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality rules", quality_rules), ("language ID", language_id),
          ("MinHash near-dedup", near_dedup), ("mixing sources", source_mix),
          ("BPE encoding and decoding", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs

"""The operators applied to whole tables: functions of (spark, data_dir).

Each returns one row per row of its table (searches: per result), with ids,
counts and digests in place of texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import bpe
from .exact_dedup import exact_groups
from .interleave import stratified_shards
from .language import identify_language, language_samples
from .line_quality import clean_lines, measure
from .mixing import mix_sources
from .near_dedup import near_duplicates
from .storage import read
from .suffix_tree import score_texts
from .token_counts import count_tokens
from .topk_search import quantised, top_k
from .url_filter import judge_urls, rules_frame

TOKEN_LIMIT = 512  # tokens; longer texts are marked
#: Rules of (host, path, verdict) for web pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(parts: int, held: int) -> Column:
    """Whether a document belongs to fold ``held`` of ``parts``, by its id alone.
    Documents without an id belong to none."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(fold == held, F.lit(False))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings", "vec_id", "embedding").select(
        F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding")).alias("vector"))
    found = top_k(vectors, vectors.filter("id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read(spark, data_dir, "documents", "doc_id", "text").withColumn("held_out", in_fold(7, 2))
    return score_texts(docs, ~F.col("held_out"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = in_fold(4, 2)
    samples = language_samples(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"),
                             samples).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every document, and which are over the limit."""
    docs = read(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with equal row counts and mixtures of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents", "doc_id", "source", "text").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return stratified_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add n_tokens and the digests of ids (little-endian, 32 bits each) and decoded text."""
    for batch in batches:
        ids = batch.column("ids")
        values = ids.flatten().to_numpy().astype("<u4")
        counts = ids.value_lengths().to_numpy()
        ends = np.cumsum(counts)
        columns = {
            "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest()
                                    for a, b in zip([0, *ends[:-1]], ends)], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in
                                        batch.column("decoded").to_pylist()], pa.string())}
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns.values()],
                                         [*batch.schema.names, *columns])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return bpe.round_trip(docs, tokenizer_file("word_bpe_49k.json"), finish=digests,
                          fields="n_tokens long, ids_sha256 string, decoded_sha256 string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules allow."""
    pages = read(spark, data_dir, "pages", "page_id", "url")
    return judge_urls(pages, rules_frame(spark, PAGE_RULES)).drop("url")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mixture of 1.5 epochs takes."""
    docs = read(spark, data_dir, "documents", "doc_id", "source", "text").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def word_count(text: Column) -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"), shingle_words=2)
    return found.select(F.col("doc").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"),
                        F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    docs = read(spark, data_dir, "documents", "doc_id", "text").select("doc_id", spaced.alias("text"))
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of noise and repetition in every document, and which are kept."""
    docs = clean_lines(measure(read(spark, data_dir, "documents", "doc_id", "text")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", failed.alias("base_failed"),
                       (~failed & F.col("quality_kept")).alias("kept"), "lost")

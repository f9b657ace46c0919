"""The corpus pipeline: each stage's decisions, and the whole run."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from ravelin.llm.mixing import mix_sources
from ravelin.llm.queries import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
FOLDER = os.environ.get("TOKENIZER_DIR")


def table(spark, rows):
    """Documents of (text, lang, source), with ids from 0."""
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, (t, lang, source)
                                  in enumerate(rows)], SCHEMA)


def test_quality_rules_clean_texts_and_drop_what_is_mostly_noise(spark):
    good = "The first line is plain prose.\nAnd the second one is, too."
    docs = table(spark, [(f"Home | News | About\n{good}", "en", "a"), (good, None, None),
                         ("a### b%%% c*** d&&&", "en", "a"), (None, "en", "a"), ("", "en", "a")])
    found = pipeline.quality_rules(spark, docs, "")
    assert found.schema == docs.schema
    assert sorted(map(tuple, found.collect()), key=str) == [
        (0, good, "en", "a", len(good)), (1, good, None, None, len(good))]


def test_languages_are_set_and_texts_without_one_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(*pipeline.COLUMNS)
    # Labels are missing on a fifth of the rows; some rows have no letters.
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang")))
    letterless = unlabelled.limit(3).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit("12 34")})
    found = pipeline.language_id(spark, unlabelled.unionByName(letterless), "")
    assert found.columns == docs.columns and found.filter("doc_id < 0 or lang is null").isEmpty()
    right = found.filter("doc_id % 5 = 0").join(docs.select("doc_id", F.col("lang").alias("true")), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("true")).cast("int"))).first()[0] > 0.95
    assert found.count() > 0.95 * docs.count()


def test_sources_come_near_their_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(*pipeline.COLUMNS)
    mixed = pipeline.source_mix(spark, docs, "")
    taken = dict(mixed.groupBy("source").agg(F.sum(word_count(F.col("text")))).collect())
    longest = dict(docs.groupBy("source").agg(F.max(word_count(F.col("text")))).collect())
    targets = mix_sources(docs.withColumn("n", word_count(F.col("text"))), "n").select("source", "target").distinct()
    for source, target in targets.collect():
        assert abs(taken.get(source, 0) - target) <= longest[source]
    again = pipeline.source_mix(spark, docs.repartition(5), "")
    assert Counter(r.doc_id for r in again.collect()) == Counter(r.doc_id for r in mixed.collect())


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_whole_run(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    cleaned = {r.doc_id: r.text for r in pipeline.quality_rules(spark, docs, odd).collect()}
    found = {r.doc_id: r for r in pipeline.run(spark, odd).collect()}
    assert found and found.keys() <= cleaned.keys()
    assert len({tuple(r.ids) for r in found.values()}) == len(found)  # no copies under another id
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    for i, r in found.items():
        assert r.ids == library.encode(cleaned[i], add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)

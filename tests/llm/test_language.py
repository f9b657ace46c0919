"""Languages by compression: held-out accuracy, a plain version, and awkward texts."""

from __future__ import annotations

import re

import pytest
import zstandard
from pyspark.sql import functions as F

from ravelin.llm.language import UNKNOWN, identify_language, language_samples

from .rows import ODD_TEXTS, documents


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    samples = language_samples(docs.filter("doc_id % 4 != 2"))
    assert all(len(s) <= 64_000 for s in samples.values())
    found = identify_language(docs.filter("doc_id % 4 = 2"), samples)
    right = found.selectExpr("avg(int(lang_pred = lang)) a", "avg(int(lang_accepted)) k",
                             "min(score) low", "max(score) high").first()
    assert right.a > 0.96 and right.k > 0.97
    assert 0 <= right.low and right.high <= 1


@pytest.mark.parametrize("before", ["=" * 1_000 + "\n", "This notice stands before every single text. " * 25])
def test_what_all_texts_begin_with_does_not_matter(spark, sf001, before):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("text", F.concat(F.lit(before), "text"))
    found = identify_language(docs.filter("doc_id % 4 = 2"), language_samples(docs.filter("doc_id % 4 != 2")))
    right, unknown = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                               F.count_if((F.col("lang_pred") == UNKNOWN) & F.col("text").rlike("[a-z]"))).first()
    assert right > 0.95 and unknown == 0


def test_choice_equals_a_plain_comparison(spark, sf001):
    """Every text encoded with every dictionary by itself."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    samples = language_samples(docs)

    def size(text, sample):
        words = re.findall(r"[^\W\d_]+", text.lower())
        data = " ".join(w for i, w in enumerate(words) if not i or w != words[i - 1]).encode()
        total = 0
        for i in range(0, len(data), 256):
            shape = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=256, dict_size=len(sample), write_content_size=False, write_dict_id=False)
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            total += len(zstandard.ZstdCompressor(dict_data=known, compression_params=shape).compress(data[i:i + 256]))
        return total

    for row in identify_language(docs.filter("doc_id % 25 = 3"), samples).collect():
        if row.lang_pred != UNKNOWN:
            (best, lang), (second, _) = sorted((size(row.text, s), name) for name, s in samples.items())[:2]
            assert (row.lang_pred, row.score) == (lang, 1 - best / second)
            assert row.lang_accepted == (row.score >= 0.003)


def test_odd_texts_and_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    samples = language_samples(docs)
    df = documents(spark, ODD_TEXTS, score=["old"] * len(ODD_TEXTS))
    found = {r.doc_id: r for r in identify_language(df, samples).collect()}
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        worded = any(map(str.isalpha, text or ""))
        assert (found[i].lang_pred in samples) == worded
        assert worded or (found[i].lang_pred, found[i].lang_accepted) == (UNKNOWN, False)


def test_copies_of_one_text_do_not_fill_a_dictionary(spark):
    texts = ["red apples", "green pears", "blue plums", "ripe cherries"]
    df = documents(spark, texts * 150, lang=["en"] * 600)
    assert all(t.encode() in language_samples(df)["en"] for t in texts)


def test_without_labels_nothing_is_known(spark):
    df = documents(spark, ["some words"], lang=[None])
    assert language_samples(df) == {}
    assert identify_language(df, {}).first().lang_pred == UNKNOWN
    assert identify_language(df.limit(0), {"en": b"some words here"}).count() == 0

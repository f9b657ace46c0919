"""Token counts, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ravelin.llm import bpe, token_counts

from .rows import ODD_TEXTS, documents

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = [*ODD_TEXTS, "It's we'LL 'd don't", "<|endoftext|> a<|endoftext|>b <|startoftext|>",
         "İstanbul ΣΑΣ ﬁ é", "한국어 日本語 ١٢ ½", "👍🏽👨‍👩‍👧 ok", "a  b   c \n\n d ", "ab" * 3000]
SOME_TEXT = st.text(st.sampled_from("abetin' sd\n\t9é#Σ<|> "), max_size=80)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_counts_of_a_table(spark, odd):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    whole = library("byte_bpe_50k.json")
    expected = [len(e.ids) for e in whole.encode_batch([t or "" for t in texts],
                                                       add_special_tokens=False)]
    df = documents(spark, texts)
    for chunk_chars in (1 << 20, 100):
        found = token_counts.count_tokens(df, path, chunk_chars=chunk_chars).collect()
        assert [r.n_tokens for r in sorted(found)] == expected


def through_maps(model, text: str, size: int) -> int | None:
    """Tokens of ``text`` by the maps of its chunks; None if one lacks a state."""
    state, total = token_counts.digest(token_counts.START), 0
    for at in range(0, len(text), size):
        start = min(at, token_counts.BEFORE)
        part = text[at - start:at + size + token_counts.AFTER]
        found = {e: (s, n) for e, s, n in model.chunk_map(part, start, min(len(part), start + size))}
        if state not in found:
            return None
        state, tokens = found[state]
        total += tokens
    return total


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(SOME_TEXT, st.sampled_from(["<|endoftext|>", "'s", "'re", "  ", "''"])),
                max_size=12), st.integers(1, 40))
def test_chunk_maps_lead_through_the_whole(parts, size):
    model, text = token_counts.load(os.path.join(FOLDER, "byte_bpe_50k.json")), "".join(parts)
    assert through_maps(model, text, size) == model.count(text)


def test_chunks_of_one_long_word():
    model = token_counts.load(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rng = random.Random(3)
    words = ["a" * 9001, "=" * 9001, "-=" * 4001, " " * 9001 + "x", "abc" * 3001, "é" * 5001, "7" * 9001,
             "".join(rng.choices("etaoinshrdlu", k=9001)), "".join(rng.choices("的一是不", k=5001)),
             "'s" * 4001, "!" * 5000 + "'s" + "s" * 5000]
    for word in words:
        for size in (997, 2048):
            assert through_maps(model, word, size) == model.count(word), word[:20]


def test_a_chunk_entered_in_an_unknown_state_is_counted_again(spark, monkeypatch):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = spark.createDataFrame([("k", 0, [("s", "t", 2)]), ("k", 1, [("u", "v", 3)]),
                                  ("m", 0, [("s", "t", 2)]), ("m", 1, [("r", "s", 9), ("t", "v", 3)])],
                                 f"_text_key string, place int, map {token_counts.MAP}")
    found = token_counts.compose_neighbours(rows, 64).collect()
    assert {r._text_key: tuple(r.map[0]) for r in found} == {"k": ("s", None, None), "m": ("s", "v", 5)}
    lost = token_counts.chunk_counts
    monkeypatch.setattr(token_counts, "chunk_counts", lambda *args: lost(*args).withColumn(
        "_tokens", F.lit(None).cast("long")))
    texts = ["word " * 100, "ab" * 300]
    counted = token_counts.count_tokens(documents(spark, texts), path, chunk_chars=100)
    assert [r.n_tokens for r in sorted(counted.collect())] == [
        len(library("byte_bpe_50k.json").encode(t).ids) for t in texts]


def test_ids_and_decoded_texts_of_a_table(spark, odd):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    model = library("word_bpe_49k.json")
    expected = [e.ids for e in model.encode_batch([t or "" for t in texts],
                                                  add_special_tokens=False)]
    found = sorted(bpe.decode(bpe.encode(documents(spark, texts), path), path).collect())
    assert [r.ids for r in found] == expected
    assert [r.decoded for r in found] == [
        model.decode(ids, skip_special_tokens=False) for ids in expected]
    both = sorted(bpe.round_trip(documents(spark, texts), path).collect())
    assert [(r.ids, r.decoded) for r in both] == [(r.ids, r.decoded) for r in found]


@settings(max_examples=200, deadline=None)
@given(SOME_TEXT)
def test_any_text_is_encoded_alike(text):
    model = bpe.load(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert model.encode(text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_empty_tables(spark):
    empty = documents(spark, ["a"]).limit(0)
    assert token_counts.count_tokens(empty, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert bpe.encode(empty, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0


LIBRARY = library("word_bpe_49k.json") if FOLDER else None

"""The queries over whole tables against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from ravelin.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def held(doc_id: int | None, parts: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == 2


def test_shards(spark, odd, texts):
    found = queries.document_shards(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (
            len(data) + 1, zlib.crc32(data), "rows", None)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))


def test_quality(spark, odd, texts):
    found = queries.document_quality(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        words = WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = Counter(x for x in texts[r.doc_id].split("\n") if WORD.search(x))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])),
            sum(n - 1 for n in lines.values()), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_copies(spark, odd, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, text in plain.items():
        groups.setdefault(text, []).append(i)
    assert sorted(map(tuple, queries.document_copies(spark, odd).collect())) == sorted(
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in plain.items())


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_tokens(spark, odd, texts):
    bytes_, words = (Tokenizer.from_file(os.path.join(FOLDER, f"{n}.json"))
                     for n in ("byte_bpe_50k", "word_bpe_49k"))
    for r in queries.document_token_counts(spark, odd).collect():
        n = len(bytes_.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 512)
    for r in queries.document_tokens(spark, odd).collect():
        ids = words.encode(texts[r.doc_id], add_special_tokens=False).ids
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        text = words.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_folds(spark, odd, texts):
    labels = {r.doc_id: r for r in queries.document_language(spark, odd).collect()}
    assert labels.keys() == texts.keys()
    for i, r in labels.items():
        assert r.held_out == held(i, 4) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i]))

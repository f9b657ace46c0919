from __future__ import annotations

import random

import pyarrow as pa
import pytest

from corpus_pipeline import near_dedup
from ravelin.llm.components import connected_components
from ravelin.llm.hashing import shingle_sets, words
from ravelin.llm.near_dedup import near_duplicates

from .rows import ODD_TEXTS, documents, near_copies


def shingles(text, size):
    own = (text or "").encode().lower().split()
    if not own:
        return frozenset()
    return frozenset(tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1)))


def smallest(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, size):
    rng = random.Random(size)
    texts = [*ODD_TEXTS, *near_copies(rng, 12, 25), *near_copies(rng, 6, 8, 12)]
    texts += rng.sample(texts, 30)
    rng.shuffle(texts)
    sets = [shingles(t, size) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and 100 * len(a & b) >= 80 * len(a | b)]
    found = sorted(near_duplicates(documents(spark, texts), shingle_words=size).collect())
    assert [(r.doc, r.n_shingles) for r in found] == [(i, len(s)) for i, s in enumerate(sets)]
    assert [r.component for r in found] == smallest(len(texts), links)


def test_null_repeated_and_no_ids(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "x y z"),
                                (7, "x y z")], "doc_id long, text string")
    found = sorted((r.doc or -1, r.component or -1) for r in near_duplicates(df).collect())
    assert found == [(-1, -1), (-1, -1), (4, 4), (4, 4), (7, 4)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_one_of_repeated_rows_and_of_copies_without_an_id_is_kept(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "d e f"), (None, "d e f"), (None, "g h i"),
            (None, "g h i"), (3, "x y z"), (3, "other words here")]
    df = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                               "doc_id long, text string, lang string, source string, n_chars long")
    found = sorted((r.doc_id or 0, r.text) for r in near_dedup(spark, df, "").collect())
    assert found == [(0, "g h i"), (1, "a b c"), (2, "d e f"), (3, "other words here"), (3, "x y z")]


def test_components_of_random_graphs_and_a_long_chain(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(300, 340)] + [(350, 350), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(df).collect()}
    expected = smallest(360, [l for l in links if None not in l])
    assert all(found.get(i, i) == expected[i] for i in range(360))


def test_hashes_tell_words_apart_wherever_they_stand():
    texts = pa.array([None, "Aa b\tAA", "", "b  aa", "a" * 600_000 + " b " + "a" * 600_000, "é É"])
    found = words(texts[1:])
    own = [found.hashes[a:b].tolist() for a, b in zip(found.offsets, found.offsets[1:])]
    assert [len(h) for h in own] == [3, 0, 2, 3, 2]
    assert own[0] == [own[2][1], own[2][0], own[2][1]]
    assert own[3][0] == own[3][2] and own[3][1] == own[2][0] and own[4][0] != own[4][1]
    assert [len(s) for s in shingle_sets(texts, 2)] == [0, 2, 0, 1, 2, 1]

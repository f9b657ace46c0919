"""The prefix trie against one built from whole conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ravelin.llm import prefix_trie as module
from ravelin.llm.prefix_trie import prefix_trie

KIND = "conv_id long, turn long, role string, text string"


def expected(conversations):
    members, longer = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                longer[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in longer[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in longer[node])
        ends = [c for c in sorted(members[node]) if len(conversations[c]) == len(node)]
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                    len(members[node]), len(longer[node]), leaves[node], saved[node], len(ends),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(conversations, rng):
    """Made-up turns in random order."""
    rows = [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("stretch", [4_096, 2])  # running totals within one task, and over many
def test_trie_equals_one_of_whole_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    rng = random.Random(stretch)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "a b", "a b c")]
    conversations = {}
    for conv in rng.sample(range(-500, 20_000), 150):
        known = rng.choice(list(conversations.values())) if conversations and rng.random() < 0.8 else []
        conversations[conv] = known[:rng.randint(0, len(known))] + rng.choices(turns, k=rng.choice([0, 0, 1, 3, 9]))
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows_of(conversations, rng), KIND), everyone)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(conversations)


def test_many_copies_and_one_long_conversation(spark):
    rng = random.Random(1)
    long = [("user", f"word {i}") for i in range(600)]
    conversations = {i: long[:3] for i in range(5_000)} | {9_000: long, 9_001: long[:300] + [("user", "x")]}
    found = prefix_trie(spark.createDataFrame(rows_of(conversations, rng), KIND))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(conversations)


def test_nulls_repeats_and_clashing_names(spark):
    rows = [(1, None, None, "first", 0), (1, 2, "user", None, 0), (2, 5, "", "first", 0), (2, 6, "user", "", 0),
            (None, 1, "user", "of nobody", 0), (3, 1, "user", "again", 0), (3, 1, "user", "again", 0)]
    found = prefix_trie(spark.createDataFrame(rows, KIND + ", depth long"))
    assert sorted(map(tuple, found.collect()), key=repr) == expected({
        1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "again")] * 2})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], KIND)).collect() == []

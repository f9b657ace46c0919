"""Rows that the tests build: texts with awkward values, and groups of near copies."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t ", "word", "a b", "\x0b\x0c", "!!! ???", "ÄÖ ß", "A a A a " * 40,
             "no break", "\n".join(["same line here"] * 5), "x" * 5000, "1 2 3 4"]


def prose(rng: random.Random, words: int) -> str:
    """Invented prose of syllables, in sentences."""
    syllables = "the of and tion er ing ble st ou an re hea th ly".split()
    out = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(out))


def near_copies(rng: random.Random, groups: int, copies: int, words: int = 60) -> list[str]:
    """Chains of texts that each differ in a few words from the one before."""
    out = []
    for _ in range(groups):
        text = prose(rng, words).split()
        for _ in range(copies):
            out.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = prose(rng, 1)
    return out


def documents(spark, texts, **columns):
    """A documents table of ``texts`` with ids from 0 and further columns."""
    rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")

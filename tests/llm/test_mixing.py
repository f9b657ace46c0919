from __future__ import annotations

import random

from ravelin.llm.mixing import mix_sources, repeat_rows

from .rows import documents


def targets_of(sizes, epochs=1.5, cap=2):
    """Deal the total by weight, again and again, holding sources at their caps."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    held, left = {}, epochs * sum(sizes.values())
    while True:
        free = [s for s in order if s not in held]
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > cap * sizes[s]]
        if not over:
            return held | share
        for s in over:
            held[s] = cap * sizes[s]
            left -= held[s]


def test_targets_and_taken_sizes(spark):
    rng = random.Random(6)
    sources = [rng.choice(["a", "b", "c", "d", "é", None]) for _ in range(3000)]
    sizes = [int(rng.paretovariate(1.1) * 20) % 20_000 for _ in sources]
    df = documents(spark, ["t"] * 3000, source=sources, size=list(map(str, sizes)))
    rows = mix_sources(df, "size").collect()
    totals = {s: sum(n for n, t in zip(sizes, sources) if t == s) for s in set(sources)}
    expected = targets_of(totals)
    assert len(rows) == 3000
    for source, total in totals.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {total}
        assert abs(own[0].target - expected[source]) < 1e-6 * total
        taken = sum(int(r.size) * r.copies for r in own)
        assert abs(taken - expected[source]) < 0.02 * total
        assert {r.copies for r in own} <= {0, 1, 2}
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(df, "size").collect()))
    mixed = repeat_rows(mix_sources(df, "size"))
    assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in rows)


def test_empty_sources_and_tables(spark):
    df = documents(spark, ["t"] * 4, source=["a", "b", None, None], size=["0", None, "7", "7"])
    rows = {r.doc_id: r for r in mix_sources(df, "size").collect()}
    assert len(rows) == 4 and rows[0].target == 0 and rows[2].target == 21
    assert mix_sources(df.limit(0), "size").count() == 0

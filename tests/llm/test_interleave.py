from __future__ import annotations

from collections import Counter, defaultdict

from ravelin.llm.interleave import stratified_shards

from .rows import documents


def test_every_shard_repeats_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 240 + [None] * 55 + ["tiny"] * 5
    df = documents(spark, ["t"] * 1000, source=sources, slot=["old"] * 1000)
    rows = stratified_shards(df, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    places = defaultdict(list)
    mixture = defaultdict(Counter)
    for r in rows:
        places[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert sorted(places) == list(range(8))
    for shard, slots in places.items():
        assert sorted(slots) == list(range(125))
        for source, n in Counter(sources).items():
            assert abs(mixture[shard][source] - n / 8) <= 2
    again = stratified_shards(df, 8).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_few_repeated_and_no_rows(spark):
    df = documents(spark, ["t"] * 3, source=["a", "a", None])
    assert sorted((r.shard, r.slot) for r in stratified_shards(df, 5).collect()) == [
        (0, 0), (1, 0), (3, 0)]
    twice = df.filter("doc_id = 0").union(df.filter("doc_id = 0"))
    assert sorted((r.shard, r.slot) for r in stratified_shards(twice, 1).collect()) == [
        (0, 0), (0, 1)]
    assert stratified_shards(df.limit(0), 4).count() == 0

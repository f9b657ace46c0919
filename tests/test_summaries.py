"""Mergeable summaries: frequent values and daily audiences against exact counts."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from ravelin.operators.audience import audience_between, daily_summaries, trailing_audience
from ravelin.operators.heavy_hitters import Summary, frequent_values, summarise
from ravelin.plans import history
from ravelin.plans.mentions import stop_word_set


def _check_bounds(rows, exact, n, share):
    listed = {r[0]: r[1:] for r in rows}
    assert len(listed) == len(rows)
    assert {v for v, c in exact.items() if c > n * share} <= set(listed)
    for value, (low, high) in listed.items():
        assert low <= exact[value] <= high and high > n * share and high - low <= n * share


def test_counts_lie_inside_their_bounds(spark):
    rng = random.Random(8)
    values = [f"v{int(rng.paretovariate(0.6))}" for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "name string").repartition(9)
    summary = summarise(df, "name", 200)
    _check_bounds([tuple(r) for r in frequent_values(summary, 0.01).collect()], Counter(values), len(values), 0.01)
    assert frequent_values(summarise(df.limit(0), "name", 200), 0.01).count() == 0


def test_summaries_merge_in_any_order():
    rng = random.Random(9)
    portions = [Counter(str(int(rng.paretovariate(0.5))) for _ in range(500)) for _ in range(40)]
    exact = sum(portions, Counter())
    for _ in range(5):
        rng.shuffle(portions)
        parts = []
        for portion in portions:
            part = Summary(50)
            part.merge(list(portion), list(portion.values()), 0, portion.total())
            parts.append(part)
        while len(parts) > 1:  # pairs in random order: every shape of merging
            a, b = parts.pop(rng.randrange(len(parts))), parts.pop(rng.randrange(len(parts)))
            a.merge(list(b.counts), list(b.counts.values()), b.taken, b.n)
            parts.append(a)
        (total,) = parts
        assert len(total.counts) <= 50 and total.n == 20_000 and total.taken <= total.n / 51
        assert all(total.counts.get(v, 0) <= c <= total.counts.get(v, 0) + total.taken for v, c in exact.items())


def test_full_names_of_archive_and_feed(spark, sf001):
    stops = {r.word for r in stop_word_set(spark, sf001).collect()}
    word = re.compile(r"(?<![^\W])[А-ЯЁ][а-яё]+(?![^\W])")
    exact = Counter()
    for (text,) in history.message_history(spark, sf001).select("message").collect():
        found = list(word.finditer(text))
        for a, b in zip(found, found[1:]):
            between = text[a.end():b.start()]
            if between and not between.strip(" ") and not {a[0].lower(), b[0].lower()} & stops:
                exact[" ".join(re.sub("[аеёиоуыэюяй]+$", "", w[0], flags=re.I) for w in (a, b))] += 1
    rows = [tuple(r) for r in history.frequent_full_names(spark, sf001).collect()]
    assert rows
    _check_bounds(rows, exact, exact.total(), 0.001)


def test_audience_of_any_range_of_days(spark):
    rng = random.Random(3)
    start = dt.date(2026, 1, 1)
    rows = [(rng.randint(0, 3_000), rng.randint(0, 400), rng.choice([1.0, None, 4.5]),
             20_454 * 86_400 + rng.choice([d for d in range(60) if d % 7]) * 86_400 + rng.randrange(86_400))
            for _ in range(20_000)]
    events = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    days = defaultdict(list)
    for user, movie, rating, at in rows:
        if rating is not None:
            days[start + dt.timedelta(at // 86_400 - 20_454)].append((user, movie))

    def close(found, first, last):
        held = [p for day, pairs in days.items() if first <= day <= last for p in pairs]
        assert found.n_ratings == len(held)
        for estimate, exact in ((found.users, len({u for u, _ in held})), (found.movies, len({m for _, m in held}))):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)

    summaries = daily_summaries(events).persist()
    trailing = trailing_audience(summaries, 30).collect()
    assert {r.day for r in trailing} == set(days)
    for row in trailing:
        close(row, row.day - dt.timedelta(29), row.day)
    close(audience_between(summaries, "2026-01-10", "2026-02-20").first(), dt.date(2026, 1, 10), dt.date(2026, 2, 20))
    twice = trailing_audience(daily_summaries(events.unionByName(events)), 30).collect()
    assert {(r.day, 2 * r.n_ratings, r.users) for r in trailing} == {(r.day, r.n_ratings, r.users) for r in twice}

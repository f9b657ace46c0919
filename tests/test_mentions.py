"""Message decoding, proper-noun extraction, stemming and windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ravelin.operators import mentions as ops
from ravelin.plans import mentions as plans
from ravelin.plans import mentions_sql

from .conftest import duck, rows_of, sql_rows


def _words(spark, texts, stop=("это",)):
    msgs = spark.createDataFrame(
        [(i, dt.datetime(2026, 2, 3, 10, 0), t) for i, t in enumerate(texts)],
        "record_offset bigint, arrival_time timestamp, message string")
    stops = spark.createDataFrame([(w,) for w in stop], "word string")
    occ = ops.proper_noun_occurrences(msgs, stops)
    out = {}
    for r in occ.orderBy("record_offset", "position").collect():
        out.setdefault(r.record_offset, []).append(r.word)
    return [out.get(i, []) for i in range(len(texts))]


def test_proper_noun_goldens(spark):
    got = _words(spark, [
        "Это Москва, Москве и России",
        "⚡️Москва",
        "Санкт-Петербург",
        "Сергей Игорь Ёлка",
        "ТАСС МакДак Москва24 Я",
        "Ая",
        "Привет_Мир Word Москва",
    ])
    assert got == [
        ["Москв", "Москв", "Росс"],
        ["Москв"],
        ["Санкт", "Петербург"],
        ["Серг", "Игорь", "Ёлк"],
        [],
        [""],
        ["Москв"],
    ]


def test_positions_skip_stop_words(spark):
    msgs = spark.createDataFrame([(7, dt.datetime(2026, 2, 3), "Это Вера и Это Нина")],
                                 "record_offset bigint, arrival_time timestamp, message string")
    stops = spark.createDataFrame([("это",)], "word string")
    rows = ops.proper_noun_occurrences(msgs, stops).orderBy("position").collect()
    assert [(r.position, r.word) for r in rows] == [(1, "Вер"), (2, "Нин")]


def test_decode_rejects(spark):
    values = ["not json", "{}", "[]", '{"message": null}', '{"message": ""}', "",
              '{"message": [1]}', '{"message": {"a": 1}}', '{"a": 1', "null",
              '{"message": "ok", "extra": 1}', '{"message": 42}']
    df = spark.createDataFrame([(i, dt.datetime(2026, 2, 3), v) for i, v in enumerate(values)],
                               "record_offset bigint, arrival_time timestamp, value string")
    decoded = ops.decode_feed(df)
    ok = {r.record_offset: r.message for r in ops.valid_messages(decoded).collect()}
    assert ok == {10: "ok", 11: "42"}
    assert ops.rejected_records(decoded).count() == len(values) - 2


def test_many_stop_words(spark):
    stop = ["это", *(f"слово{i}" for i in range(120_000))]
    assert _words(spark, ["Это Вера"], stop) == [["Вер"]]


def test_numbers_keep_their_text_and_the_last_of_equal_keys_counts(spark):
    values = {'{"message": 1.50, "b": 1.5}': "1.50", '{"message":1e3}': "1e3", '{"message": 1.0}': "1.0",
              '{"a": {"message": 5}, "message": 7.0}': "7.0", '{"message": "x", "message": "y"}': "y",
              '{"channel": "\\"message\\": 2.0", "message": 2.00}': "2.00", '{"message": true}': "true"}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.message for r in ops.decode_feed(df).collect()}
    assert got == values


def test_stop_word_file(spark):
    # A made-up CRLF stop-word file with a byte-order mark and padding.
    lines = ["﻿том\r", " это\r", "\tэто \r", "   \r", "да\r", ""]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    words = sorted(r.word for r in ops.stop_word_set(df).collect())
    assert words == sorted(["﻿том", "это", "да"])


def test_window_case(spark):
    times = [dt.datetime(2026, 2, 3, 10, 0, 10), dt.datetime(2026, 2, 3, 10, 0, 50),
             dt.datetime(2026, 2, 3, 10, 29, 30)]
    occ = spark.createDataFrame([(i, 1, t, "Слов") for i, t in enumerate(times)],
                                "record_offset bigint, position int, arrival_time timestamp, "
                                "word string")
    got = {r.window_end: r["count"] for r in ops.sliding_counts(occ).collect()}
    base = dt.datetime(2026, 2, 3, 10, 0)
    expected = {}
    for m in range(1, 60):
        c = 2 if m < 30 else 3 if m == 30 else 1
        expected[base + dt.timedelta(minutes=m)] = c
    assert got == expected
    hourly = ops.tumbling_counts(occ).collect()
    assert [(r.window_end, r["count"]) for r in hourly] == [(dt.datetime(2026, 2, 3, 11), 3)]
    top = ops.latest_window_top(occ, 10).collect()
    assert [(r.rank, r.word, r["count"], r.window_end) for r in top] == [
        (1, "Слов", 3, dt.datetime(2026, 2, 3, 10, 30))]


def test_ranked_windows_are_consecutive(spark, sf001):
    ranked = plans.mentions_window_ranked(spark, sf001)
    bad = (ranked.groupBy("window_end")
           .agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.min("rank").alias("lo"))
           .where((F.col("n") != F.col("m")) | (F.col("lo") != 1)))
    assert bad.count() == 0


def test_tumbling_sums_to_occurrences(spark, sf001):
    total = plans.mentions_tumbling_hourly(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == plans.proper_noun_occurrences(spark, sf001).count()


@pytest.mark.parametrize("name, sql", [
    ("messages_decode", mentions_sql.MESSAGES_DECODE_SQL),
    ("feed_rejects", mentions_sql.FEED_REJECTS_SQL),
    ("stop_word_set", mentions_sql.STOP_WORD_SET_SQL),
    ("proper_noun_occurrences", mentions_sql.PROPER_NOUN_OCCURRENCES_SQL),
    ("proper_noun_counts", mentions_sql.PROPER_NOUN_COUNTS_SQL),
    ("mentions_sliding", mentions_sql.MENTIONS_SLIDING_SQL),
    ("mentions_window_ranked", mentions_sql.MENTIONS_WINDOW_RANKED_SQL),
    ("mentions_tumbling_hourly", mentions_sql.MENTIONS_TUMBLING_HOURLY_SQL),
    ("mentions_latest_top10", mentions_sql.MENTIONS_LATEST_TOP10_SQL),
    ("mentions_sliding_by_channel", mentions_sql.MENTIONS_SLIDING_BY_CHANNEL_SQL),
    ("mentions_trending", mentions_sql.MENTIONS_TRENDING_SQL),
])
def test_against_sql(spark, odd, name, sql):
    assert rows_of(getattr(plans, name)(spark, odd)) == sql_rows(duck(odd), sql)


def test_snapshots_written_in_rank_order(spark, tmp_path):
    counts = spark.createDataFrame(
        [(dt.datetime(2026, 2, 3, 10, 1), "Бор", 2), (dt.datetime(2026, 2, 3, 10, 1), "Ан", 2),
         (dt.datetime(2026, 2, 3, 10, 1), "", 5), (dt.datetime(2026, 2, 3, 10, 2), "Ан", 1)],
        "window_end timestamp, word string, count bigint")
    lines = ops.snapshot_lines(ops.rank_in_window(counts))
    out = str(tmp_path / "snap")
    ops.write_snapshots(lines, out)
    ops.write_snapshots(lines, out)  # a rerun replaces, never appends
    epoch = int(dt.datetime(2026, 2, 3, 10, 1, tzinfo=dt.timezone.utc).timestamp())
    folder = tmp_path / "snap" / f"window_epoch={epoch}"
    text = "".join(p.read_text() for p in sorted(folder.glob("part-*")))
    assert text.splitlines() == [", 5", "Ан, 2", "Бор, 2"]
    back = ops.read_snapshots(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))


def test_channel_counts_sum_to_totals(spark, sf001):
    by_channel = plans.mentions_sliding_by_channel(spark, sf001)
    summed = by_channel.groupBy("window_end", "word").agg(F.sum("count").alias("count"))
    assert rows_of(summed) == rows_of(plans.mentions_sliding(spark, sf001))


def test_trending_compares_with_an_hour_earlier(spark):
    base = dt.datetime(2026, 2, 3, 12, 0)
    rows = []
    # Latest window [12:30, 13:00): Ан x3, Бор x2, Вит x1; [11:30, 12:00): Ан x1, Вит x4.
    for word, n, minute in [("Ан", 3, 59), ("Бор", 2, 40), ("Вит", 1, 45),
                            ("Ан", 1, -20), ("Вит", 4, -15), ("Гор", 5, -70)]:
        for i in range(n):
            rows.append((len(rows), 1, base + dt.timedelta(minutes=minute, seconds=i), word))
    occ = spark.createDataFrame(rows, "record_offset bigint, position int, "
                                      "arrival_time timestamp, word string")
    got = [(r.rank, r.word, r["count"], r.previous_count, r.rise)
           for r in ops.trending(occ, 10).orderBy("rank").collect()]
    assert got == [(1, "Ан", 3, 1, 2), (2, "Бор", 2, 0, 2), (3, "Вит", 1, 4, -3)]


def test_windows_are_made_once_and_not_grouped(spark):
    """Sparse, dense and repeated minutes; each window is made by its newest minute."""
    minutes = [*range(100, 140), 150, 181, 182, 182, 300]
    df = spark.createDataFrame([(m, None if m % 2 else "c", "w", m % 5 + 1) for m in minutes],
                               "minute bigint, channel string, word string, count bigint")
    for slide in (1, 10):
        made = ops.expand_to_windows(df, 30, slide, by=("channel",))
        want = {}
        for m in minutes:
            for end in range(m + 1, m + 31):
                if end % slide == 0:
                    key = (end * 60, None if m % 2 else "c")
                    want[key] = want.get(key, 0) + m % 5 + 1
        rows = made.selectExpr("unix_seconds(window_end) e", "channel", "count").collect()
        assert len(rows) == len(want) and {(r.e, r.channel): r["count"] for r in rows} == want
        assert "Aggregate(" not in made._jdf.queryExecution().executedPlan().toString()

"""Exact round trips: Python literals through the parser, envelopes through
encode and decode."""

from __future__ import annotations

import datetime as dt

from hypothesis import  strategies as st

from ravelin.functions.envelopes import encode_envelope, with_decoded_envelope, utc_text

text = st.text(st.characters(exclude_categories=("Cs",)), max_size=30)


def test_envelopes_decode_to_what_was_encoded(spark):
    # Made-up posts, including quotes, backslashes, control characters,
    # U+2028, emoji, empty and null text.
    posts = [
        (1, "Канал", 5, 'Он сказал: "Привет" \\ tab\tnl\nls  ⚡️', dt.datetime(2026, 1, 2, 3, 4, 5)),
        (2, None, None, None, dt.datetime(2025, 6, 1)),
        (3, "c", 9007199254740993, "", dt.datetime(2025, 12, 31, 23, 59, 59)),
        (4, "d", 1, "x" * 5000, dt.datetime(2026, 2, 1)),
    ]
    df = spark.createDataFrame(posts, "post_id bigint, channel string, sender_id bigint, "
                                      "message string, posted_at timestamp")
    enc = df.select("post_id", "channel", "sender_id", "message", "posted_at",
                    encode_envelope("channel", "sender_id", "message", "posted_at")
                    .alias("value"))
    dec = with_decoded_envelope(enc, "value").collect()
    for row in dec:
        assert row["channel"] == {1: "Канал", 2: "Unknown", 3: "c", 4: "d"}[row.post_id]
        assert row["sender_id"] == {1: 5, 2: None, 3: 9007199254740993, 4: 1}[row.post_id]
        assert row["message"] == {1: posts[0][3], 2: None, 3: "", 4: "x" * 5000}[row.post_id]
        assert row["date"] == row["posted_at"]
        assert row["valid"] == (row.post_id in (1, 4))


def test_backfill_order_and_channel_filter(spark):
    from ravelin.operators.messages import replay_order
    # Made-up archive: one busy channel, one quiet one, a null channel, a copy.
    posts = [(i, "busy", 1, f"m{i}", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=(i * 7) % 50))
             for i in range(60)]
    posts += [(100, "quiet", 2, "q", dt.datetime(2025, 12, 1)), (101, None, None, None,
              dt.datetime(2025, 11, 1)), (5, "busy", 1, "m5", posts[5][4])]
    df = spark.createDataFrame(posts, "post_id bigint, channel string, sender_id bigint, "
                                      "message string, posted_at timestamp")
    got = replay_order(df).collect()
    busy = sorted((r for r in got if r.channel == "busy"), key=lambda r: r.seq)
    assert [r.seq for r in busy] == list(range(1, 62))
    times = {p[0]: p[4] for p in posts}
    assert [(times[r.post_id], r.post_id) for r in busy] == sorted(
        (times[r.post_id], r.post_id) for r in busy)
    assert {r.channel for r in got} == {"busy", "quiet", "Unknown"}
    only = replay_order(df, ["quiet"]).collect()
    assert [(r.channel, r.seq, r.post_id) for r in only] == [("quiet", 1, 100)]


def test_only_one_whole_json_object_is_a_message(spark):
    good = ['{"message":"a"}', ' {"message":"a"}\n', '{"message":"a","date":"10:49"}']
    bad = ['{"message":"a"} {"b":1}', '{"message":"a"}}', '{"message":"a"},{"b":1}', '["a"]', "",
           '{"message":"a"', "null", None]
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    found = with_decoded_envelope(df, "value").collect()
    assert [r.valid for r in found] == [True] * len(good) + [False] * len(bad)
    assert all(r.date is None for r in found)


def test_times_are_written_in_utc_across_a_clock_change(spark):
    seconds = [1772937000, 1772940600, 0, -1]  # 2:30 and 3:30 UTC on 8 March 2026, the epoch
    df = spark.createDataFrame([(s,) for s in seconds], "s long").selectExpr("timestamp_seconds(s) t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [r[0] for r in df.select(utc_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2026-03-08 02:30:00+00:00", "2026-03-08 03:30:00+00:00",
                     "1970-01-01 00:00:00+00:00", "1969-12-31 23:59:59+00:00"]


def test_repeated_keys_decode_in_any_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = spark.createDataFrame([('{"message": "one", "message": "two"}',)], "value string")
    assert [r.message for r in with_decoded_envelope(df).where("valid").collect()] == ["two"]

"""Streaming jobs: several micro-batches, stop and restart, equal to batch."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ravelin.operators import mentions as ops
from ravelin.plans import mentions as batch
from ravelin.plans import messages as batch_messages
from ravelin.plans import streams
from ravelin.streaming import mentions as mstream
from ravelin.streaming.ingest import read_messages, read_quarantine, start_feed_ingest
from ravelin.streaming.publish import start_publish
from ravelin.streaming.sources import table_feed

from .conftest import rows_of


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _split_table(src_dir: str, name: str, dst_dir: str, parts: int, order: str) -> list[str]:
    """Write ``name`` as ``parts`` files in ``order``; return their paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(tmp_path, src, name, order, parts=3):
    """Files land in ``staging`` and are released into ``feed`` one by one."""
    staging, feed = tmp_path / "staging", tmp_path / "feed"
    staging.mkdir()
    feed.mkdir()
    files = _split_table(src, name, str(staging), parts, order)
    return [lambda f=f: os.replace(f, feed / os.path.basename(f)) for f in files], str(feed)


def test_ingest_resumes_exactly_once(spark, sf0001, tmp_path):
    release, feed_dir = _stage(tmp_path, sf0001, "feed_records", "record_offset")
    landed = str(tmp_path / "landed")

    def run():
        q = start_feed_ingest(table_feed(spark, feed_dir, max_files_per_trigger=1), landed,
                              str(tmp_path / "ckpt"))
        q.awaitTermination()

    release[0]()
    release[1]()
    run()
    release[2]()
    run()  # restart: only the new file is read
    _forget_last_commit(tmp_path / "ckpt")
    run()  # the last batch runs again
    assert rows_of(read_messages(spark, landed)) == rows_of(batch.messages_decode(spark, sf0001))
    assert rows_of(read_quarantine(spark, landed)) == rows_of(batch.feed_rejects(spark, sf0001))


def _forget_last_commit(checkpoint) -> None:
    """As after a failure between a batch's output and its commit: a restart runs it again."""
    commits = checkpoint / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if (commits / name).exists():
            os.remove(commits / name)


@pytest.mark.parametrize("time_col", ["arrival_time", "date"])
def test_sliding_stream_equals_batch(spark, sf0001, tmp_path, time_col):
    """Three batches, a stop and restart before the last, which then runs once more."""
    release, feed_dir = _stage(tmp_path, sf0001, "feed_records", "record_offset")
    paths = mstream.MentionStreamPaths(minutes=str(tmp_path / "minutes"),
                                       checkpoint=str(tmp_path / "ckpt"),
                                       sliding=str(tmp_path / "sliding"),
                                       snapshots=(str(tmp_path / "snap")
                                                  if time_col == "arrival_time" else None))
    stops = batch.stop_word_set(spark, sf0001)

    def run():
        q = mstream.start_mention_stream(
            spark, table_feed(spark, feed_dir, max_files_per_trigger=1), stops, paths, time_col)
        q.awaitTermination()

    release[0]()
    release[1]()
    run()
    release[2]()
    run()
    _forget_last_commit(tmp_path / "ckpt")
    run()
    assert any((tmp_path / "ckpt" / "state").iterdir())  # counts are in Spark's state store
    occ = ops.proper_noun_occurrences(batch.messages_decode(spark, sf0001), stops, time_col)
    assert rows_of(mstream.minute_totals(spark, paths.minutes).drop("day")) == rows_of(
        ops.minute_counts(occ, time_col))
    expected = ops.sliding_counts(occ, time_col)
    assert rows_of(mstream.read_sliding(spark, paths.sliding)) == rows_of(expected)
    if time_col == "arrival_time":
        lines = ops.snapshot_lines(ops.rank_in_window(expected))
        assert rows_of(ops.read_snapshots(spark, paths.snapshots)) == rows_of(lines)
        top = mstream.latest_top(spark, paths.minutes)
        assert rows_of(top) == rows_of(batch.mentions_latest_top10(spark, sf0001))


def _post(offset, arrival, text):
    """A made-up feed record."""
    return {"record_offset": offset, "kafka_partition": 0, "arrival_time": dt.datetime.fromisoformat(arrival),
            "value": json.dumps({"channel": "c", "sender_id": 1, "message": text, "date": None})}


@pytest.mark.parametrize("forget_after, late", [(None, 2), ("1 hour", 1)])
def test_late_record_joins_its_windows(spark, tmp_path, forget_after, late):
    """A word a day late raises the count of its old minute, unless the stream may forget it."""
    files = [[_post(0, "2026-02-03T10:00:10", "Москва")], [_post(1, "2026-02-04T12:00:00", "Казань")],
             [_post(2, "2026-02-03T10:00:50", "Москва")]]
    paths = mstream.MentionStreamPaths(str(tmp_path / "minutes"), str(tmp_path / "ckpt"), str(tmp_path / "sliding"))
    stops = spark.createDataFrame([("это",)], "word string")
    (tmp_path / "feed").mkdir()
    for i, rows in enumerate(files):
        table = pa.Table.from_pylist(rows).cast(pa.schema([
            ("record_offset", pa.int64()), ("kafka_partition", pa.int32()),
            ("arrival_time", pa.timestamp("us", "UTC")), ("value", pa.string())]))
        pq.write_table(table, str(tmp_path / "feed" / f"feed_records-{i}.parquet"))
        q = mstream.start_mention_stream(spark, table_feed(spark, str(tmp_path / "feed")), stops, paths,
                                         forget_after=forget_after)
        q.awaitTermination()
    found = mstream.read_sliding(spark, paths.sliding).where("word = 'Москв'")
    assert [r["count"] for r in found.collect()] == [late] * 30


def test_publish_resumes_without_duplicates(spark, sf0001, tmp_path):
    release, feed_dir = _stage(tmp_path, sf0001, "channel_posts", "post_id", parts=2)
    for r in release:
        r()
        q = start_publish(table_feed(spark, feed_dir, "channel_posts"), str(tmp_path / "ckpt"),
                          "parquet", sink_path=str(tmp_path / "topic"))
        q.awaitTermination()
    published = spark.read.schema("post_id bigint, value string").parquet(str(tmp_path / "topic"))
    assert rows_of(published) == rows_of(batch_messages.messages_encode(spark, sf0001))


def test_leaderboard_refuses_missing_settings(spark, sf0001):
    feed = table_feed(spark, sf0001)
    stops = batch.stop_word_set(spark, sf0001)
    with pytest.raises(ValueError, match="topic"):
        streams.mention_leaderboard(spark, feed, stops, None, "/nowhere", "words.txt")
    with pytest.raises(ValueError, match="output_dir"):
        streams.mention_leaderboard(spark, feed, stops, "topic", None, "words.txt")


def test_timed_run_finishes_its_batch(spark, sf0001, tmp_path):
    top = streams.mention_leaderboard(spark, table_feed(spark, sf0001), batch.stop_word_set(spark, sf0001),
                                      "feed", str(tmp_path / "out"), "words.txt", run_seconds=4)
    assert rows_of(top) == rows_of(batch.mentions_latest_top10(spark, sf0001))
    assert not spark.streams.active

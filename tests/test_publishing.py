"""The archive's replay: every channel in order, whatever the number of tasks."""

from __future__ import annotations

import json
import os

from ravelin.plans.messages import messages_backfill, publish_batch

from .conftest import rows_of


def test_channels_go_out_in_order(spark, tmp_path):
    posts = [(c, i, i, f"{c}{i}") for c, n in (("a", 100), ("b", 7), ("c", 31)) for i in range(1, n + 1)]
    records = spark.createDataFrame(posts, "channel string, seq long, post_id long, value string").repartition(9)
    publish_batch(records, "json", {}, str(tmp_path / "topic"), posts_at_once=10)
    files = [p for p in (tmp_path / "topic").iterdir() if p.suffix == ".json"]
    sent: dict[str, list[int]] = {}
    for file in sorted(files, key=lambda p: os.stat(p).st_mtime_ns):  # as they were written
        for line in file.read_text().splitlines():
            row = json.loads(line)
            sent.setdefault(row["channel"], []).append(row["seq"])
    assert sent == {c: list(range(1, n + 1)) for c, n in (("a", 100), ("b", 7), ("c", 31))}


def test_backfill_publishes_every_post_once(spark, odd, tmp_path):
    back = messages_backfill(spark, odd, sink_path=str(tmp_path / "topic"))
    again = messages_backfill(spark, odd, sink_path=str(tmp_path / "topic"))
    assert rows_of(back) == rows_of(again)
    assert back.count() == spark.read.parquet(f"{odd}/channel_posts.parquet").count()
    assert back.select("channel", "seq").distinct().count() == back.count()

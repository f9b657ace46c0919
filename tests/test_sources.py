"""Readers and writers: CSV ratings, generic literal records, report formats."""

from __future__ import annotations

import pytest

from ravelin.operators import recommend as rec
from ravelin.sources.ratings import read_ratings


def test_ratings_csv_binds_names(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("movieId,userId,rating,timestamp\n10,1,4.5,100\n10,1,3.0,200\n"
                    "11,1,bad,5\n12,2,5.0,7\n")
    raw = read_ratings(spark, str(path), "csv", "userId", "movieId", "rating", "timestamp")
    latest = {(r.user, r.item): r.rating for r in rec.latest_ratings(raw).collect()}
    assert latest == {(1, 10): 3.0, (2, 12): 5.0}
    rejects = {r.reason for r in rec.rejected_ratings(raw).collect()}
    assert rejects == {"null_rating", "superseded"}


def test_review_json_lines(spark, tmp_path):
    # Made-up review dump lines with extra keys, a missing rating and a null asin.
    (tmp_path / "reviews.json").write_text(
        '{"reviewerID": "A1", "asin": "B1", "overall": 4.0, "summary": "ok"}\n'
        '{"reviewerID": "A2", "asin": "B1", "helpful": [1, 2]}\n'
        '{"reviewerID": "A3", "asin": null, "overall": 2.0}\n')
    from ravelin.sources.reviews import read_reviews
    rows = sorted(map(tuple, read_reviews(spark, str(tmp_path / "reviews.json"), "json")
                      .collect()), key=repr)
    assert rows == sorted([("B1", 4.0), ("B1", None), (None, 2.0)], key=repr)


def test_stop_words_from_text_file(spark, tmp_path):
    from ravelin.sources.stopwords import read_stop_words
    # Made-up stop-word file: byte-order mark, CRLF endings, padding, blanks.
    (tmp_path / "stop.txt").write_bytes("﻿и\r\n  это \r\n\r\nэто\r\nне\r\n".encode("utf-8"))
    words = read_stop_words(spark, str(tmp_path / "stop.txt"))
    # Spark's line reader drops a byte-order mark at the start of a file; a mark
    # that is part of the table's text is kept (see the stop-word tests).
    assert sorted(r.word for r in words.collect()) == sorted(["и", "это", "не"])


def test_streams_read_single_files_and_folders_of_parts(spark, sf001, tmp_path):
    from ravelin.sources.tables import read_table, read_table_stream
    whole = read_table(spark, sf001, "feed_records")
    whole.repartition(3).write.parquet(str(tmp_path / "feed_records.parquet"))
    for i, folder in enumerate((sf001, str(tmp_path))):
        query = (read_table_stream(spark, folder, "feed_records").writeStream.format("memory")
                 .queryName(f"feed{i}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"feed{i}").count() == whole.count()

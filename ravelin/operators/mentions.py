"""Proper-noun mentions over the message feed: decode, tokenise, window, rank.

All steps are built-in expressions.  Stop words are taken out by an anti-join,
which Spark broadcasts if the list is small enough.  Sliding windows are
counted per minute first; the counts are then dealt by word, and each window is made
once from the minutes in it, so windows are neither shuffled nor kept in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.envelopes import with_decoded_envelope
from ..functions.text import (PROPER_NOUN_PATTERN, STEM_SUFFIX_PATTERN,
                              extract_proper_nouns, stem, strip_unicode_space)

MICROS_PER_MINUTE = 60_000_000
MESSAGE_COLUMNS = ["record_offset", "arrival_time", "channel", "sender_id",
                   "message", "date"]


# ---------------------------------------------------------------- decoding
def decode_feed(records: DataFrame) -> DataFrame:
    """Feed records with decoded envelope columns and a ``valid`` flag."""
    return with_decoded_envelope(records, "value")


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Records carrying usable message text, typed."""
    return decoded.where("valid").select(*MESSAGE_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The quarantine: records without usable text, raw value unchanged."""
    return decoded.where(~F.col("valid")).select("record_offset", "arrival_time", "value")


# -------------------------------------------------------------- stop words
def stop_word_set(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct trimmed, non-empty lines of a stop-word file as ``word``."""
    word = strip_unicode_space(line_col)
    return (lines.select(word.alias("word")).where(F.length("word") > 0)
            .distinct())


# ------------------------------------------------------------- occurrences
def proper_nouns(messages: DataFrame, stop_words: DataFrame, time_col: str = "arrival_time",
                 pattern: str = PROPER_NOUN_PATTERN, suffix_pattern: str = STEM_SUFFIX_PATTERN,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept proper noun: ``record_offset, place, <time_col>, word`` (plus any
    ``carry`` columns of the message, such as ``channel``).

    A match is dropped when its lower-case form is a stop word; the rest are stemmed,
    possibly to the empty string.  ``place`` grows in text order.  ``messages`` may be a
    stream.
    """
    tokens = (messages
              .select("record_offset", time_col, *carry,
                      F.posexplode(extract_proper_nouns("message", pattern)).alias("place", "_token"))
              .withColumn("_lower", F.lower("_token")))
    stops = stop_words.select(F.col("word").alias("_lower"))
    return tokens.join(stops, "_lower", "left_anti").select(
        "record_offset", "place", time_col, *carry, stem(F.col("_token"), suffix_pattern).alias("word"))


def proper_noun_occurrences(messages: DataFrame, stop_words: DataFrame,
                            time_col: str = "arrival_time",
                            pattern: str = PROPER_NOUN_PATTERN,
                            suffix_pattern: str = STEM_SUFFIX_PATTERN,
                            carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`proper_nouns` with ``position`` instead of ``place``: 1, 2, ...
    among the kept words of a message.

    The numbers need the words of a message together; Spark leaves that step
    out of queries that do not use ``position``.
    """
    kept = proper_nouns(messages, stop_words, time_col, pattern, suffix_pattern, carry)
    order = Window.partitionBy("record_offset").orderBy("place")
    return kept.select("record_offset", F.row_number().over(order).alias("position"),
                       time_col, *carry, "word")


def full_names(messages: DataFrame, stop_words: DataFrame, pattern: str = PROPER_NOUN_PATTERN,
               suffix_pattern: str = STEM_SUFFIX_PATTERN) -> DataFrame:
    """``name``: two kept proper nouns in a row with only spaces between them, as their stems.

    Three words in a row are two names.
    """
    runs = F.explode(F.regexp_extract_all("message", F.lit(f"{pattern}(?: +{pattern})+"), 0))
    words = messages.select(runs.alias("_run")).select(F.split("_run", " +").alias("_words"))
    pairs = words.select(F.inline(F.arrays_zip(
        F.slice("_words", 1, F.size("_words") - 1).alias("first"), F.slice("_words", 2, F.size("_words") - 1).alias("second"))))
    for name in ("first", "second"):
        stops = stop_words.select(F.col("word").alias("_lower"))
        pairs = pairs.join(stops, F.lower(name) == F.col("_lower"), "left_anti")
    return pairs.select(F.concat_ws(" ", *[stem(F.col(c), suffix_pattern) for c in ("first", "second")]).alias("name"))


def stem_counts(occurrences: DataFrame) -> DataFrame:
    """Total occurrences per stem: ``word, count``."""
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# ----------------------------------------------------------------- windows
def minute_of(ts: Column | str) -> Column:
    """Start of the whole UTC minute holding ``ts``, as epoch minutes."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / MICROS_PER_MINUTE).cast("bigint")


def minute_counts(occurrences: DataFrame, time_col: str = "arrival_time",
                  by: tuple[str, ...] = ()) -> DataFrame:
    """``minute, [by...], word, count`` with ``minute`` in epoch minutes
    (occurrences without a time are left out)."""
    return (occurrences.where(F.col(time_col).isNotNull())
            .groupBy(minute_of(time_col).alias("minute"), *by, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def expand_to_windows(per_minute: DataFrame, length_minutes: int = 30,
                      slide_minutes: int = 1, by: tuple[str, ...] = ()) -> DataFrame:
    """Sliding-window counts ``window_end, word, count`` from per-minute counts.

    A window ending at minute E covers [E - length, E).  A minute m belongs
    to the windows ending at m+1 .. m+length (stepping by ``slide``, aligned
    to epoch multiples of the slide).  Each window is made once, by the newest
    minute of the word in it, from the minutes before: only minutes are sorted.
    """
    if length_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    by_time = Window.partitionBy(*by, "word").orderBy("minute")
    recent = F.collect_list(F.struct("minute", "count")).over(by_time.rangeBetween(1 - length_minutes, 0))
    first_end = (F.floor(F.col("minute") / slide_minutes) + 1) * slide_minutes
    last_end = F.least(F.col("minute") + length_minutes, F.lead("minute").over(by_time))
    newest = per_minute.select(*by, "word", recent.alias("_recent"), first_end.cast("bigint").alias("_first"),
                               last_end.cast("bigint").alias("_last"))
    ends = F.sequence("_first", "_last", F.lit(slide_minutes).cast("bigint"))
    inside = F.filter("_recent", lambda m: m["minute"] >= F.col("_end") - length_minutes)
    total = F.aggregate(inside, F.lit(0).cast("bigint"), lambda n, m: n + m["count"])
    return (newest.where(F.col("_first") <= F.col("_last"))
            .select(F.explode(ends).alias("_end"), *by, "word", "_recent")
            .select(F.timestamp_seconds(F.col("_end") * 60).alias("window_end"),
                    *by, "word", total.alias("count")))


def sliding_counts(occurrences: DataFrame, time_col: str = "arrival_time",
                   length_minutes: int = 30, slide_minutes: int = 1,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per (window_end, [by...], word) over sliding windows; count >= 1."""
    return expand_to_windows(minute_counts(occurrences, time_col, by),
                             length_minutes, slide_minutes, by)


def tumbling_counts(occurrences: DataFrame, time_col: str = "arrival_time",
                    length_minutes: int = 60) -> DataFrame:
    """Occurrences per whole, non-overlapping UTC window; window_end = start + length."""
    bucket = F.floor(F.unix_micros(time_col) / (MICROS_PER_MINUTE * length_minutes))
    return (occurrences.where(F.col(time_col).isNotNull())
            .groupBy(bucket.alias("_b"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.timestamp_seconds((F.col("_b") + 1) * length_minutes * 60)
                    .alias("window_end"), "word", "count"))


def rank_in_window(counts: DataFrame, window_col: str = "window_end") -> DataFrame:
    """Add ``rank`` 1.. per window by count descending, then word (code points).

    Each window holds at most the distinct words of 30 minutes, so one
    window per task is bounded.
    """
    order = Window.partitionBy(window_col).orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def latest_window_top(occurrences: DataFrame, k: int = 10,
                      time_col: str = "arrival_time",
                      length_minutes: int = 30) -> DataFrame:
    """Top ``k`` of the window that ends at the first whole minute after the
    last occurrence: ``rank, word, count, window_end``.

    The newest occurrence time is fetched as one scalar (a partial max per
    task).  The window's time range is then a literal filter on ``time_col``
    that Spark pushes down to the scan, so the second pass reads and
    tokenises only the rows of that one window.
    """
    newest_minute = F.floor(F.unix_micros(F.max(time_col)) / MICROS_PER_MINUTE)
    end_us = occurrences.agg(((newest_minute + 1) * MICROS_PER_MINUTE).cast("bigint")
                             .alias("e")).first()["e"]
    schema = "rank int, word string, count bigint, window_end timestamp"
    if end_us is None:
        return occurrences.sparkSession.createDataFrame([], schema)
    start_us = end_us - length_minutes * MICROS_PER_MINUTE
    t = F.col(time_col)
    window = (occurrences
              .where((t >= F.timestamp_micros(F.lit(start_us)))
                     & (t < F.timestamp_micros(F.lit(end_us))))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    top = window.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word",
                      "count", F.timestamp_micros(F.lit(end_us)).alias("window_end"))


def trending(occurrences: DataFrame, k: int = 10, time_col: str = "arrival_time",
             length_minutes: int = 30, lag_minutes: int = 60) -> DataFrame:
    """Stems whose count rose most from the window ``lag_minutes`` earlier to
    the latest window: ``rank, word, count, previous_count, rise, window_end``.

    The latest window is the one of :func:`latest_window_top`.  Both windows
    are literal time ranges pushed down to the scan; the rise is
    ``count - previous_count`` (a stem absent earlier has previous_count 0),
    and only stems present in the latest window are ranked, by rise
    descending, then word.
    """
    newest_minute = F.floor(F.unix_micros(F.max(time_col)) / MICROS_PER_MINUTE)
    end_us = occurrences.agg(((newest_minute + 1) * MICROS_PER_MINUTE).cast("bigint")
                             .alias("e")).first()["e"]
    schema = ("rank int, word string, count bigint, previous_count bigint, rise bigint, "
              "window_end timestamp")
    if end_us is None:
        return occurrences.sparkSession.createDataFrame([], schema)
    span = length_minutes * MICROS_PER_MINUTE
    prev_end = end_us - lag_minutes * MICROS_PER_MINUTE
    t = F.unix_micros(time_col)
    in_now = (t >= end_us - span) & (t < end_us)
    in_prev = (t >= prev_end - span) & (t < prev_end)
    bounds = ((F.col(time_col) >= F.timestamp_micros(F.lit(prev_end - span)))
              & (F.col(time_col) < F.timestamp_micros(F.lit(end_us))))
    counts = (occurrences.where(bounds).where(in_now | in_prev)
              .groupBy("word")
              .agg(F.count_if(in_now).alias("count"),
                   F.count_if(in_prev).alias("previous_count"))
              .where(F.col("count") > 0)
              .withColumn("rise", F.col("count") - F.col("previous_count")))
    order = [F.col("rise").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count", "previous_count", "rise",
                      F.timestamp_micros(F.lit(end_us)).alias("window_end"))


def latest_top_from_minutes(per_minute: DataFrame, k: int = 10,
                            length_minutes: int = 30) -> DataFrame:
    """:func:`latest_window_top` over stored ``minute, word, count`` rows
    (the streaming state); the newest minute is fetched as one scalar."""
    newest = per_minute.agg(F.max("minute").alias("m")).first()["m"]
    if newest is None:
        return per_minute.sparkSession.createDataFrame(
            [], "rank int, word string, count bigint, window_end timestamp")
    end = newest + 1
    window = (per_minute.where(F.col("minute").between(end - length_minutes, end - 1))
              .groupBy("word").agg(F.sum("count").alias("count")))
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    top = window.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word",
                      F.col("count").cast("bigint"),
                      F.timestamp_seconds(F.lit(end * 60)).alias("window_end"))


# --------------------------------------------------------------- snapshots
def snapshot_lines(ranked: DataFrame) -> DataFrame:
    """``window_epoch, rank, line`` with ``line`` = "word, count"."""
    return ranked.select(F.unix_seconds("window_end").alias("window_epoch"), "rank",
                         F.concat_ws(", ", "word", F.col("count").cast("string"))
                         .alias("line"))


def write_snapshots(lines: DataFrame, path: str) -> None:
    """One text folder per ``window_epoch`` under ``path``, lines in rank order.

    Rows of one window go to one task (a window is bounded by its distinct
    words) and are sorted by rank before writing.  The shuffle keeps one
    partition per core (an explicit count, which AQE does not coalesce),
    because the cost is per file written and files are written in parallel
    across tasks.  Dynamic partition overwrite replaces exactly the windows
    being written, so a retried batch never leaves duplicate lines.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, 1)
    (lines.repartition(tasks, "window_epoch")
     .sortWithinPartitions("window_epoch", "rank")
     .select("window_epoch", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_epoch").text(path))


def read_snapshots(spark, path: str) -> DataFrame:
    """Snapshot lines read back: ``window_epoch, rank, line``.

    The rank is recovered from the line itself (count descending, then word),
    the order the lines were written in.
    """
    raw = spark.read.text(path).select(F.col("window_epoch").cast("bigint"),
                                       F.col("value").alias("line"))
    parsed = raw.select(
        "window_epoch", "line",
        F.regexp_extract("line", r"^(.*), (\d+)$", 1).alias("_word"),
        F.regexp_extract("line", r"^(.*), (\d+)$", 2).cast("bigint").alias("_count"))
    order = Window.partitionBy("window_epoch").orderBy(F.col("_count").desc(),
                                                       F.col("_word").asc())
    return parsed.select("window_epoch", F.row_number().over(order).cast("int")
                         .alias("rank"), "line")

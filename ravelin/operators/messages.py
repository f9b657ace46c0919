"""Channel posts as topic records: envelopes and ordered replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.envelopes import encode_envelope
from .sequence import number_rows

DEFAULT_CHANNEL = "Unknown"


def only_channels(posts: DataFrame, channels: list[str] | None) -> DataFrame:
    """Posts of the listed channels (all posts when ``channels`` is None)."""
    return posts if channels is None else posts.where(F.col("channel").isin(channels))


def encode_posts(posts: DataFrame) -> DataFrame:
    """``post_id, value``: one JSON envelope per post, repeated rows included."""
    return posts.select("post_id", encode_envelope(
        "channel", "sender_id", "message", "posted_at", DEFAULT_CHANNEL).alias("value"))


def replay_order(posts: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """``channel, seq, post_id, value``: per-channel publishing order.

    ``seq`` numbers a channel's posts from 1 by post time, then post id.
    One channel may hold a large share of the archive, so the numbering is
    computed over range-partitioned slices (see :mod:`.sequence`) instead of
    one task per channel.  ``channels`` limits the replay to those channels.
    """
    keyed = only_channels(posts, channels).select(
        F.coalesce("channel", F.lit(DEFAULT_CHANNEL)).alias("channel"),
        "posted_at", "post_id",
        encode_envelope("channel", "sender_id", "message", "posted_at",
                        DEFAULT_CHANNEL).alias("value"))
    numbered = number_rows(keyed, ["posted_at", "post_id"], group=["channel"], name="seq")
    return numbered.select("channel", F.col("seq").cast("bigint"), "post_id", "value")

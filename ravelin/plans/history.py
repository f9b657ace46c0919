"""One message history from the post archive and the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.envelopes import with_decoded_envelope
from ..operators import mentions as ops
from ..operators.heavy_hitters import frequent_values, summarise
from ..operators.messages import encode_posts
from ..operators.recommend import pair_dots
from ..session import stored
from ..sources.tables import read_table
from .mentions import messages_decode, stop_word_set

MESSAGE = ("channel", "sender_id", "message", "date")


def message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record_offset, channel, sender_id, message, date``, each message once.

    Archived posts go through the envelope that they would be published in, so
    that a post is the same message in both tables.  ``record_offset`` is a digest
    of the message here, as the two tables share no numbering.
    """
    posts = with_decoded_envelope(encode_posts(read_table(spark, data_dir, "channel_posts")))
    both = messages_decode(spark, data_dir).select(*MESSAGE).unionByName(
        posts.where("valid").select(*MESSAGE))
    digest = F.md5(F.to_json(F.struct(*MESSAGE), {"ignoreNullFields": "false"}))
    return both.distinct().select(digest.alias("record_offset"), *MESSAGE)


def mention_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, word, count, n_messages``: proper-noun stems per UTC day of archive and feed."""
    dated = message_history(spark, data_dir).where(F.col("date").isNotNull())
    found = ops.proper_noun_occurrences(dated, stop_word_set(spark, data_dir), "date")
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_seconds("date") / 86_400).cast("int"))
    return (found.groupBy("record_offset", day.alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("day", "word").agg(F.sum("n").alias("count"),
                                        F.count(F.lit(1)).alias("n_messages")))


def name_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word1, word2, n_messages, sim``: stems that share messages.

    ``sim`` is the cosine similarity of the sets of messages that hold each word.
    """
    found = ops.proper_noun_occurrences(message_history(spark, data_dir),
                                        stop_word_set(spark, data_dir), "date")
    words = stored(found.select(F.col("record_offset").alias("user"), F.col("word").alias("item"),
                                F.lit(1.0).alias("rating")).distinct(), "message-words")
    held = words.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return (pair_dots(words).select(F.col("p1").alias("word1"), F.col("p2").alias("word2"),
                                    F.col("n_common").alias("n_messages"))
            .join(held.toDF("word1", "n1"), "word1").join(held.toDF("word2", "n2"), "word2")
            .select("word1", "word2", "n_messages",
                    (F.col("n_messages") / F.sqrt(F.col("n1").cast("double") * F.col("n2"))).alias("sim")))


def frequent_full_names(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """``name, count_low, count_high`` of two-word names that make up over ``share`` of all.

    The true count lies inside the bounds, which are at most ``share`` of all names apart.
    """
    names = ops.full_names(message_history(spark, data_dir), stop_word_set(spark, data_dir))
    found = frequent_values(summarise(names, "name", size=round(2 / share)), share)
    return found.withColumnRenamed("value", "name")

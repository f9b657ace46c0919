"""Matching urls against a list of host and path rules.

Every url has a few candidate keys: each suffix of its host by whole labels,
with each path prefix of a listed length.  A blocked Bloom filter of the
listed keys (one 64-bit word a key, several bits in it) passes the few urls
that may be listed to an exact hash join, which removes false positives.
Up to :data:`SENT_WORDS` the filter is sent to every task, so that only
possible hits are shuffled; a larger one is joined by its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BITS_PER_RULE = 32  # of filter; rounds up to whole 64-bit words
PROBES = 5  # bits set for each key
SENT_WORDS = 1 << 20  # words of a filter that every task holds: 8 MB, two million rules
SPACE = " "  # joins host and path in a key; part of neither in a listed rule


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    raw = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_frame(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (host, path, verdict) as the table that :func:`judge_urls` takes."""
    rows = [F.struct(*(F.lit(v).cast("string").alias(n) for n, v in zip(("host", "path", "verdict"), r)))
            for r in rules or [(None, None, None)]]  # a rule without a host fits nothing
    return spark.range(1).select(F.inline(F.array(*rows)))


def _word(key: Column, words: Column) -> Column:
    return F.pmod(F.xxhash64(key), words)


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(PROBES):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def _possible(probes: DataFrame, listed: DataFrame, words: int) -> DataFrame:
    """The rows of ``probes`` whose ``_key`` passes a filter of ``words`` words."""
    spark, key = probes.sparkSession, F.col("_key")
    bloom = (listed.groupBy(_word(key, F.lit(words)).alias("_word"))
             .agg(F.bit_or(_mask(key)).alias("_bits")))
    if words > SENT_WORDS:
        found = probes.withColumn("_word", _word(key, F.lit(words))).join(bloom, "_word")
        return found.filter(F.col("_bits").bitwiseAND(_mask(key)) == _mask(key))
    every = spark.range(words).withColumnRenamed("id", "_word").join(bloom, "_word", "left")
    in_order = F.sort_array(F.collect_list(F.struct("_word", F.coalesce("_bits", F.lit(0)).alias("bits"))))
    sent = every.agg(F.transform(in_order, lambda w: w["bits"]).alias("bits")).scalar()
    bits = F.get(sent, _word(key, F.lit(words)).cast("int"))
    return probes.filter(bits.bitwiseAND(_mask(key)) == _mask(key))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    A rule fits its host and all subdomains where the url's path starts with
    the rule's path.  Of those that fit, the longest wins (``rule`` is its host
    and path; of two as long, the longer host; of equal rules, the first
    verdict in alphabetical order).  Without one, ``rule`` is null and
    the verdict is ``default``.  A null url, or one without ``://``, has an
    empty host and path.  Existing columns of the new names are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    url = F.col(f"`{url_col}`")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    listed = (rules.filter("host != '' and path is not null")
              .groupBy(F.concat("host", F.lit(SPACE), "path").alias("_key"))
              .agg(F.min("verdict").alias("verdict"), F.first("host").alias("_host"),
                   F.first("path").alias("_path")))
    size = listed.agg(F.count(F.lit(1)).alias("rules"),  # a count and a few lengths
                      F.collect_set(F.length("_path")).alias("lengths")).first()
    words = max(1, size["rules"] * BITS_PER_RULE // 64)

    # Each different url with a host is looked up once.
    seen = pages.select(url.alias("_url")).filter(F.instr("_url", "://") > 0).distinct()
    labels = F.split(url_host(F.col("_url")), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.lit(sorted(size["lengths"])).cast("array<int>"),
                       lambda n: n <= F.length("_p"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        lengths, lambda n: F.concat(h, F.lit(SPACE), F.substring("_p", F.lit(1), n)))))
    probes = (seen.withColumn("_p", url_path(F.col("_url")))
              .select("_url", F.explode(keys).alias("_key")))
    best = F.max_by(F.struct(F.concat("_host", "_path").alias("rule"), "verdict"),
                    F.struct(F.length("_key"), F.length("_host")))
    hits = _possible(probes, listed, words).join(listed, "_key").groupBy("_url").agg(best.alias("_hit"))
    return (pages.join(hits, url == F.col("_url"), "left")
            .select(*kept, url_host(url).alias("host"), url_path(url).alias("path"),
                    F.col("_hit.rule").alias("rule"),
                    F.coalesce("_hit.verdict", F.lit(default)).alias("verdict")))

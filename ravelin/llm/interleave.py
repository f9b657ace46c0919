"""Shards that each repeat the corpus's mixture of sources.

Proportional stratified interleaving: the rows of every source are shuffled
by a seeded hash and ranked, all rows are sorted by their fractional rank
(rank / rows of the source), and the sorted sequence is cut into runs of equal
length.  Every run then holds every source in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .ranking import KEY_BITS, add_running_total, shuffle_key
from .storage import stored


def stratified_shards(df: DataFrame, shards: int, id_col: str = "doc_id",
                      source_col: str = "source", seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 .. ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Shard sizes differ by one row at most.  Null sources are a source of their
    own.  Repeated ids are ordinary rows; rows equal in every column are
    interchangeable.  Existing columns of the two new names are replaced.
    An empty table gives an empty result.  Pass only the columns you need:
    whole rows are shuffled.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    named = F.struct(*[F.col(f"`{c}`") for c in kept])
    rows = df.select(
        named.alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null"))
        .alias("_source"),
        shuffle_key(seed, *[F.col(f"`{c}`").cast("string") for c in (id_col, source_col)],
                    F.xxhash64(named)).alias("_key"))
    rows = add_running_total(rows, "_source", "_key", F.lit(1), "_rank")
    sizes = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    part = (2 * F.col("_rank") + 1) / (2 * F.col("_size"))
    # A fraction in (0, 1) times 2**63 is a key that is as uniform as a hash.
    rows = stored(rows.join(sizes, "_source").select(
        "_row", "_source", F.lit(0).alias("_all"), part.alias("_part"),
        F.floor(part * float(1 << (KEY_BITS - 1)) * 2).alias("_order")), "interleave")
    rows = add_running_total(rows, "_all", "_order", F.lit(1), "_place",
                             ties=("_part", "_source"))
    total = rows.groupBy("_all").agg(F.count(F.lit(1)).alias("_n"))
    shard = F.expr(f"_place * {shards} div _n")
    first = F.expr(f"(shard * _n + {shards - 1}) div {shards}")
    return (rows.join(total, "_all").withColumn("shard", shard)
            .select("_row.*", F.col("shard").cast("int").alias("shard"),
                    (F.col("_place") - first).alias("slot")))

"""Mixing sources to target weights by capped water-filling.

The wanted total is dealt to the sources by weight; a source that would be
repeated more often than ``max_epochs`` is held there and its excess is dealt
to the others by weight, until none is above.  The result is one water level:
target = min(weight * level, cap).  Documents then repeat a whole number of
times, and the rest of each source's target is met by one more, seeded pass
over part of its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .ranking import add_running_total, shuffle_key
from .storage import stored


def cyclic_weights(sources: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Weigh sources ``pattern[0], pattern[1], ...``, repeating, in code-point
    order with the null source last.  ``sources`` has one row per ``source``."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(pattern) + 1
    return sources.select("source", F.element_at(
        F.array(*[F.lit(float(w)) for w in pattern]), place).alias("weight"))


def water_fill(sizes: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (one row per source: source_size, weight).

    All targets together are ``epochs`` times the whole size.  If even the caps
    cannot hold that, every source is at its cap.  Sources are sorted by the level at which they fill up; the
    level is found where the next source would not fill.
    """
    cap = F.col("source_size") * float(max_epochs)
    whole = Window.partitionBy(F.lit(0))
    filled = whole.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_cap", cap)
            .withColumn("_level", (F.sum("source_size").over(whole) * float(epochs)
                                   - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("_open", F.col("_level") * F.col("weight") < F.col("_cap"))
            .withColumn("_water", F.min(F.when(F.col("_open"), F.struct(
                F.col("_cap") / F.col("weight"), F.col("source").isNull(), F.col("source"),
                F.col("_level").alias("level")))).over(whole)["level"])
            .withColumn("target", F.coalesce(
                F.least(F.col("_cap"), F.col("weight") * F.col("_water")), F.col("_cap")))
            .drop("_cap", "_level", "_open", "_water"))


def mix_sources(df: DataFrame, size_col: str, weights: tuple[float, ...] = (5, 2, 1),
                epochs: float = 1.5, max_epochs: int = 2, id_col: str = "doc_id",
                source_col: str = "source", seed: int = 23) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix repeats a row).

    ``size_col`` counts what the targets are measured in (words, bytes; null: 0).
    The mix takes ``epochs`` times the whole size.  A source's taken size ends
    within half a small document of its target: documents above the source's
    mean size are chosen first, in seeded order, and smaller ones fill what is
    left.  Null sources form one source; rows of size 0 are never repeated
    beyond the whole epochs.  The same rows and seed give the same mix.
    Existing columns of the new names are replaced.
    """
    new = ("source_size", "target", "copies")
    kept = [c for c in df.columns if c.lower() not in new]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
        shuffle_key(seed, F.col(id_col).cast("string"), F.col(size_col).cast("string"))
        .alias("_key"))
    rows = stored(rows.withColumn("_group", F.coalesce(
        F.concat(F.lit("="), "source"), F.lit("null"))), "mix-rows")
    sizes = rows.groupBy("_group", "source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    weighed = sizes.join(cyclic_weights(sizes, weights).withColumnRenamed("source", "_s"),
                         F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    targets = water_fill(weighed, epochs, max_epochs)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.select(
        "_group", "source_size", "target", F.floor(share).alias("_whole"),
        (F.col("target") - F.floor(share) * F.col("source_size")).alias("_extra"),
        (F.col("source_size") / F.col("_rows")).alias("_mean")), "mix-targets")

    rows = rows.join(targets, "_group").withColumn("_large", F.col("size") > F.col("_mean"))
    rows = rows.withColumn("_part", F.concat_ws("", F.col("_large").cast("string"), "_group"))
    ahead = add_running_total(rows, "_part", "_key", F.col("size"), "_before", ties=("size",))
    ahead = stored(ahead, "mix-order")
    # One row a source each: stored, so that Spark knows their size and need not deal
    # the documents by source to join them.
    large = stored(ahead.filter("_large").groupBy("_group").agg(F.sum("size").alias("_large_size")),
                   "mix-large")
    middle = F.col("_before") + F.col("size") / 2
    wanted = F.col("_extra") * F.col("_large_size") / F.col("source_size")
    taken = stored(ahead.filter("_large").join(large, "_group").groupBy("_group", "_large_size")
                   .agg(F.sum(F.when(middle < wanted, F.col("size")).otherwise(0)).alias("_taken")),
                   "mix-taken")
    left = F.col("_extra") - F.coalesce("_taken", F.lit(0))
    again = F.when(F.col("_large"), middle < wanted).otherwise(middle < left)
    return (ahead.join(taken, "_group", "left")
            .select("_row.*", "source_size", "target",
                    (F.col("_whole") + again.cast("int")).cast("int").alias("copies")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row ``copies`` times, without the columns of the plan."""
    plan = ("source_size", "target", "copies")
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("_copy", times).drop("_copy", *plan)

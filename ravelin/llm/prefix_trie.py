"""The trie of conversation prefixes, with what its subtrees hold.

A node is a sequence of first turns that at least one conversation starts with.  Turns
are taken in blocks of fixed length.  Conversations are grouped by the digests of
successive blocks first; only where a group's conversations go on with different blocks
are its turns compared one by one.

A node belongs to the smallest conversation that starts with it, so a conversation owns
one stretch of its own path, and a node is known by its owner and depth.  Below a node
hang later nodes of its owner and the stretches of other conversations that pass it.
Sums over subtrees are therefore running sums along stretches: nothing is repeated level
by level, however deep the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.sequence import number_rows
from .storage import map_batches, stored

BLOCK = 4  # turns
STRETCH = 4_096  # places summed up by one task at a time
IDS_TOGETHER = 12  # bits of an id that differ within one piece of a list of ids
HOT_SHARE = 1_000  # a group with more than this part of all rows is hot; there are fewer than that


def running(df: DataFrame, group: str, place: str, names: list[str],
            add: Callable[[Column], Column], join: Callable[[Column, Column], Column],
            backwards: bool = False) -> DataFrame:
    """Replace each column of ``names`` by its running total along ``place``.

    Totals of stretches come first, so that no task reads a whole long group.
    """
    cut = F.floor(F.col(place) / STRETCH)
    df = df.withColumn("_stretch", -cut if backwards else cut)
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "_stretch").orderBy(
        F.desc(place) if backwards else F.asc(place)).rowsBetween(Window.unboundedPreceding, 0)
    starts = df.groupBy(group, "_stretch").agg(*[add(F.col(c)).alias(f"_{c}") for c in names])
    starts = starts.select(group, "_stretch", *[
        F.coalesce(add(F.col(f"_{c}")).over(earlier), F.lit(0)).alias(f"_{c}") for c in names])
    kept = [c for c in df.columns if c not in names and c != "_stretch"]
    return df.join(starts, [group, "_stretch"]).select(
        *kept, *[join(add(F.col(c)).over(inside), F.col(f"_{c}")).alias(c) for c in names])


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join with one row for each group, of ``n`` rows.

    Groups with over one in ``HOT_SHARE`` of the ``total`` rows are fewer than that, so
    they are sent to every task instead of meeting their rows in one.
    """
    hot = F.broadcast(groups.filter(F.col("n") * HOT_SHARE > total))
    cold = groups.filter(F.col("n") * HOT_SHARE <= total)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(cold, keys))


def _ids_digest(ends: DataFrame) -> DataFrame:
    """``n_ends`` and ``ends_sha256`` of the ids of every (owner, depth)."""
    pieces = (ends.groupBy("owner", "depth", F.shiftright("conv", IDS_TOGETHER).alias("piece"))
              .agg(F.sort_array(F.collect_list("conv")).alias("ids"))
              .select("owner", "depth", "piece", F.size("ids").alias("n"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
              .repartition("owner", "depth").sortWithinPartitions("owner", "depth", "piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, count, digest = None, 0, hashlib.sha256()
        done: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["owner", "depth", "n_ends", "ends_sha256"])

        for batch in batches:
            for owner, depth, n, ids in zip(*(batch.column(c).to_pylist() for c in (
                    "owner", "depth", "n", "ids"))):
                if (owner, depth) != node:
                    if node:
                        done.append((*node, count, digest.hexdigest()))
                    node, count, digest = (owner, depth), 0, hashlib.sha256()
                digest.update((("," if count else "") + ids).encode())
                count += n
            yield table()
            done = []
        if node:
            done.append((*node, count, digest.hexdigest()))
            yield table()

    return map_batches(pieces.select("owner", "depth", "n", "ids"), run,
                       "owner long, depth long, n_ends long, ends_sha256 string")


def _blocks(turns: DataFrame) -> DataFrame:
    """Every conversation's blocks: digests of all turns before and up to its end, and its turns.

    Digests are two 64-bit sums (exclusive or) of hashes of places and turns.
    """
    hashed = turns.select("conv", "depth", "words", *[
        F.xxhash64(F.lit(i), "depth", "a", "b").alias(f"d{i}") for i in (1, 2)])
    blocks = hashed.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.bit_xor("d1").alias("d1"), F.bit_xor("d2").alias("d2"), F.max("depth").alias("last"),
        F.sort_array(F.collect_list(F.struct("depth", "d1", "d2", "words"))).alias("turns"))
    own = blocks.select("*", F.col("d1").alias("o1"), F.col("d2").alias("o2"))
    summed = running(own, "conv", "block", ["d1", "d2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return summed.select("conv", "block", "last", "turns", "d1", "d2",
                         F.col("d1").bitwiseXOR(F.col("o1")).alias("b1"),
                         F.col("d2").bitwiseXOR(F.col("o2")).alias("b2"))


def _steps(blocks: DataFrame) -> DataFrame:
    """Whom the nodes on every conversation's path belong to: a row for each block, or for
    each turn where conversations diverge, with the ``turns`` it stands for."""
    total = blocks.count()
    ends = F.struct("d1", "d2")
    groups = stored(blocks.groupBy("block", "b1", "b2").agg(
        F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n"),
        (F.min(ends) != F.max(ends)).alias("diverge")), "block-groups")
    grouped = stored(_join_groups(blocks, groups, ["block", "b1", "b2"], total), "grouped-blocks")
    together = grouped.filter(~F.col("diverge")).select("conv", "owner", "n", "last", F.transform(
        "turns", lambda t: F.struct(t["depth"].alias("depth"), t["words"].alias("words"))).alias("turns"))

    def up_to(i: Column, name: str, before: str) -> Column:
        return F.aggregate(F.slice("turns", 1, i + 1), F.col(before), lambda x, t: x.bitwiseXOR(t[name]))

    apart = grouped.filter("diverge").select("conv", F.explode(F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), t["words"].alias("words"), up_to(i, "d1", "b1").alias("d1"),
        up_to(i, "d2", "b2").alias("d2")))).alias("turn")).select("conv", "turn.*")
    nodes = apart.groupBy("depth", "d1", "d2").agg(F.min("conv").alias("owner"),
                                                   F.count(F.lit(1)).alias("n"))
    refined = _join_groups(apart, stored(nodes, "turn-groups"), ["depth", "d1", "d2"], total)
    return together.unionByName(refined.select(
        "conv", "owner", "n", F.col("depth").alias("last"), F.array(F.struct("depth", "words")).alias("turns")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each different sequence of first turns, the empty one included.

    Turns are ordered by ``turn_col``, null first; of turns with the same place any fixed
    order is taken.  They are equal if role and text are; null ones count as empty.  ``conversations`` names all conversations
    (``conv_col``, whole numbers), also those without turns; without it they are those of
    ``turns``.  Rows without a conversation take no part; without any conversation the
    result is empty.  Repeated rows are turns of their own.  Texts are compared whole, by 128
    bits of hashes.  Other columns of ``turns`` are ignored.

    Returns: ``conv_id``, the smallest conversation that starts with the sequence;
    ``depth``, its number of turns; ``parent_conv_id``, that of the sequence without its last
    turn; ``n_convs`` that start with it; ``n_children``, sequences one turn longer;
    ``n_leaves``, sequences in the subtree without longer ones; ``saved_tokens``, the
    words that need not be read again in the subtree if every sequence is read once;
    ``n_ends`` and ``ends_sha256``, number and digest of the conversations that end there.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    narrow = stored(turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")), "turns")
    everyone = (narrow.select("conv") if conversations is None else conversations.select(
        F.col(conv_col).cast("long").alias("conv")).filter("conv is not null")).distinct()
    everyone = stored(everyone, "conversations")
    root, n_all = everyone.agg(F.min("conv"), F.count(F.lit(1))).first()
    blocks = stored(_blocks(number_rows(narrow, ["turn", "a", "b"], ["conv"], "depth")),
                    "blocks")
    steps = stored(_steps(blocks), "steps")

    own = steps.filter("conv = owner").select("conv", "n", F.explode("turns").alias("turn")).select(
        "conv", "turn.depth", "n", ((F.col("n") - 1) * F.col("turn.words")).alias("saved"))
    top = everyone.filter(F.col("conv") == root).select(
        "conv", F.lit(0).cast("long").alias("depth"), F.lit(n_all).cast("long").alias("n"),
        F.lit(0).cast("long").alias("saved"))
    # The last node of every owner on a conversation's path; the root is on all of them.
    passed = stored(steps.select("conv", "owner", F.col("last").alias("depth")).unionByName(
        everyone.select("conv", F.lit(root).cast("long").alias("owner"), F.lit(0).cast("long").alias("depth")))
        .groupBy("conv", "owner").agg(F.max("depth").alias("depth")), "paths")
    above = passed.filter("conv != owner")
    parents = above.groupBy("conv").agg(F.max(F.struct("depth", "owner")).alias("up")).select(
        "conv", (F.col("up.depth") + 1).alias("depth"), F.col("up.owner").alias("parent"))
    ends = passed.groupBy("conv").agg(F.max(F.struct("depth", "owner")).alias("end")).select(
        "conv", "end.owner", "end.depth")
    nodes = own.unionByName(top).join(parents, ["conv", "depth"], "left").join(
        _ids_digest(ends).withColumnRenamed("owner", "conv"), ["conv", "depth"], "left")
    nodes = stored(nodes.withColumn("leaves", F.coalesce(F.col("n_ends") == F.col("n"), F.lit(False))
                                    .cast("long")), "nodes")

    children = nodes.filter("depth > 0").groupBy(
        F.coalesce("parent", "conv").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    hanging = (nodes.groupBy("conv").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
               .join(above, "conv").groupBy(F.col("owner").alias("conv"), "depth")
               .agg(F.sum("saved").alias("more"), F.sum("leaves").alias("more_leaves")))
    facts = (nodes.join(children, ["conv", "depth"], "left").join(hanging, ["conv", "depth"], "left")
             .withColumn("saved", F.col("saved") + F.coalesce("more", F.lit(0)))
             .withColumn("leaves", F.col("leaves") + F.coalesce("more_leaves", F.lit(0))))
    summed = running(facts, "conv", "depth", ["saved", "leaves"], F.sum, lambda a, b: a + b, backwards=True)
    return summed.select(
        F.col("conv").alias("conv_id"), "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("n_ends", F.lit(0)).cast("long").alias("n_ends"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

"""Near-duplicate documents by MinHash.

A document is the set of its word shingles.  Many universal hash functions
each keep the set's smallest value; documents that agree on a whole band of
minima are candidates, one bit of every minimum makes a signature that rules
most false candidates out, and the rest are compared on their full sets.
Documents with equal sets are handled as one throughout.

A band's bucket can hold very many documents.  They are first compared with
one of them only, in a few rounds with another one each, and the links found are
joined to components.  Documents then still outside the bucket's largest
component are compared with all of the bucket, so that no link between two
components is missed.  That last comparison counts common shingles with an
inverted index, block against block, and returns links only, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .components import connected_components
from .hashing import mix, shingle_sets
from .storage import map_batches, pieces, release_memory, stored

BANDS, ROWS = 40, 6  # finds a pair of similarity 0.8 but for 5 in a million
_DRAWS = np.random.default_rng(9).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint64)
_FACTORS, _SHIFTS = (_DRAWS[0] | np.uint64(1)).astype(np.uint32), _DRAWS[1].astype(np.uint32)
ROUNDS = 3  # of comparing a bucket with one of its documents
BLOCK_SHINGLES = 500_000  # compared at a time, on either side
MOST_IDS_SENT = 1_000_000  # 8 MB of ids
SIGNATURE = ("s0", "s1", "s2", "s3")
_BITS = BANDS * ROWS // len(SIGNATURE)
_SKETCH = ("doc long, n_shingles long, set_a long, set_b long, bands array<long>, "
           "s0 long, s1 long, s2 long, s3 long")


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value under every hash function (rows) of each non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    return np.stack([np.minimum.reduceat(values * a + b, starts)
                     for a, b in zip(_FACTORS, _SHIFTS)])


def _sketch_rows(ids: pa.Array, texts: pa.Array, size: int) -> pa.RecordBatch:
    sets = shingle_sets(texts, size)
    counts = np.array([len(s) for s in sets])
    full = np.flatnonzero(counts)
    sums = np.zeros((2, len(sets)), np.uint64)
    bands = np.zeros((len(full), BANDS), np.uint64)
    signature = np.zeros((4, len(sets)), np.uint64)
    if len(full):
        least = minima([sets[i] for i in full])
        for k, salt in enumerate((3, 5)):  # order-free digests of the whole set
            sums[k, full] = [mix(sets[i] ^ np.uint64(salt)).sum() for i in full]
        for r in range(ROWS):
            bands = mix(bands + least[r::ROWS].T + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 33))
        bits = (least * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(np.uint64)
        for k in range(4):
            shifts = np.arange(_BITS, dtype=np.uint64)[:, None]
            signature[k, full] = (bits[k * _BITS:(k + 1) * _BITS] << shifts).sum(0)
    offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(sums[0].view(np.int64)),
         pa.array(sums[1].view(np.int64)),
         pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
         *[pa.array(s.view(np.int64)) for s in signature]],
        ["doc", "n_shingles", "set_a", "set_b", "bands", *SIGNATURE])


def sketch(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Set size, set digest, band keys and signature of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            yield _sketch_rows(batch.column("doc"), batch.column("text"), size)

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc"),
                                   F.col(text_col).alias("text")), run, _SKETCH)


def _may_match(threshold: float):
    """Signatures agree as often as those of similar sets, or at most 5 standard
    deviations less often."""
    n = _BITS * len(SIGNATURE)
    agree = (1 + threshold) / 2
    allowed = n * (1 - agree) + 5 * (n * agree * (1 - agree)) ** 0.5
    differ = sum((F.bit_count(F.col(f"mark_a.{s}").bitwiseXOR(F.col(f"mark_b.{s}"))) for s in SIGNATURE),
                 F.lit(0))
    return differ <= int(allowed)


def _needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents ``ids``, picked while reading if the ids are few
    enough to send to every executor, by a join otherwise."""
    ids = stored(ids.toDF("doc").distinct(), "needed-ids")
    few = ids.count() <= MOST_IDS_SENT
    return texts.join(F.broadcast(ids) if few else ids, "doc", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    pairs = stored(pairs, "pairs")
    needed = _needed(texts, pairs.select(F.explode(F.array("a", "b"))))
    left = needed.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    right = needed.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_b", 1 << 20):
            own = shingle_sets(batch.column("text_b"), size)
            other = shingle_sets(batch.column("text_a"), size)
            keep = []
            for x, y in zip(own, other):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(map_batches(pairs.join(left, "b").join(right, "a"), run, "a long, b long"), "links")


def _unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members (band, doc, label) of the buckets that hold several components."""
    labelled = stored(members.join(found.toDF("doc", "component"), "doc", "left").select(
        "band", "doc", F.coalesce("component", "doc").alias("label")), "labelled")
    open_ = (labelled.groupBy("band").agg(F.min("label").alias("_first"), F.max("label").alias("_last"))
             .filter("_first != _last").select("band"))
    return stored(labelled.join(open_, "band", "left_semi"), "unsettled")


def _in_blocks(rows: DataFrame, sizes: DataFrame, block: str, other: str) -> DataFrame:
    """Deal each group's rows to blocks of about ``BLOCK_SHINGLES``, every one of which
    meets every block of the ``other`` side."""
    return (rows.join(sizes, "group")
            .withColumn(block, F.pmod(F.xxhash64("doc"), F.col(f"n_{block}")))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)))
            .drop(f"n_{block}", f"n_{other}"))


def _outside_links(members: DataFrame, texts: DataFrame, counts: DataFrame, size: int,
                   percent: int) -> DataFrame:
    """Links (a, b) between a bucket's largest component and the documents outside it,
    and among those; of several links to one component, one is returned."""
    largest = (members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("group")))
    placed = stored(members.join(largest, "band").select("group", "doc", "label").distinct()
                    .join(counts.groupBy("doc").agg(F.sum("n_shingles").alias("n")), "doc"),
                    "placed")
    outside = F.col("label") != F.col("group")

    def blocks(total: Column) -> Column:
        return F.ceil((F.coalesce(total, F.lit(0)) + 1) / BLOCK_SHINGLES)

    sizes = placed.groupBy("group").agg(
        blocks(F.sum(F.when(outside, F.col("n")))).alias("n_i"), blocks(F.sum("n")).alias("n_j"))
    needed = _needed(texts, placed.select("doc"))
    rows = placed.join(needed, "doc")
    left = _in_blocks(rows.filter(outside).select("group", "doc", "label", "text"), sizes, "i", "j")
    right = _in_blocks(rows.select("group", "doc", "label", "text"), sizes, "j", "i")
    right = right.toDF(*right.columns)  # columns of its own, apart from those of left

    def run(asking: pa.Table, others: pa.Table) -> pa.Table:
        links = []
        if asking.num_rows and others.num_rows:
            sets = shingle_sets(others["text"].combine_chunks(), size)
            lengths = np.array([len(s) for s in sets])
            shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            docs, labels = others["doc"].to_numpy(), others["label"].to_numpy()
            for doc, label, own in zip(asking["doc"].to_pylist(), asking["label"].to_pylist(),
                                       shingle_sets(asking["text"].combine_chunks(), size)):
                first = np.searchsorted(shingles, own)
                n = np.searchsorted(shingles, own, "right") - first
                found = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                both = np.bincount(owner[found], minlength=len(sets))
                near = np.flatnonzero((100 * both >= percent * (len(own) + lengths - both))
                                      & (labels != label))
                near = near[np.unique(labels[near], return_index=True)[1]]
                links += [(doc, other) for other in docs[near].tolist()]
        release_memory()
        return pa.table([pa.array([a for a, _ in links], pa.int64()),
                         pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    keys = ("group", "i", "j")
    return stored(left.groupBy(*keys).cogroup(right.groupBy(*keys))
                  .applyInArrow(run, "a long, b long"), "outside-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc, n_shingles, component) for every row of ``docs``.

    Two documents are linked if their sets' intersection is at least
    ``percent`` per cent of the union; ``component`` is the smallest id that can be
    reached over links.  Documents of fewer words than a shingle have one
    shingle, all their words; documents without words (or null) are alone.  Ids
    must be whole numbers; rows with an id in common are one node, and rows
    with a null id are alone, with a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = stored(sketch(docs, id_col, text_col, shingle_words), "sketches")
    full = sketches.filter("n_shingles > 0 and doc is not null")
    sets = full.groupBy("set_a", "set_b").agg(F.min("doc").alias("first"))
    alike = stored(full.select("doc", "set_a", "set_b").join(sets, ["set_a", "set_b"])
                   .select("doc", "first"), "equal-sets")
    heads = full.join(alike.filter("doc = first").select("doc").distinct(), "doc", "left_semi")
    places = heads.select(F.explode("bands").alias("band"), "doc").distinct()
    places = stored(places, "bands")
    shared = (places.groupBy("band").agg(F.min("doc").alias("_first"), F.max("doc").alias("_last"))
              .filter("_first != _last").select("band"))
    members = stored(places.join(shared, "band"), "buckets")
    marks = heads.select("doc", F.struct(*SIGNATURE).alias("mark"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        likely = (pairs.distinct().join(marks.toDF("a", "mark_a"), "a")
                  .join(marks.toDF("b", "mark_b"), "b")
                  .filter(_may_match(percent / 100)).select("a", "b").distinct())
        return _confirmed(likely, texts, shingle_words, percent)

    links = alike.filter("doc != first").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    found = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    for turn in range(ROUNDS):
        # The first round takes the smallest id everywhere, which makes for few pairs.
        choice = F.xxhash64("band", "doc", F.lit(turn)) if turn else F.col("doc")
        if turn:
            members = _unsettled(members.select("band", "doc"), found)
        centers = members.groupBy("band").agg(F.min_by(F.struct(members.columns[1:]), choice).alias("c"))
        met = members.join(centers, "band").filter("doc != c.doc")
        met = met.filter("label != c.label") if turn else met
        more = confirmed(met.select(F.col("c.doc").alias("a"), F.col("doc").alias("b")))
        links = more.unionByName(found.select(F.col("component").alias("a"), F.col("node").alias("b")))
        found = stored(connected_components(links), "components")

    members = _unsettled(members.select("band", "doc"), found)
    more = _outside_links(members, texts, sketches.select("doc", "n_shingles"), shingle_words,
                          percent)
    if not more.isEmpty():
        found = stored(connected_components(more.unionByName(found.select(
            F.col("component").alias("a"), F.col("node").alias("b")))), "components")
    return (sketches.select("doc", "n_shingles")
            .join(found.toDF("doc", "component"), "doc", "left")
            .withColumn("component", F.coalesce("component", "doc")))

"""Language-model scores of texts from a probabilistic suffix tree over words.

The symbols are all different words and the end of a text.  A context is tried if
it occurs at least ``LEAST`` times, so that the tree grows with the corpus, and is
retained if the symbols after it diverge enough from those after its own suffix.
Next-symbol distributions are smoothed with the suffix's by modified Kneser-Ney
discounts, which are estimated from how many sequences occur once, twice and so on.
A text is scored with the longest retained suffix, of up to ``depth`` symbols, at
every place.

No machine holds the tree.  Texts are packed into blocks of bounded size.  For each
length of word sequences, a block asks once for each different one it has; the
asked sequences are dealt by hash to parts, which add up the blocks' own counts and
answer every block with the sums, in the order of its questions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .hashing import mix, words
from .storage import pieces, release_memory, ship_package, stored, with_fields

DEPTH = 3  # symbols of the longest context, unless the caller asks for more
LEAST = 20  # occurrences of a context that is tried
DIVERGENCE = 1.0  # least gain of a context, in nats for each next symbol it has seen
BLOCK_BYTES = 8 << 20
SPARE_BITS = 20
_UNIT = 1 << 20  # fractions are added as whole numbers of 1 / _UNIT, exact in any order
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ASKED = "part int, block int, kind int, keys binary, own binary"
_ANSWERS = ("block int, kind int, part int, sums binary, first binary, total long, seen long, "
            "n1 long, n2 long, n3 long, n4 long")


def pack(values: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, compressed by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).reshape(n)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Rising numbers, as their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack_sorted` was given."""
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def key_mask(tokens: int) -> np.uint64:
    """The leading bits of a hash that tell the word sequences of ``tokens`` tokens apart.

    A sequence shares them with any other one with a probability below 2 ** -SPARE_BITS,
    whatever the size of the corpus.  All bits of words are kept.
    """
    bits = min(64, -(-(tokens.bit_length() + SPARE_BITS) // 8) * 8)
    return np.uint64((1 << 64) - (1 << (64 - bits)))


def gain_of(length: int) -> int:
    """The kind of question for the gains of contexts; counts have their length as kind."""
    return -2 * length


def mass_of(length: int) -> int:
    """And for what is discounted after them."""
    return -2 * length - 1


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, where ``n`` sequences occur
    once, twice, three and four times."""
    share = n[0] / max(1, n[0] + 2 * n[1])
    off = [np.clip(i - (i + 1) * share * n[i] / max(1, n[i - 1]), 0.1, i) for i in (1, 2, 3)]
    return np.rint(np.array([0, *off]) * _UNIT) / _UNIT


class Level(NamedTuple):
    """A block's different sequences of one length.

    ``which`` has the sequence that ends at each place of the block, -1 if it is not
    counted; ``at`` a place of each sequence.  ``sums`` are the corpus's counts, and
    ``first`` marks the sequences that no other block answers for.
    """

    keys: np.ndarray
    which: np.ndarray
    at: np.ndarray
    sums: np.ndarray | None
    first: np.ndarray | None

    def counts(self) -> np.ndarray:
        """The count of the sequence that ends at each place, or 0."""
        return np.where(self.which >= 0, self.sums[self.which], 0) if len(self.sums) else \
            np.zeros(len(self.which), np.int64)


def read_levels(line: np.ndarray, keys: np.ndarray, answers: dict, length: int,
                mask: np.uint64) -> Iterator[Level]:
    """The levels of sequences of 1 to ``length`` symbols; all but the last need answers.

    ``line`` holds places in ``keys``; 0 is the end of a text and the start of the next.
    A sequence does not reach over it.
    """
    symbols = keys[line]
    hashes = symbols
    places = np.arange(len(line))
    inside = places - np.maximum.accumulate(np.where(line == 0, places, 0))
    inside[1:] = inside[:-1] + 1  # symbols before each place, with the start
    level = Level(keys, line, np.unique(line, return_index=True)[1], *answers.get(1, (None, None)))
    yield level
    for k in range(2, length + 1):
        frequent = np.flatnonzero((level.counts()[:-1] >= LEAST) & (inside[1:] >= k - 1)) + 1
        longer = mix(hashes[frequent - 1] * _FACTOR + symbols[frequent])
        found, at, own = np.unique(longer & mask, return_index=True, return_inverse=True)
        hashes = np.zeros(len(line), np.uint64)
        hashes[frequent] = longer
        which = np.full(len(line), -1, np.int32)
        which[frequent] = own
        level = Level(found, which, frequent[at], *answers.get(k, (None, None)))
        yield level


def gains(suffix: np.ndarray | int, context: Level, longer: Level,
          off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each context gains over its suffix by the next symbols this block answers for,
    and what is discounted from their counts.

    ``suffix`` is the count of the context's suffix at every place, or of all tokens.
    """
    out = np.zeros((2, len(context.keys)), np.int64)
    mine = longer.first & (longer.sums > 0)
    at, n = longer.at[mine], longer.sums[mine]
    own = context.which[at - 1]
    after_suffix = context.sums[context.which[at]]
    before = suffix if isinstance(suffix, int) else suffix[at - 1]
    gain = n * np.log(n / context.sums[own] * (before / after_suffix)) - DIVERGENCE
    np.add.at(out[0], own, np.rint(gain * _UNIT).astype(np.int64))
    np.add.at(out[1], own, (off[np.minimum(n, 3)] * _UNIT).astype(np.int64))
    return out[0], out[1]


def _answers_of(table: pa.Table) -> dict:
    """(sums, first) by kind of question."""
    found: dict[int, list] = {}
    for row in sorted(table.select(["kind", "part", "sums", "first"]).to_pylist(),
                      key=lambda r: (r["kind"], r["part"])):
        sums = unpack(row["sums"])
        first = np.unpackbits(np.frombuffer(row["first"], np.uint8), count=len(sums)).astype(bool)
        found.setdefault(row["kind"], []).append((sums, first))
    return {kind: tuple(map(np.concatenate, zip(*parts))) for kind, parts in found.items()}


def _complete(answers: dict, length: int) -> dict:
    """Levels that a block had nothing to ask for are empty."""
    none = np.zeros(0, np.int64), np.zeros(0, bool)
    return {k: answers.get(k, none) for k in range(mass_of(length), length + 1)}


def _add_up(asked: pa.Table) -> pa.Table:
    """Sum the blocks' values of each key of one part and kind; answer every block."""
    keys = [unpack_sorted(k) for k in asked["keys"].to_pylist()]
    own = np.concatenate([unpack(v) for v in asked["own"].to_pylist()])
    bounds = np.cumsum([0, *map(len, keys)])
    _, at, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.zeros(len(at), np.int64)
    np.add.at(sums, which, own)
    first = np.zeros(len(own), bool)
    first[at] = True
    back = sums[which]
    facts = [int(sums.sum()), int((sums > 0).sum()), *(int((sums == i).sum()) for i in (1, 2, 3, 4))]
    spans = list(zip(bounds[:-1], bounds[1:]))
    out = pa.table([
        asked["block"], asked["kind"], asked["part"],
        pa.array([pack(back[a:b]) for a, b in spans], pa.binary()),
        pa.array([np.packbits(first[a:b]).tobytes() for a, b in spans], pa.binary()),
        *[pa.array([x] + [0] * (asked.num_rows - 1), pa.int64()) for x in facts]],
        ["block", "kind", "part", "sums", "first", "total", "seen", "n1", "n2", "n3", "n4"])
    release_memory()
    return out


def _ask(blocks: DataFrame, answers: DataFrame, known: int, tokens: int, off: np.ndarray,
         parts: int, depth: int) -> DataFrame:
    """Answers on sequences one symbol longer than the ``known`` ones, and on the gains and
    discounts of the longest contexts whose next symbols are known."""
    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        line, keys, train = (unpack(block[c][0].as_py(), t) for c, t in (
            ("line", np.int64), ("keys", np.uint64), ("train", np.int64)))
        levels = list(read_levels(line, keys, _complete(_answers_of(found), known),
                                  min(known, depth) + 1, key_mask(tokens)))
        asked = []
        if known <= depth:
            new = levels[known]
            counted = (new.which >= 0) & (train > 0)
            asked.append((known + 1, new.keys, np.bincount(new.which[counted], minlength=len(new.keys))))
        if known > 1:
            context = levels[known - 2]
            tried = context.sums >= LEAST
            suffix = levels[known - 3].counts() if known > 2 else tokens
            gain, mass = gains(suffix, context, levels[known - 1], off)
            asked += [(gain_of(known - 1), context.keys[tried], gain[tried]),
                      (mass_of(known - 1), context.keys[tried], mass[tried])]
        rows = []
        for kind, keys, own in asked:
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            rows += [(p, kind, pack_sorted(keys[a:b]), pack(own[a:b].astype(np.int64)))
                     for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        release_memory()
        part, kind, keys, own = zip(*rows) if rows else [()] * 4
        return pa.table([pa.array(part, pa.int32()), pa.array([block["block"][0].as_py()] * len(part), pa.int32()),
                         pa.array(kind, pa.int32()), pa.array(keys, pa.binary()), pa.array(own, pa.binary())],
                        ["part", "block", "kind", "keys", "own"])

    asked = (blocks.select("block", "line", "keys", "train").groupBy("block")
             .cogroup(answers.groupBy("block")).applyInArrow(run, _ASKED))
    return stored(asked.groupBy("kind", "part").applyInArrow(_add_up, _ANSWERS), "sequence-counts")


def _packed(placed: DataFrame) -> DataFrame:
    """One row for each block: its texts' other columns, and their words as numbers."""
    def run(texts: pa.Table) -> pa.Table:
        hashes = [np.zeros(1, np.uint64)]
        for batch in pieces(texts.to_batches(), "text", 1 << 20):
            found = words(batch.column("text"))
            hashes.append(np.insert(found.hashes, found.offsets[1:], np.uint64(0)))
        keys, line = np.unique(np.concatenate(hashes), return_inverse=True)
        sizes = np.diff(np.flatnonzero(line == 0))
        train = np.concatenate([[0], np.repeat(texts["train"].to_numpy(), sizes)])
        rows = texts["row"].combine_chunks()
        kind = pa.list_(pa.field("element", rows.type, nullable=False))
        out = pa.table([
            texts["block"][:1].combine_chunks(),
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows, type=kind),
            *[pa.array([pack(x)], pa.binary()) for x in (
                line.astype(np.int64), keys, train.astype(np.int64))]],
            ["block", "rows", "line", "keys", "train"])
        release_memory()
        return out

    return placed.groupBy("block").applyInArrow(run, with_fields(
        placed.select("block", F.array("row").alias("rows")), "line binary, keys binary, train binary"))


def score_texts(df: DataFrame, train: Column, text_col: str = "text",
                depth: int = DEPTH) -> DataFrame:
    """Score every whole text, learning from the rows where ``train`` is true.

    Returns the rows' other columns and the scores, without the texts.  A text's
    tokens are its words, with A-Z lower-cased, and one end.  New columns:
    ``n_tokens``; ``n_known``, tokens seen in training; ``train_tokens``, all
    tokens of the training texts; ``base_score``, the log10 probability from
    single token counts with one added to each; ``score``, the tree's log10
    probability.  Null and empty texts are an end only.  A null ``train`` counts as
    false.  Existing columns of the new names are replaced.  Repeated rows are texts
    like others, and a text of any length is scored as a whole, in one task.

    Contexts have up to ``depth`` symbols.  Each further one takes another pass over
    the blocks; without a limit, a text that is repeated ``LEAST`` times would have
    contexts as long as itself.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new and c != text_col]
    rows = df.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.col(text_col).alias("text"),
                     F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    n_blocks = max(1, -(-(size or 0) // BLOCK_BYTES))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(n_blocks)).cast("int"))
    spark = df.sparkSession
    ship_package(spark)
    blocks = stored(_packed(placed), "word-blocks")
    answers = spark.createDataFrame([], _ANSWERS)
    tokens = seen = 0
    off = [np.zeros(4)]  # by length of the context
    for known in range(depth + 2):
        found = _ask(blocks, answers, known, tokens, off[-1], n_blocks, depth)
        answers = answers.unionByName(found) if known else found
        if known <= depth:
            total, different, *often = (x or 0 for x in found.filter("kind > 0").agg(
                *map(F.sum, ("total", "seen", "n1", "n2", "n3", "n4"))).first())
            if known:
                off.append(discounts(often))
            else:
                tokens, seen = total, different

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        line, keys = unpack(block["line"][0].as_py()), unpack(block["keys"][0].as_py(), np.uint64)
        answers = _complete(_answers_of(found), depth + 1)
        p = before = None
        for k, level in enumerate(read_levels(line, keys, answers, depth + 1, key_mask(tokens))):
            counts = level.counts()
            if not k:
                single, known = (counts + 1) / (tokens + seen + 1), counts > 0
                p = single
            else:
                gain, mass = np.zeros((2, len(before.keys)), np.int64)
                gain[before.sums >= LEAST] = answers[gain_of(k)][0]
                mass[before.sums >= LEAST] = answers[mass_of(k)][0]
                after = np.flatnonzero(level.which >= 0)
                own = before.which[after - 1]
                after, own = after[gain[own] > 0], own[gain[own] > 0]
                p = p.copy()
                p[after] = (counts[after] - off[k][np.minimum(counts[after], 3)]
                            + mass[own] / _UNIT * p[after]) / before.sums[own]
            before = level
        ends = np.flatnonzero(line == 0)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[1:], ends[:-1])

        out = pa.table([block["rows"].combine_chunks().flatten(), pa.array(np.diff(ends)), pa.array(by_text(known.astype(np.int64))),
                        pa.array(by_text(np.log10(single))), pa.array(by_text(np.log10(p)))],
                       ["row", "n_tokens", "n_known", "base_score", "score"])
        release_memory()
        return out

    schema = with_fields(blocks.select(F.col("rows")[0].alias("row")),
                         "n_tokens long, n_known long, base_score double, score double")
    scored = (blocks.select("block", "rows", "line", "keys").groupBy("block")
              .cogroup(answers.groupBy("block")).applyInArrow(run, schema))
    return scored.select(
        *[F.col(f"row.`{c}`") for c in scored.schema["row"].dataType.names if c != "_"],
        "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score")

"""Counting byte-pair tokens with a compiled finite-state transducer.

A byte-level tokenizer's merges are compiled into a deterministic transducer
over bytes whose transitions carry the number of tokens they add.  A state
holds what can still matter: every way in which the word's end may begin a
longer token, with the token before that place and the number of tokens up to
it.  States and transitions are made when a text first needs them.

A chunk of a longer text becomes a map from the state before it to the state
after it and the tokens added between.  Such maps compose associatively, so
the chunks of a text are counted in parallel and joined by a tree of
compositions.  Where words begin is settled by the few characters around a
place, so a chunk that is read with some text on both sides knows the words
that reach into it, and with them the states in which it can be entered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from .bpe import Merges, byte_letters
from .storage import map_batches, pieces, with_fields

CACHE_WORDS = 250_000  # counted words remembered by each worker
MAX_STATES = 300_000  # compiled states kept; beyond, compiling starts anew
#: The words that byte-level merges work on.  \\s is Unicode white space.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
    .replace(r"\S", r"\P{White_Space}"))
BEFORE, AFTER = 1024, 32  # characters read on either side of a chunk
UNSURE = 64  # of those before it, so many may be cut into words wrongly
STARTS = 256  # places where a word longer than BEFORE is taken to begin
START = ((0, -1, 0),)  # the state before a word
RUN_BYTES = 1 << 16  # bytes between checks of the number of states
MAPS_A_GROUP = 64  # neighbouring chunks whose maps are composed in one step

State = tuple[tuple[int, int, int], ...]  # (tree node, token before it, tokens up to it - all)
MAP = "array<struct<entry string, state string, tokens long>>"


class Transducer:
    """The compiled merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]):
            raise ValueError(f"{path}: this kind of tokenizer file is not supported")
        vocab = model["vocab"]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.byte_ids = [vocab[c] for c in letters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.parts = {i: (i,) for i in self.byte_ids}  # a token's bytes, as ids
        # The tokens' spellings as a tree: (node, byte) -> node; node -> token.
        self.tree: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = {0}
        for text in [*letters, *(a + b for a, b in pairs)]:
            node = 0
            for byte in map(value.__getitem__, text):
                self.inner.add(node)
                node = self.tree.setdefault((node, byte), len(self.tree) + 1)
            self.token_at[node] = vocab[text]
            self.parts[vocab[text]] = tuple(self.byte_ids[value[c]] for c in text)
        self.special = re.compile("|".join(
            re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"]
               for t in spec["added_tokens"]):
            raise ValueError(f"{path}: special tokens with white space are not supported")
        if any(len(t["content"]) >= AFTER for t in spec["added_tokens"]):
            raise ValueError(f"{path}: special tokens of {AFTER} characters are not supported")
        self.words: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[State, int] = {START: 0}
        self.content = [START]
        self.steps: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def _follows(self, before: int, token: int) -> bool:
        """Whether merging leaves ``token`` whole after ``before`` (-1: at the start)."""
        found = self.fits.get((before, token))
        if found is None:
            wanted = [token] if before < 0 else [before, token]
            symbols = [s for t in wanted for s in self.parts[t]]
            found = self.fits[before, token] = self.merges.apply(symbols) == wanted
        return found

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: next state and tokens added (may be negative)."""
        open_, last, added = [], -1, 0
        for node, before, count in self.content[state]:
            node = self.tree.get((node, byte), -1)
            if node < 0:
                continue
            token = self.token_at.get(node, -1)
            if token >= 0 and last < 0 and self._follows(before, token):
                last, added = token, count + 1
            if node in self.inner:
                open_.append((node, before, count))
        target = self._number((*((n, b, c - added) for n, b, c in open_), (0, last, 0)))
        self.steps[state << 8 | byte] = step = (target, added)
        return step

    def _number(self, content: State) -> int:
        number = self.states.setdefault(content, len(self.content))
        if number == len(self.content):
            self.content.append(content)
        return number

    def run(self, content: State, text: str) -> tuple[State, int]:
        """The state after ``text``, part of one word, and the tokens added."""
        data, total = text.encode(), 0
        for at in range(0, len(data), RUN_BYTES):
            if len(self.content) > MAX_STATES:
                self._restart()
            state = self._number(content)
            for byte in data[at:at + RUN_BYTES]:
                step = self.steps.get(state << 8 | byte) or self._compile(state, byte)
                state = step[0]
                total += step[1]
            content = self.content[state]
        return content, total

    def count_word(self, word: str) -> int:
        """Run the transducer over one word."""
        total = self.run(START, word)[1]
        if len(word) < 64:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            self.words[word] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special string in it is one token."""
        get, run = self.words.get, self.count_word
        found = self.special.split(text)
        return len(found) - 1 + sum(
            get(w) or run(w) for part in found for w in WORD.findall(part))

    def spans(self, text: str) -> Iterator[tuple[int, int, bool]]:
        """Start and end of every word, and whether it is a special string."""
        at = 0
        for found in self.special.finditer(text):
            yield from ((*w.span(), False) for w in WORD.finditer(text, at, found.start()))
            yield *found.span(), True
            at = found.end()
        yield from ((*w.span(), False) for w in WORD.finditer(text, at))

    def entries(self, begun: str, starts: int) -> set[State]:
        """States after ``begun`` for a word that starts at one of its first ``starts`` places."""
        states: set[State] = set()
        for i, char in enumerate(begun):
            if i < starts:
                states.add(START)
            states = {self.run(state, char)[0] for state in states}
        return states

    def chunk_map(self, text: str, start: int, end: int) -> list[tuple[str, str, int]]:
        """``text[start:end]`` as (state before, state after, tokens added).

        The rest of ``text`` is what surrounds the chunk, :data:`BEFORE` and
        :data:`AFTER` characters of it where there are so many.  The map has
        every state in which the chunk can be entered, unless one word fills all
        of the text before it: then, those of a word begun at different places.
        """
        entered, leaves, inner = {START: (START, 0)}, None, 0
        for a, b, special in self.spans(text):
            if b <= start:
                continue
            if a >= end:
                break
            if special:  # counted where it starts
                inner += a >= start
            elif a < start:
                known = a >= UNSURE or start < BEFORE
                before = self.entries(text[a:start], 1 if known else STARTS)
                entered = {s: self.run(s, text[start:min(b, end)]) for s in before}
                if b <= end:
                    entered = {s: (START, n) for s, (_, n) in entered.items()}
            elif b > end:
                leaves, tokens = self.run(START, text[a:end])
                inner += tokens
            else:
                word = text[a:b]
                inner += self.words.get(word) or self.count_word(word)
        return [(digest(s), digest(leaves or after), n + inner)
                for s, (after, n) in entered.items()]


def digest(state: State) -> str:
    """A short name of a state, the same in every worker."""
    return blake2b(repr(state).encode(), digest_size=16).hexdigest()


@lru_cache(maxsize=1)
def load(path: str) -> Transducer:
    """The transducer of ``path``, compiled once by each worker."""
    return Transducer(path)


def composed(maps: Column) -> Column:
    """The map that leads through all ``maps`` of an array in order.  Where one lacks
    the state that the maps before it lead to, state and tokens are null."""
    def through(x: Column, y: Column) -> Column:
        return F.struct(x["entry"].alias("entry"), y["state"].alias("state"),
                        (x["tokens"] + y["tokens"]).alias("tokens"))

    def then(first: Column, second: Column) -> Column:
        return F.transform(first, lambda x: through(x, F.get(
            F.filter(second, lambda y: y["entry"] == x["state"]), F.lit(0))))

    return F.reduce(F.slice(maps, 2, F.size(maps)), maps[0], then)


def compose_neighbours(chunks: DataFrame, size: int) -> DataFrame:
    """One map for every ``size`` neighbouring places of a text."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "map")))
    return (chunks.groupBy("_text_key", F.floor(F.col("place") / size).cast("int").alias("_group"))
            .agg(composed(F.transform(ordered, lambda c: c["map"])).alias("map"))
            .withColumnRenamed("_group", "place"))


def chunk_counts(texts: DataFrame, tokenizer: str, chunk_chars: int) -> DataFrame:
    """``_text_key, _tokens`` for every ``_text_key, _text``, counted in chunks.

    ``_tokens`` is null for a text in which a chunk was entered in a state that
    its map lacks (see :meth:`Transducer.chunk_map`).
    """
    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(tokenizer)
        for batch in pieces(batches, "part"):
            found = []
            for text, start in zip(batch.column("part").to_pylist(),
                                   batch.column("start").to_pylist()):
                chunk = model.chunk_map(text, start, min(len(text), start + chunk_chars))
                found.append([{"entry": e, "state": s, "tokens": n} for e, s, n in chunk])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_text_key"), batch.column("place"),
                 pa.array(found, pa.list_(pa.struct([("entry", pa.string()), ("state", pa.string()),
                                                     ("tokens", pa.int64())])))],
                ["_text_key", "place", "map"])

    places = F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / chunk_chars).cast("int"))
    first = F.col("place") * chunk_chars
    parts = (texts.select("_text_key", "_text", F.explode(places).alias("place"))
             .withColumn("start", F.least(first, F.lit(BEFORE)))
             .select("_text_key", "place", "start", F.substring(
                 "_text", first - F.col("start") + 1,
                 F.col("start") + chunk_chars + AFTER).alias("part")))
    chunks = (map_batches(parts, maps, f"_text_key string, place int, map {MAP}")
              .groupBy("_text_key", "place").agg(F.any_value("map").alias("map")))
    groups = compose_neighbours(chunks, MAPS_A_GROUP)
    whole = compose_neighbours(groups, 1 << 30)
    return whole.select("_text_key", F.col("map")[0]["tokens"].alias("_tokens"))


def count_tokens(df: DataFrame, tokenizer: str, text_col: str = "text",
                 count_col: str = "n_tokens", chunk_chars: int = 1 << 20) -> DataFrame:
    """Add the number of tokens of every whole text (null or empty: 0).

    ``tokenizer`` is a byte-level tokenizer file that every executor can open.
    Texts of more than ``chunk_chars`` characters are counted in chunks, spread
    over tasks; one whose chunks do not fit together is counted again as a whole.
    Repeated rows all stay.  An existing column ``count_col`` is replaced.
    """
    base = df.drop(count_col)
    text = F.col(f"`{text_col}`")
    long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(tokenizer)
        for batch in pieces(batches, text_col):
            counts = [model.count(t or "") for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             [*batch.schema.names, count_col])

    @F.pandas_udf("long")
    def left_over(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else load(tokenizer).count(t)).astype("Int64")

    short_counts = map_batches(base.filter(~long), whole, with_fields(base, f"`{count_col}` long"))
    keyed = base.filter(long).withColumn("_text_key", F.sha2(text, 256))
    counts = chunk_counts(keyed.select("_text_key", text.alias("_text")), tokenizer, chunk_chars)
    tokens = F.coalesce("_tokens", left_over(F.when(F.col("_tokens").isNull(), text)))
    return short_counts.unionByName(keyed.join(counts, "_text_key").withColumn(count_col, tokens)
                                    .drop("_text_key", "_tokens"))

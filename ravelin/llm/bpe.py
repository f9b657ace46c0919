"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Encoding keeps a word's symbols in a doubly linked list and its possible
merges in a priority queue by rank; entries whose symbols have changed since
are stale and are skipped.  Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .storage import map_batches, pieces, with_fields

CACHE_WORDS = 100_000  # encoded words remembered by each worker


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merges:
    """The merges of a vocabulary.  A pair of symbols is one number; a merge is known
    by its rank, which tells the symbol that the pair becomes."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        """``pairs``: left, right and joined symbol, by rank."""
        self.ranks = {a << 20 | b: rank for rank, (a, b, _) in enumerate(pairs)}
        self.joined = [joined for _, _, joined in pairs]

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge neighbours by rank, leftmost first among equals, until none can be."""
        rank_of, n = self.ranks.get, len(symbols)
        queue = []  # rank * n + place
        for i in range(n - 1):
            rank = rank_of(symbols[i] << 20 | symbols[i + 1])
            if rank is not None:
                queue.append(rank * n + i)
        if not queue:
            return symbols
        symbols = symbols.copy()
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = right[i]
            if j == n or symbols[i] < 0 or rank_of(symbols[i] << 20 | symbols[j]) != rank:
                continue  # stale
            joined = self.joined[rank]
            symbols[i], symbols[j] = joined, -1
            right[i] = j = right[j]
            if j < n:
                left[j] = i
                rank = rank_of(joined << 20 | symbols[j])
                if rank is not None:
                    heapq.heappush(queue, rank * n + i)
            j = left[i]
            if j >= 0:
                rank = rank_of(symbols[j] << 20 | joined)
                if rank is not None:
                    heapq.heappush(queue, rank * n + j)
        return [s for s in symbols if s >= 0]


class WordTokenizer:
    """A tokenizer file's normaliser, splitter, merges and vocabulary.

    Supports files whose text is normalised by NFC, white-space replacement and
    lower-casing, split by one pattern whose matches are the words, and encoded
    by byte-level merges with a mark at the end of each word.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if (model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"]
                or split.get("type") != "Split" or not split["invert"]):
            raise ValueError(f"{path}: this kind of tokenizer file is not supported")
        self.vocab = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges([(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs])
        letters = byte_letters()
        self.inner = [self.vocab[c] for c in letters]
        self.final = [self.vocab[c + end] for c in letters]
        # In these patterns \s is Unicode white space.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.strings = [""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for text, i in [*self.vocab.items(), *self.special.items()]:
            self.strings[i] = text
        self.cache: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.final[data[-1]]
        ids = self.merges.apply(ids)
        found = array("i", ids).tobytes()
        if len(word) < 64:
            if len(self.cache) >= CACHE_WORDS:
                self.cache.clear()
            self.cache[word] = found
        return found

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        get, make = self.cache.get, self._encode_word
        return b"".join([get(w) or make(w) for w in self.words.findall(text.lower())])

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; special strings in it become their own ids."""
        out, start = [], 0
        for found in self.specials.finditer(text):
            out += [self._encode_plain(text[start:found.start()]),
                    array("i", [self.special[found[0]]]).tobytes()]
            start = found.end()
        return np.frombuffer(b"".join([*out, self._encode_plain(text[start:])]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings of ``ids``, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, read once by each worker."""
    return WordTokenizer(path)


Batches = Iterator[pa.RecordBatch]


def encoding(tokenizer: str, text_col: str = "text",
             ids_col: str = "ids") -> Callable[[Batches], Batches]:
    """The work of :func:`encode` on record batches."""
    def run(batches: Batches) -> Batches:
        model = load(tokenizer)
        for batch in pieces(batches, text_col, 1 << 20):
            found = [model.encode(t or "") for t in batch.column(text_col).to_pylist()]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids],
                                             [*batch.schema.names, ids_col])
    return run


def decoding(tokenizer: str, ids_col: str = "ids",
             text_col: str = "decoded") -> Callable[[Batches], Batches]:
    """The work of :func:`decode` on record batches."""
    def run(batches: Batches) -> Batches:
        model = load(tokenizer)
        for batch in pieces(batches, ids_col, 1 << 20):
            rows = batch.column(ids_col)
            ids = rows.flatten().to_numpy().tolist()
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy()).tolist()
            found = [model.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             [*batch.schema.names, text_col])
    return run


def encode(df: DataFrame, tokenizer: str, text_col: str = "text",
           ids_col: str = "ids") -> DataFrame:
    """Add the token ids of every text (null or empty: none) as an array of int.

    ``tokenizer`` is a file that every executor can open.  An existing column
    ``ids_col`` is replaced.
    """
    base = df.drop(ids_col)
    return map_batches(base, encoding(tokenizer, text_col, ids_col),
                       with_fields(base, f"`{ids_col}` array<int>"))


def decode(df: DataFrame, tokenizer: str, ids_col: str = "ids",
           text_col: str = "decoded") -> DataFrame:
    """Add the text of every id array (null or empty: the empty text)."""
    base = df.drop(text_col)
    return map_batches(base, decoding(tokenizer, ids_col, text_col),
                       with_fields(base, f"`{text_col}` string"))


def round_trip(df: DataFrame, tokenizer: str, text_col: str = "text",
               finish: Callable[[Batches], Batches] | None = None,
               fields: str = "ids array<int>, decoded string") -> DataFrame:
    """Encode every text and decode its ids again in one pass: columns ids and decoded.

    ``finish`` may turn the batches, which then hold all columns, into others
    before they leave the worker; ``fields`` are those it adds.  The result has
    the other columns of ``df``, without the text, and these fields.
    """
    base = df.drop(text_col, "ids", "decoded")
    schema = with_fields(base, fields)
    encoded, decoded = encoding(tokenizer, text_col), decoding(tokenizer)

    def run(batches: Batches) -> Batches:
        found = decoded(encoded(batches))
        for batch in finish(found) if finish else found:
            yield batch.select(schema.names)

    return map_batches(df.drop("ids", "decoded"), run, schema)

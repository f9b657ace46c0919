"""Vectorised word and shingle hashes of text columns, in numpy.

Words are maximal runs of bytes other than space and 0x09-0x0D, compared
after lower-casing A-Z.  A whole Arrow string column is hashed at once: a
random 64-bit value per byte is weighted by a power of an odd base, so that a
word's hash is a difference of prefix sums.  Equal words always have equal
hashes; different words share one with probability about 2**-64 a pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 18  # bytes hashed at a time


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSES = _powers(_BASE_INVERSE, _SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of a text column: ``hashes[offsets[i]:offsets[i + 1]]`` are row i's."""

    hashes: np.ndarray
    offsets: np.ndarray


def words(texts: pa.Array) -> Words:
    """Hash the words of every text; null and empty texts have none."""
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)  # a word cannot continue over these
    edge[1:-1] = space[:-1]
    edge[bounds] = True
    first = np.flatnonzero(~space & edge[:-1])
    edge[1:-1] = space[1:]
    edge[bounds] = True
    last = np.flatnonzero(~space & edge[1:]) + 1
    return Words(_hash_spans(data, first, last), np.searchsorted(first, bounds))


def _hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    out = np.empty(len(first), np.uint64)
    i = 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(last, first[i] + _SEGMENT, "right")))
        start, size = first[i], int(last[j - 1] - first[i])
        long = size > _SEGMENT  # one word longer than a segment
        weights = _powers(_BASE, size) if long else _POWERS[:size]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[data[start:start + size]] * weights, out=sums[1:])
        a, b = first[i:j] - start, last[i:j] - start
        shift = np.ones(1, np.uint64) if long else _INVERSES[a]
        out[i:j] = mix((sums[b] - sums[a]) * shift + (b - a).astype(np.uint64))
        i = j
    return out


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's shingles of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    found = words(texts)
    h, bounds = found.hashes, found.offsets
    total = len(h)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][row] - np.arange(total)  # words from here to the text's end
    joined = np.zeros(total, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + np.where(left > k, padded[k:k + total], np.uint64(0))
    joined = mix(joined)
    starts = (left >= size) | ((counts[row] < size) & (left == counts[row]))
    kept, ends = joined[starts], np.concatenate([[0], np.cumsum(starts)])[bounds]
    return [np.unique(kept[a:b]) for a, b in zip(ends[:-1], ends[1:])]

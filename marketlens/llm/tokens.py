"""Word hashes for whole Arrow columns of text, computed with numpy.

Texts are read as one byte array, so a batch costs a few vector operations
instead of one Python call per word. A word is a run of bytes from a given
class; its 64-bit hash is a polynomial over random byte values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
BLOCK_BYTES = 1 << 20
"""Bytes hashed at once; a longer single word enlarges the block."""

_SEED = np.random.Generator(np.random.PCG64(20240611))
_BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_NGRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a batch: their hashes, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray


def byte_class(members: bytes, inside: bool = True) -> np.ndarray:
    """A 256-entry mask of the bytes that words consist of."""
    mask = np.full(256, not inside)
    mask[list(members)] = inside
    return mask


NOT_WHITESPACE = byte_class(WHITESPACE, inside=False)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & ((1 << 64) - 1)))
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    return _tables["up"], _tables["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's bounds in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word.

    A word is a run of bytes of one class (class 0 lies between words) and never spans two texts.
    """
    padded = np.zeros(len(data) + 2, np.uint8)
    padded[1:-1] = classes[data]
    changes = padded[1:] != padded[:-1]
    changes[bounds] = True
    inside = padded[1:-1] != 0
    return np.flatnonzero(inside & changes[:-1]), np.flatnonzero(inside & changes[1:]) + 1


def hash_words(column: pa.Array, classes: np.ndarray = NOT_WHITESPACE, fold: np.ndarray | None = None) -> Words:
    """Hash every word of every text; ``fold`` maps bytes first, for example to lower case."""
    data, bounds = text_bytes(column)
    starts, ends = word_bounds(data, bounds, classes)
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        span = int(ends[last - 1] - origin)
        up, down = _power_tables(max(span, BLOCK_BYTES))
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[data[origin : origin + span]] * up[:span], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return Words(mix(hashes), np.searchsorted(starts, bounds))


def hash_ngrams(words: np.ndarray, starts: np.ndarray, n: int, base: np.uint64 = _NGRAM_BASE) -> np.ndarray:
    """Hash of the ``n`` words from each start; the caller keeps starts within one text."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(n):
        total = total * base + words[starts + k]
    return mix(total)


def ngram_starts(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all n-grams that lie within one text, and the number of each text's n-grams."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return ranges(bounds[:-1], counts), counts


def ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers first, first + 1, ... of every range, one after another."""
    total = int(counts.sum())
    return np.arange(total, dtype=np.int64) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last

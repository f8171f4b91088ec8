"""Numpy helpers over the bytes of a whole batch of texts: words, rolling hashes and sliding minima.

Functions take and return flat arrays that cover all rows of a batch at once. ``bounds[i]:bounds[i + 1]`` are the
items of row ``i``. Hashes depend on content alone, never on the place in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier for rolling hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Texts are hashed in slices of about this many bytes, which bounds the working arrays; a longer text is one slice.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Byte spans of all words of a batch, with each row's range of words."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def byte_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its rows; a null has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, cut before they exceed ``limit`` bytes of text."""
    _, bounds = byte_rows(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte stays."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def split_words(data: np.ndarray, rows: np.ndarray) -> Words:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[rows] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[rows] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(start, end, np.searchsorted(start, rows))


def pack(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another; spans are sorted and do not overlap."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] = 1
    inside[end] -= 1
    return data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64; tables are kept by rounded size."""
    return _powers(base, 1 << max(16, int(size).bit_length()))[:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = values + np.uint64(seed * BASE % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A fixed random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running hashes from which ``span_hashes`` reads the hash of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start])


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return span_hashes(prefix_hashes(BYTE_VALUES[data]), words.start, words.end)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``size`` items inside a row, and each row's range of windows."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    ranges = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(ranges[-1]) + np.repeat(bounds[:-1] - ranges[:-1], counts), ranges


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of ``values[i : i + size]`` for every full window."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[: len(out) - step], out[step:])
        width += step
    return out


def row_of(bounds: np.ndarray) -> np.ndarray:
    """Row number of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

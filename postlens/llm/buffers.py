"""Hashes over many texts at once: numpy on the bytes of an Arrow text column, without a Python object per word."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the bounds of each; NULL is empty."""
    return binary_bytes(pa.compute.fill_null(column, ""))


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values, none of them NULL, end to end, and the bounds of each."""
    filled = column.cast(pa.large_string() if pa.types.is_string(column.type) else pa.large_binary())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    return _powers(int(base), 1 << max(10, int(n - 1).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(units: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; entry i covers the first i units."""
    out = np.zeros(len(units) + 1, dtype=np.uint64)
    np.cumsum(units.astype(np.uint64) * powers(BASE, len(units)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``start`` to ``end``, equal for equal content wherever it lies."""
    return (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of all words of all texts."""
    solid = ~SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    # A text's bounds part words too.
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, bounds: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts: hash, first byte and end byte of each, and the word bounds of each text."""
    if fold:
        data = fold_case(data)
    first, end = word_spans(data, bounds)
    hashed = mix(span_hashes(prefix_hashes(data + np.uint8(1)), first, end) + (end - first).astype(np.uint64))
    return hashed, first, end, np.searchsorted(first, bounds)


def gram_hashes(units: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive units."""
    if len(units) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(units) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = out * BASE + units[k:k + len(out)]
    return mix(out)

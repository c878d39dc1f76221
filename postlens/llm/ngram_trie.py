"""A compact n-gram language model: a trie of word successors in Elias-Fano code, with quantised probabilities.

Each level of the trie holds the successors of all nodes above it, one context after the other.  Pointers say where a
context's successors begin.  Both pointers and successors only ever rise, so Elias-Fano code stores them in little more
space than they need and can still be searched in place.  A trie is one run of bytes and can be read from a mapped file.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

# Probabilities are kept as steps on a scale of log10; the last step stands for 10**-LOWEST.
LOWEST = 24.0
_STEPS = (1 << 16) - 1


class Rising:
    """A rising sequence of whole numbers in Elias-Fano code.

    Low bytes are stored as they are.  The rest is a bit string with a one for each number and a zero after all numbers
    that share the same high part, so the numbers with a given high part lie between two zeros.
    """

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray) -> None:
        self.n, self.width, self.low, self.high = n, width, low, high
        self._ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))

    @classmethod
    def of(cls, values: np.ndarray) -> Rising:
        values = values.astype(np.uint64)
        n = len(values)
        spread = int(values[-1]) // n if n else 0
        width = -(-spread.bit_length() // 8)
        low = np.ascontiguousarray(values).view(np.uint8).reshape(n, 8)[:, :width].ravel()
        top = _high(values, width)
        bits = np.zeros((int(top[-1]) if n else 0) + n + 2, dtype=np.uint8)
        bits[top + np.arange(n)] = 1
        packed = np.packbits(bits, bitorder="little")
        return cls(n, width, low, np.concatenate((packed, np.zeros(-len(packed) % 8, np.uint8))).view(np.uint64))

    def values(self) -> np.ndarray:
        """All numbers, decoded at once."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        return self._join(ones - np.arange(self.n), np.arange(self.n))

    def get(self, index: np.ndarray) -> np.ndarray:
        return self._join(self._select(index, one=True) - index, index)

    def find(self, value: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The index of each value within its own range of indices, or -1."""
        top = _high(value.astype(np.uint64), self.width)
        last = len(self.high) * 64 - self.n - 1
        inside = np.minimum(top, last)
        low = np.maximum(begin, np.where(inside > 0, self._select(np.maximum(inside - 1, 0), one=False) - inside + 1, 0))
        high = np.minimum(end, self._select(inside, one=False) - inside)
        high = np.where(top > last, low, high)
        wanted, stop = value.astype(np.int64), high
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, 0)
            less = open_ & (self._join(top, middle) < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        hit = low < stop
        hit[hit] = self._join(top[hit], low[hit]) == wanted[hit]
        return np.where(hit, low, -1)

    def _join(self, top: np.ndarray, index: np.ndarray) -> np.ndarray:
        out = top.astype(np.int64) << (8 * self.width) if self.width < 8 else np.zeros(len(index), dtype=np.int64)
        for k in range(self.width):
            out |= self.low[index * self.width + k].astype(np.int64) << (8 * k)
        return out

    def _select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """The places of the k-th ones or zeros, counted from 0."""
        before = self._ones if one else np.arange(len(self._ones)) * 64 - self._ones
        word = np.searchsorted(before, k, side="right") - 1
        rest, bits = k - before[word], self.high[word] if one else ~self.high[word]
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            lower = bits & np.uint64((1 << half) - 1)
            count = np.bitwise_count(lower).astype(np.int64)
            up = rest >= count
            rest, place = rest - count * up, place + half * up
            bits = np.where(up, bits >> np.uint64(half), lower)
        return place

    def parts(self) -> list[np.ndarray]:
        return [np.array([self.n, self.width], dtype=np.int64), self.low, self.high]

    @classmethod
    def read(cls, parts: Iterator[np.ndarray]) -> Rising:
        (n, width), low, high = next(parts).view(np.int64), next(parts), next(parts).view(np.uint64)
        return cls(int(n), int(width), low, high)

    def pack(self) -> bytes:
        return b"".join(_framed(self.parts()))

    @classmethod
    def unpack(cls, data: bytes) -> Rising:
        return cls.read(_unframed(np.frombuffer(data, dtype=np.uint8)))


def _high(values: np.ndarray, width: int) -> np.ndarray:
    return (values >> np.uint64(8 * width)).astype(np.int64) if width < 8 else np.zeros(len(values), dtype=np.int64)


def _framed(parts: list[np.ndarray]) -> Iterator[bytes]:
    """Each part after its length, filled up to whole words so that any part can be read in place."""
    for part in parts:
        data = part.tobytes()
        yield len(data).to_bytes(8, "little") + data + bytes(-len(data) % 8)


def _unframed(data: np.ndarray) -> Iterator[np.ndarray]:
    at = 0
    while at < len(data):
        size = int(data[at:at + 8].view(np.int64)[0])
        yield data[at + 8:at + 8 + size]
        at += 8 + size + -size % 8


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.round(np.clip(-logs / LOWEST, 0, 1) * _STEPS).astype(np.uint16)


def restore(steps: np.ndarray) -> np.ndarray:
    return steps * (-LOWEST / _STEPS)


class Trie:
    """Smoothed log10 probabilities of words after the words before them.

    ``levels`` has one entry for each length of n-gram from 2: pointers, successors, the quantised probability of each
    and the quantised weight it gives, as a context, to the shorter context.  Level 1 is all words, so it has
    probabilities and weights only.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, levels: list[tuple]) -> None:
        self.words, self.weights, self.levels = words, weights, levels

    @classmethod
    def build(cls, words: np.ndarray, weights: np.ndarray, levels: list[tuple]) -> Trie:
        """``levels`` lists, for each length from 2, contexts, next words, log10 probabilities and weights in order."""
        made, above = [], len(words)
        for context, word, logs, weight in levels:
            pointers = np.searchsorted(context, np.arange(above + 1))
            made.append((Rising.of(pointers), Rising.of(context * len(words) + word), quantise(logs), quantise(weight)))
            above = len(context)
        return cls(quantise(words), quantise(weights), made)

    def successor(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node of ``word`` among the successors of each context, or -1; a context of -1 has none."""
        pointers, successors = self.levels[level][:2]
        at = np.maximum(context, 0)
        found = successors.find(at * len(self.words) + word, pointers.get(at), pointers.get(at + 1))
        return np.where(context < 0, -1, found)

    def save(self, path: str) -> None:
        with open(path, "wb") as out:
            self._write(out)

    def _write(self, out) -> None:
        parts = [self.words, self.weights]
        for pointers, successors, logs, weights in self.levels:
            parts += [*pointers.parts(), *successors.parts(), logs, weights]
        for part in _framed(parts):
            out.write(part)

    @classmethod
    def open(cls, path) -> Trie:
        """Map a saved trie, given by its path or an open file; pages are read as queries touch them."""
        parts = _unframed(np.memmap(path, dtype=np.uint8, mode="r"))
        words, weights = next(parts).view(np.uint16), next(parts).view(np.uint16)
        levels = []
        for first in parts:
            rest = iter([first, *(next(parts) for _ in range(7))])
            levels.append((Rising.read(rest), Rising.read(rest), next(rest).view(np.uint16), next(rest).view(np.uint16)))
        return cls(words, weights, levels)

    def mapped(self) -> Trie:
        """The same trie on a nameless file, so that it needs no memory of its own and leaves nothing behind."""
        with tempfile.TemporaryFile() as out:
            self._write(out)
            out.flush()
            return Trie.open(out)

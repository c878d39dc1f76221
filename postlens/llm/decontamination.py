"""Finding benchmark questions and answers inside documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import map_texts

WINDOW = 10
# Test sets are small and do not grow with the corpus; this bound on their text is checked before it is broadcast.
MAX_BENCHMARK_BYTES = 64 << 20

# Bytes outside words become blanks, A-Z lower case; bytes of non-ASCII characters belong to words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")

SPANS = "array<struct<start:int,end:int>>"


def fold(text: str | None) -> bytes:
    """The text's UTF-8 bytes, normalised one for one, so that offsets stay those of the original."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def benchmark_windows(items: list[tuple], window: int = WINDOW) -> dict[str, set]:
    """Normalised windows of ``window`` consecutive words, each with the items it comes from.

    An item with fewer words, but not none, is one window.
    """
    found: dict[str, set] = {}
    for item, text in items:
        words = fold(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(" " + b" ".join(words[i:i + window]).decode("latin-1") + " ", set()).add(item)
    return found


def build_automaton(windows: dict[str, set]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, items in windows.items():
        automaton.add_word(phrase, (phrase.count(" ") - 1, tuple(items)))
    if windows:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, set, list[tuple[int, int]]]:
    """Words, hit words, items found, and the hit passages as byte ranges of the original text."""
    folded = fold(text)
    words = folded.split()
    if not words or not len(automaton):
        return len(words), 0, set(), []
    line = " " + b" ".join(words).decode("latin-1") + " "
    hits = list(automaton.iter(line))
    if not hits:
        return len(words), 0, set(), []
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
    mark = np.zeros(len(words) + 1, dtype=np.int64)
    items: set = set()
    for end, (n, owners) in hits:
        last = int(np.searchsorted(blanks, end))
        mark[last - n] += 1
        mark[last] -= 1
        items.update(owners)
    hit = np.cumsum(mark[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    places = [m.span() for m in _WORD.finditer(folded)]
    return len(words), int(hit.sum()), items, [
        (places[a][0], places[b - 1][1]) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Scan every whole text once for all benchmark windows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a window), ``items`` (ids found, sorted as strings),
    ``spans`` (hit passages as byte offsets into the text's UTF-8 form).  Nothing is shuffled.  NULL and empty texts
    have no words; NULL or wordless items match nothing; repeated rows are scanned like any other.  Raises
    ValueError when the benchmark is larger than its bound, rather than leaving items out.
    """
    size = benchmark.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts take {size} bytes, over the bound of {MAX_BENCHMARK_BYTES}")
    windows = benchmark_windows([tuple(r) for r in benchmark.select("item_id", "text").collect()], window)
    sent = docs.sparkSession.sparkContext.broadcast(windows)

    def start():
        automaton = build_automaton(sent.value)

        def work(texts: list) -> list:
            found = [scan(t, automaton) for t in texts]
            return [
                [n_words for n_words, _, _, _ in found],
                [n_hit for _, n_hit, _, _ in found],
                [sorted(str(i) for i in items if i is not None) for _, _, items, _ in found],
                [[{"start": a, "end": b} for a, b in spans] for _, _, _, spans in found],
            ]

        return work

    return map_texts(docs, ["doc_id"], f"n_words long, n_hit long, items array<string>, spans {SPANS}", start)

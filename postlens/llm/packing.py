"""Best-fit packing of tokenised documents into fixed-length training sequences by bin completion."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.config import stored
from postlens.llm.buffers import SPACE, fold_case, text_bytes, word_spans
from postlens.llm.common import map_texts, rank_within

CAPACITY = 2048
# Words whose ids a worker remembers; when there are more, it keeps those of the latest texts, so frequent ones stay.
REMEMBERED_WORDS = 1 << 19
# Words that the tokenizer takes at once.
NEW_WORDS = 1 << 14

_LATIN_END = "\u0250"
_BYTES = np.arange(256)
_LETTER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_MARK = np.isin(_BYTES, list(b".,;:!?"))

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


class WordIds:
    """The token ids of the words met so far, end to end.  The first entry, an empty word, holds the id that ends a text.

    Words and ids lie in a few flat arrays, since a Python object for each would take many times the memory.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        # Texts that spell out a special token never come here, and looking for one in each word would take time.
        self.tokenizer, self.plain = Tokenizer(tokenizer.model), Tokenizer(tokenizer.model)
        self.tokenizer.normalizer = tokenizer.normalizer
        self.tokenizer.pre_tokenizer = self.plain.pre_tokenizer = tokenizer.pre_tokenizer
        self.words = pa.array([b""])
        self.ids = np.array([end_id], dtype="<u4")
        self.bounds = np.array([0, 1])

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Add words, and return the order in which they were added."""
        texts = new.cast(pa.string()).to_pylist()
        # Of Latin letters only the case has to be folded; beyond them, how marks combine is left to the tokenizer.
        latin = np.array([t.isascii() or max(t) < _LATIN_END for t in texts])
        order, ids, sizes = np.argsort(~latin, kind="stable"), [self.ids], []
        for tokenizer, some in ((self.plain, order[:latin.sum()]), (self.tokenizer, order[latin.sum():])):
            for at in range(0, len(some), NEW_WORDS):
                part = [texts[i].lower() if latin[i] else texts[i] for i in some[at:at + NEW_WORDS].tolist()]
                found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
                ids.append(np.array(found.ids, dtype="<u4"))
                sizes.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part)))
        self.words = pa.concat_arrays([self.words, new.take(pa.array(order))])
        self.ids = np.concatenate(ids)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes)))
        return order

    def find(self, words: pa.Array) -> np.ndarray:
        """The entries of distinct words, none of them empty; new ones are learnt."""
        found = pa.compute.index_in(words, value_set=self.words)
        at = found.fill_null(0).to_numpy().astype(np.int64)
        new = np.flatnonzero(at == 0)
        if len(new):
            known = len(self.words)
            at[new[self._learn(words.take(pa.array(new)))]] = known + np.arange(len(new))
        return at

    def joined(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the entries ``at``, end to end, and the bounds of each entry's."""
        sizes = np.diff(self.bounds)[at]
        bounds = np.append(0, np.cumsum(sizes))
        return self.ids[np.repeat(self.bounds[at] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds

    def keep(self, at: np.ndarray) -> None:
        """Forget all words but those ``at`` and the end."""
        at = np.append(0, at)
        self.words = self.words.take(pa.array(at))
        self.ids, self.bounds = self.joined(at)


@cache
def encoder(tokenizer_path: str, end_id: int = 0):
    """A function from texts to their token ids as little-endian unsigned 32-bit bytes, ``end_id`` last.

    The vocabulary drops white space, folds case and joins nothing across white space.  So each distinct word goes through
    the tokenizer once and is remembered, from one task to the next too.  Texts that spell out a special token go
    through it whole.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known = WordIds(tokenizer, end_id)

    def encode(texts: list) -> list[bytes]:
        whole = {i: t for i, t in enumerate(texts) if t and any(s in t for s in special)}
        data, bounds = text_bytes(pa.array([None if i in whole else t for i, t in enumerate(texts)], pa.string()))
        data = fold_case(data)
        starts = np.zeros(len(data), dtype=bool)
        starts[word_spans(data, bounds)[0]] = True
        # A mark after a letter begins a token in any case, so "end" and "end." need not both be learnt.
        starts[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        first, solid = np.flatnonzero(starts), ~SPACE[data]
        # Without white space the words lie end to end, as Arrow holds them.
        offsets = np.append(np.cumsum(solid, dtype=np.int32)[first] - 1, solid.sum()).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])]).dictionary_encode()
        distinct = known.find(words.dictionary)
        last = np.searchsorted(first, bounds[1:])
        ids, at = known.joined(np.insert(distinct[words.indices.to_numpy()], last, 0))
        if len(known.words) > REMEMBERED_WORDS:
            known.keep(distinct)
        packed, at = ids.tobytes(), 4 * at[np.append(0, last + np.arange(1, len(texts) + 1))]
        return [
            np.array([*tokenizer.encode(whole[i], add_special_tokens=False).ids, end_id], dtype="<u4").tobytes() if i in whole
            else packed[at[i]:at[i + 1]] for i in range(len(texts))]

    return encode


def cut(ids: bytes, capacity: int = CAPACITY) -> list[dict]:
    """Pieces of one document's ids: only documents over ``capacity`` are cut, and only their last piece is shorter."""
    step = 4 * capacity
    return [
        {"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
        for k, part in enumerate(ids[i:i + step] for i in range(0, len(ids), step))
    ]


def complete(room: int, left: Counter, lengths: list[int]) -> dict[int, int]:
    """How many pieces of each length out of ``left`` fill ``room`` best; ``lengths`` are those of ``left``, ascending.

    No other filling wastes less.  Among equals it is the one with the longest pieces, so no filling that puts a longer
    piece in the place of shorter ones dominates it.  Bit ``s`` of ``sums[i]`` tells whether pieces of the ``i``
    shortest lengths can add up to ``s``, so all fillings are judged at once and none is left out.
    """
    every = (1 << (room + 1)) - 1
    lengths = lengths[:bisect_right(lengths, room)]
    sums = [1]
    for n in lengths:
        reached, count, step = sums[-1], min(left[n], room // n), 1
        # Steps of 1, 2, 4, ... and a rest add up to any number of pieces from none to count.
        while count and reached != every:
            step = min(step, count)
            reached |= reached << (step * n) & every
            count -= step
            step *= 2
        sums.append(reached)
    filled = sums[-1].bit_length() - 1
    filling = {}
    for i in range(len(lengths) - 1, -1, -1):
        n = lengths[i]
        count = min(left[n], filled // n)
        while not sums[i] >> (filled - count * n) & 1:
            count -= 1
        if count:
            filling[n] = count
            filled -= count * n
    return filling


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Fill sequences from a count of pieces per length.

    Returns runs ``(length, first, count, sequence, offset, each)``: of the pieces of that length, those ranked from
    ``first`` on lie side by side from ``offset`` on, ``each`` of them in ``sequence``, as many in ``sequence + 1`` and
    so on, for ``count`` sequences.  One filling serves as many sequences as the counts allow, so the work follows the
    number of distinct lengths, not of documents.
    """
    left = Counter({n: c for n, c in histogram.items() if c})
    used: Counter = Counter()
    runs, sequence = [], 0
    while left:
        lengths = sorted(left)
        largest = lengths[-1]
        left[largest] -= 1
        need = Counter({largest: 1})
        need.update(complete(capacity - largest, left, lengths))
        left[largest] += 1
        times = min(left[n] // k for n, k in need.items())
        offset = 0
        for n, k in need.items():
            runs.append((n, used[n], times, sequence, offset, k))
            used[n] += k * times
            offset += k * n
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return runs


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as bin completion finds.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``.  A NULL or empty text is its end token alone.  Repeated rows are packed like any other.

    Only the count of pieces per length, at most ``capacity`` numbers, reaches the driver.  Pieces are ranked within
    their length in slices, so a length that a third of all documents share is spread over many tasks.
    """
    def start():
        encode = encoder(tokenizer_path)
        return lambda texts: [[cut(ids, capacity) for ids in encode(texts)]]

    pieces = stored(map_texts(docs, ["doc_id"], f"pieces {PIECES}", start).selectExpr("doc_id", "inline(pieces)"), "pack")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    spark = docs.sparkSession
    runs = spark.createDataFrame(
        plan_bins(histogram, capacity), "run_length long, first long, count long, sequence long, place long, each long")
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)))
    ranked = rank_within(sliced, ["length"], "slice", ["doc_id", "piece", "ids_crc32"], "rank", "of_length")
    inside = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (
        F.col("rank") < F.col("first") + F.col("count") * F.col("each"))
    nth = F.col("rank") - F.col("first")
    # The runs follow the number of distinct lengths, so at most some thousand rows are broadcast.
    return ranked.join(F.broadcast(runs), inside).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
    )

"""Scoring texts with an n-gram model of the whole corpus that no task ever holds whole.

Documents are cut into chunks of word numbers.  Each chunk asks for the counts of its own distinct n-grams; the requests
of all chunks meet in shards by a hash of the n-gram, where training counts are added up and sent back.  So a chunk gets
just the part of the model that its documents can use, builds a trie of it and looks every word up there.  A frequent word
or phrase costs one request a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.config import stored
from postlens.llm.buffers import BASE, mix, text_bytes, words
from postlens.llm.common import byte_slices
from postlens.llm.ngram_trie import Rising, Trie, restore

ORDER = 2
# Weight of the shorter context's probability, in observations.
PRIOR = 60.0
CHUNK = 1 << 20  # words a chunk gathers before it is closed
SHARD = 1 << 21  # words of the corpus for each shard
END = np.uint64(0x6C62272E07BB0142)  # ends each text, and is the context of its first word
_HASH_BITS = 56  # of n-grams; words keep all 64


def _press(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: the high bytes are mostly zeros."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    used = next((k for k in range(8, 0, -1) if planes[k - 1].any()), 0) if len(values) else 0
    data = planes[:used].tobytes()
    return len(values).to_bytes(8, "little") + bytes([used]) + (pa.compress(data, codec="zstd", asbytes=True) if data else b"")


def _unpress(data: bytes) -> np.ndarray:
    n, used = int.from_bytes(data[:8], "little"), data[8]
    out = np.zeros((n, 8), dtype=np.uint8)
    if n and used:
        planes = pa.decompress(data[9:], decompressed_size=n * used, codec="zstd", asbytes=True)
        out[:, :used] = np.frombuffer(planes, dtype=np.uint8).reshape(used, n).T
    return out.view("<u8").ravel().astype(np.int64)


def _chunks(docs: DataFrame) -> DataFrame:
    """One row for about CHUNK words: the documents' ids, lengths and folds, the distinct words and the words' numbers."""
    schema = T.StructType([
        T.StructField("doc_id", T.ArrayType(docs.schema["doc_id"].dataType)),
        *T.StructType.fromDDL("train array<boolean>, size binary, word binary, token binary, n long, n_train long").fields])
    arrow = to_arrow_schema(schema)

    def close(ids: list, train: list, sizes: list, tokens: list) -> pa.RecordBatch:
        size = np.concatenate(sizes)
        word, token = np.unique(np.concatenate(tokens), return_inverse=True)
        row = [ids, train, _press(size), Rising.of(word).pack(), _press(token), len(token), int(size[np.array(train)].sum())]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], names=arrow.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, train, sizes, tokens, held = [], [], [], [], 0
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 20):
                hashed, _, _, bounds = words(*text_bytes(part.column("text")), fold=True)
                ids += part.column("doc_id").to_pylist()
                train += part.column("train").to_pylist()
                sizes.append(np.diff(bounds) + 1)
                tokens.append(np.insert(hashed, bounds[1:], END))
                held += len(tokens[-1])
                if held >= CHUNK:
                    yield close(ids, train, sizes, tokens)
                    ids, train, sizes, tokens, held = [], [], [], [], 0
        if ids:
            yield close(ids, train, sizes, tokens)

    return docs.mapInArrow(run, schema)


class _Grams:
    """The distinct n-grams of a chunk, level by level, with the node of the n-gram that ends at each word."""

    def __init__(self, row: dict, order: int) -> None:
        self.size, self.word, token = _unpress(row["size"]), Rising.unpack(row["word"]).values().view(np.uint64), _unpress(row["token"])
        self.token = token
        self.start = np.cumsum(self.size) - self.size
        self.train = np.repeat(np.array(row["train"]), self.size)
        place = np.arange(len(token)) - np.repeat(self.start, self.size)
        self.levels = []
        node, hashed = token, self.word
        for length in range(2, order + 1):
            # The end mark of the text before stands for the start of this one, but nothing before it counts.
            before = np.roll(node, 1)
            if length == 2:
                before[0] = np.searchsorted(self.word, END)
            before[place < length - 2] = -1
            pair = before * len(self.word) + token
            pair[before < 0] = -1
            distinct, first, node = np.unique(pair, return_index=True, return_inverse=True)
            if distinct[0] < 0:
                distinct, first, node = distinct[1:], first[1:], node - 1
            context, last = np.divmod(distinct, len(self.word))
            hashed = mix(hashed[context] * BASE + self.word[last])
            self.levels.append((context, last, first, node, hashed))

    def asked(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Hash and training count of each n-gram, by length."""
        yield 1, self.word, np.bincount(self.token[self.train], minlength=len(self.word))
        for k, (*_, node, hashed) in enumerate(self.levels, 2):
            yield k, hashed >> np.uint64(64 - _HASH_BITS), np.bincount(node[self.train & (node >= 0)], minlength=len(hashed))


def _shards(hashed: np.ndarray, level: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of hashes, and where each shard begins among them; ``shards`` is a power of two."""
    order = np.argsort(hashed)
    bits = 64 if level == 1 else _HASH_BITS
    edges = np.arange(shards, dtype=np.uint64) << np.uint64(bits - shards.bit_length() + 1) if shards > 1 else np.zeros(1, np.uint64)
    return order, np.append(np.searchsorted(hashed[order], edges), len(hashed))


def _requests(chunks: DataFrame, order: int, shards: int) -> DataFrame:
    names = ["chunk", "level", "shard", "keys", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for level, hashed, count in _Grams(row, order).asked():
                    at, bounds = _shards(hashed, level, shards)
                    rows = [
                        (row["chunk"], level, s, Rising.of(hashed[part] - hashed[part[0]]).pack() + int(hashed[part[0]]).to_bytes(8, "little"),
                         _press(count[part]))
                        for s in range(shards) if len(part := at[bounds[s]:bounds[s + 1]])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(
                            zip(*rows, strict=True), (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                        names=names)

    return chunks.select("chunk", "train", "size", "word", "token").mapInArrow(
        run, "chunk string, level int, shard int, keys binary, counts binary")


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one shard over all chunks and give each chunk its totals, in the order it asked."""
    keys = [Rising.unpack(k[:-8]).values().view(np.uint64) + np.uint64(int.from_bytes(k[-8:], "little")) for k in asked["keys"].to_pylist()]
    counts = np.concatenate([_unpress(c) for c in asked["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(place.max() + 1, dtype=np.int64)
    np.add.at(totals, place, counts)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_press(totals[place[e - len(k):e]]) for k, e in zip(keys, ends, strict=True)]
    known = pa.array([int((totals > 0).sum())] * len(keys), pa.int64())
    return pa.table([asked["chunk"], asked["level"], asked["shard"], pa.array(answers, pa.binary()), known],
                    names=["chunk", "level", "shard", "totals", "known"])


def _model(grams: _Grams, totals: list[np.ndarray], size: int, known: int, prior: float) -> Trie:
    """The part of the model that a chunk can use.

    A longer context's counts are mixed with ``prior`` observations shared out by the shorter one's probabilities.  One
    more word than are known stands for all unknown ones.
    """
    exact = (totals[0] + 1) / (size + known + 1)
    weight = prior / (totals[0] + prior)
    below, levels = exact[grams.token], []
    above, kept = totals[0], np.arange(len(grams.word))
    for (context, last, first, node, _), total in zip(grams.levels, totals[1:], strict=True):
        smooth = (total + prior * below[first]) / (above[context] + prior)
        seen = total > 0
        levels.append((kept[context[seen]], last[seen], np.log10(smooth[seen]), np.log10(prior / (total[seen] + prior))))
        below = np.where(node >= 0, smooth[node], below)
        above, kept = total, np.cumsum(seen) - 1
    return Trie.build(np.log10(exact), np.log10(weight), levels)


def look_up(trie: Trie, token: np.ndarray, start: np.ndarray, end: int) -> np.ndarray:
    """The log10 probability of each word after those before it; texts begin at ``start``, after the word ``end``."""
    logs, node, weights = restore(trie.words[token]), token, trie.weights
    for level, (_, _, probabilities, own) in enumerate(trie.levels):
        context = np.roll(node, 1)
        context[start] = end if level == 0 else -1
        node = trie.successor(level, context, token)
        shorter = logs + np.where(context >= 0, restore(weights[np.maximum(context, 0)]), 0.0)
        logs = np.where(node >= 0, restore(probabilities[np.maximum(node, 0)]), shorter) if len(probabilities) else shorter
        weights = own if len(own) else np.zeros(1, np.uint16)
    return logs


def score_texts(docs: DataFrame, train: Column, order: int = ORDER, prior: float = PRIOR, shard_words: int = SHARD) -> DataFrame:
    """Score every text of ``docs`` with a model of those for which ``train`` holds.

    Words are parted by white space, A-Z in lower case; each text has one more word that ends it.  NULL and empty texts
    have that word only, and repeated rows count and are scored each.  Without any training text, all words are unknown.

    Returns ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (words that training texts hold), ``train_tokens``,
    ``base_score`` (the log10 probability by single words alone) and ``score`` (by n-grams up to ``order``).

    All n-grams of all training texts are counted, none is dropped.  Probabilities are quantised to 0.0004 of log10, and
    n-grams are told apart by 56 bits of hash.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chunks = stored(_chunks(rows).withColumn("chunk", F.expr("uuid()")), "word-chunks")
    n, size = chunks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    shards = 1 << max(0, (n // shard_words).bit_length())
    answers = stored(
        _requests(chunks, order, shards).groupBy("level", "shard").applyInArrow(
            _answer, "chunk string, level int, shard int, totals binary, known long"), "word-counts")
    known = answers.where("level = 1").groupBy("shard").agg(F.max("known").alias("known")).agg(F.sum("known")).first()[0] or 0
    parts = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("level", "shard", "totals"))).alias("parts"))

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])
    arrow = to_arrow_schema(schema)

    def score(row: dict) -> pa.RecordBatch:
        grams, totals = _Grams(row, order), []
        for level, hashed, _ in grams.asked():
            at, _ = _shards(hashed, level, shards)
            total = np.zeros(len(hashed), dtype=np.int64)
            total[at] = np.concatenate([_unpress(p["totals"]) for p in row["parts"] if p["level"] == level])
            totals.append(total)
        trie = _model(grams, totals, size, known, prior).mapped()
        single = np.log10((totals[0] + 1) / (size + known + 1))[grams.token]
        logs = look_up(trie, grams.token, grams.start, int(np.searchsorted(grams.word, END)))
        columns = [
            row["doc_id"], row["train"], grams.size, np.add.reduceat((totals[0] > 0)[grams.token].astype(np.int64), grams.start),
            np.full(len(grams.size), size), np.add.reduceat(single, grams.start), np.add.reduceat(logs, grams.start)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], names=arrow.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield score(batch.slice(i, 1).to_pylist()[0])

    asked = chunks.select("chunk", "doc_id", "train", "size", "word", "token")
    return asked.join(parts, "chunk").drop("chunk").mapInArrow(run, schema)

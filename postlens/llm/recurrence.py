"""Finding where fixed-length windows of text recur in a corpus, without listing every window.

Each window is represented by an anchor: of all short grams inside it, the one with the smallest hash.  Equal windows
have equal anchors at equal places, and neighbouring windows mostly share one.  So a text is a short list of runs of
windows with a common anchor, and only runs whose anchor turns up again anywhere need a closer look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.llm.buffers import gram_hashes, prefix_hashes, span_hashes, text_bytes, words
from postlens.llm.common import byte_slices

RUN = "struct<anchor:bigint,at:int,lo:int,hi:int>"
SLICE = 1 << 20


def anchor_runs(grams: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with a common anchor, over many texts end to end.

    ``grams`` holds a hash for each unit that begins a gram, ``bounds`` the texts' bounds in units.  Returns the
    anchor's place and the first and last window start of each run.
    """
    n = len(grams)
    if n < window - gram + 1:
        return (np.zeros(0, dtype=np.int64),) * 3
    low = np.uint64((1 << max(1, int(n).bit_length())) - 1)
    # The place breaks ties, leftmost first, and tells anchors apart afterwards.
    least = (grams & ~low) | np.arange(n, dtype=np.uint64)
    span, width = window - gram + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    starts = np.arange(len(least))
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    starts = starts[starts + window <= ends]
    if not len(starts):
        return (np.zeros(0, dtype=np.int64),) * 3
    anchor = (least[starts] & low).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    return anchor[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def _units(column: pa.Array, by_word: bool, gram: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(column)
    if by_word:
        hashed, _, _, bounds = words(data, bounds)
        return gram_hashes(hashed, gram), bounds
    prefix = prefix_hashes(data + np.uint8(1)) if len(data) else np.zeros(1, dtype=np.uint64)
    at = np.arange(max(0, len(data) - gram + 1))
    hashed = span_hashes(prefix, at, at + gram)
    # Low bits of a product hash are weak; fold the high ones in.
    return (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93), bounds


def recurring_runs(docs: DataFrame, window: int, gram: int, by_word: bool) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``runs`` whose anchor occurs more than once in the corpus.

    Units are words, or bytes of the UTF-8 text.  Anchors are counted with partial aggregation, so one that a third
    of all texts share costs one row a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE):
                grams, bounds = _units(part.column("text"), by_word, gram)
                at, lo, hi = anchor_runs(grams, bounds, window, gram)
                offsets = np.searchsorted(lo, bounds).astype(np.int32)
                base = np.repeat(bounds[:-1], np.diff(offsets))
                fields = [grams[at].view(np.int64), *((x - base).astype(np.int32) for x in (at, lo, hi))]
                lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                    [pa.array(x) for x in fields], names=["anchor", "at", "lo", "hi"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), lists], names=["doc_id", "text_key", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text_key", "text").mapInArrow(run, f"doc_id {kind}, text_key long, runs array<{RUN}>")
    rows = found.select("doc_id", "text_key", F.explode("runs").alias("run"))
    again = rows.groupBy(F.col("run.anchor").alias("anchor")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    return stored(
        rows.join(again, F.col("run.anchor") == F.col("anchor")).groupBy("doc_id", "text_key").agg(
            F.collect_list("run").alias("runs")), "runs")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a hash of the text, which tells rows apart that share an id; NULL is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))


def with_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Join columns found per ``doc_id`` and ``text_key`` to the texts that have them."""
    return docs.join(
        found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).drop("_id", "_key")


def per_text(docs: DataFrame, runs: DataFrame, spared: DataFrame) -> DataFrame:
    """``doc_id`` and a struct ``text`` of each text, its recurring runs and the ranges spared; both may be NULL."""
    other = spared.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    found = runs.join(
        other, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").drop("_id", "_key")
    found = found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", F.struct("text", "runs", "spared").alias("text"))


def covered(runs: list[dict], spared: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of ``runs`` that ``spared`` doesn't list."""
    start = np.zeros(size + 1, dtype=bool)
    for r in runs:
        start[r["lo"]:r["hi"] + 1] = True
    for s in spared or ():
        start[s["lo"]:s["hi"] + 1] = False
    at = np.flatnonzero(start)
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + window, -1)
    return np.cumsum(edge[:-1]) > 0


def spans(mask: np.ndarray) -> np.ndarray:
    """Begin and end of each run of True."""
    return np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0])))).reshape(-1, 2)

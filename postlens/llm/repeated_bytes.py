"""Removing byte strings that occur earlier in the corpus, told apart by a suffix sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.llm.buffers import binary_bytes, text_bytes
from postlens.llm.common import bound, byte_slices
from postlens.llm.recurrence import keyed_texts, per_text, recurring_runs, spans, with_texts

WINDOW = 100
GRAM = 24
# Bytes of text that one sort takes on, unless a single anchor has more.
SORT_BYTES = 1 << 20
# Different runs with one anchor that are still sorted in one task; more are compared across tasks.
CROWD = 1 << 12
# Neighbouring windows that are first compared as one.
BLOCK = 8


def sorted_strings(data: np.ndarray, at: np.ndarray, size: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings that begin at ``at``, and how many bytes each shares with the one sorted before it.

    Strings have ``size`` bytes and run backwards when ``step`` is -1.  Shorter ones are filled up with zeros.
    """
    depth = max(1, int(size.max()))
    reach = np.arange(depth)
    inside = reach < size[:, None]
    rows = np.where(inside, data[np.where(inside, at[:, None] + step * reach, 0)], np.uint8(0))
    order = np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")
    rows = rows[order]
    unlike = rows[1:] != rows[:-1]
    return order, np.append(0, np.where(unlike.any(axis=1), unlike.argmax(axis=1), depth))


def first_windows(data: np.ndarray, begin: np.ndarray, length: np.ndarray, lead: np.ndarray, window: int) -> np.ndarray:
    """Where in ``data`` the windows begin that no earlier content holds at the same place around its anchor.

    Contents are given in corpus order; ``lead`` is where the anchor lies in each.  Equal windows have equal anchors at
    the same place, so they agree in the bytes from the anchor on and in those before it.  Both are sorted as suffixes, the
    latter read backwards; neighbours that share enough bytes agree, which numbers both halves of every window.
    """
    right = length - lead
    after, after_common = sorted_strings(data, begin + lead, right)
    before, before_common = sorted_strings(data, begin + lead - 1, lead, -1)
    first = np.zeros(len(data), dtype=bool)
    halves = np.empty((2, len(begin)), dtype=np.int64)
    for place in range(int(lead.max()) + 1):
        held = np.flatnonzero((lead >= place) & (right >= window - place))
        if len(held):
            halves[0, after] = np.cumsum(after_common < window - place)
            halves[1, before] = np.cumsum(before_common < place)
            _, earliest = np.unique(halves[0, held] * (len(begin) + 1) + halves[1, held], return_index=True)
            found = held[earliest]
            first[begin[found] + lead[found] - place] = True
    return first


def _crowded_places(runs: DataFrame, window: int) -> DataFrame:
    """The earliest windows of runs whose anchor has too many different runs for one task.

    Blocks of neighbouring windows come first.  Equal blocks are reduced to the earliest, and a block is settled when
    no other has the bytes that all its windows share.  Only the windows of the other blocks, mostly those where a
    common passage ends, are compared one by one, by 128 bits of hash.  All of it is aggregation, partial first.
    """
    size = F.length("content") - window
    blocks = runs.withColumn("block", F.explode(F.sequence(
        F.floor((F.col("lead") - size) / BLOCK).cast("int"), F.floor(F.col("lead") / BLOCK).cast("int"))))
    # Windows are named by where the anchor lies in them; the leftmost window has it furthest to the right.
    top = F.least("lead", F.col("block") * BLOCK + BLOCK - 1)
    low = F.greatest(F.col("lead") - size, F.col("block") * BLOCK)
    shared = F.substring("content", F.col("lead") - F.col("block") * BLOCK + 1, F.lit(window - BLOCK + 1))
    blocks = stored(
        blocks.select(
            "anchor", "block", top.alias("top"), F.xxhash64(shared).alias("shared"),
            F.substring("content", F.col("lead") - top + 1, top - low + window).alias("bytes"),
            F.struct("place.doc_id", "place.text_key", (F.col("place.lo") + F.col("lead") - top).alias("lo")).alias("place"),
        ).groupBy("anchor", "block", "top", "shared", "bytes").agg(F.min("place").alias("place")), "blocks")
    key = ["anchor", "block", "shared"]
    kinds = blocks.groupBy(*key).agg(F.count(F.lit(1)).alias("kinds"))
    lo = F.col("place.lo")
    settled = blocks.join(kinds.where("kinds = 1"), key).select(
        "place.doc_id", "place.text_key", F.struct(lo.alias("lo"), (lo + F.length("bytes") - window).alias("hi")).alias("range"))
    single = blocks.join(kinds.where("kinds > 1"), key).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.length("bytes") - window)))
    content = F.substring("bytes", F.col("i") + 1, F.lit(window))
    first = single.groupBy(
        "anchor", F.xxhash64(content).alias("one"), F.xxhash64(F.lit(1), content).alias("other")).agg(
        F.min(F.struct("place.doc_id", "place.text_key", (lo + F.col("i")).alias("lo"))).alias("place"))
    return settled.union(first.select("place.doc_id", "place.text_key", F.struct(lo.alias("lo"), lo.alias("hi")).alias("range")))


def _first_places(texts: DataFrame, window: int) -> DataFrame:
    """The windows in recurring runs that are the earliest of their kind, as ranges per document.

    Runs with the same bytes are reduced to the earliest before anything is sorted.
    """
    def cut(data):
        return F.transform("runs", lambda r: F.struct(r, F.substring(data, r["lo"] + 1, r["hi"] - r["lo"] + F.lit(window))))

    # Runs are cut out before they become rows, so no row carries its whole text.  Neighbouring runs overlap and pack well
    # while they lie side by side, so they are stored before they are dealt out by content.
    parts = stored(texts.select(
        "doc_id", "text_key", F.inline(bound(F.col("text").cast("binary"), cut)).alias("run", "content")), "parts")
    run = F.col("run")
    distinct = stored(
        parts.select(
            run.anchor.alias("anchor"), (run.at - run.lo).alias("lead"),
            "content", F.struct("doc_id", "text_key", run.lo.alias("lo")).alias("place"),
        ).groupBy("anchor", "lead", "content").agg(F.min("place").alias("place")), "contents")
    kinds = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    # Each crowded anchor stands for thousands of runs, so few are broadcast.
    crowded = F.broadcast(kinds.where(F.col("kinds") > CROWD).select("anchor"))
    compared = _crowded_places(distinct.join(crowded, "anchor"), window)
    others = distinct.join(crowded, "anchor", "left_anti").select(
        "anchor", "lead", "content", "place.doc_id", "place.text_key", "place.lo")

    def found(runs: pa.Table, lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
        ranges = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (lo, hi)], names=["lo", "hi"])
        named = [runs.column(c).combine_chunks() for c in ("doc_id", "text_key")]
        return pa.RecordBatch.from_arrays([*named, ranges], names=["doc_id", "text_key", "range"])

    def run_sorts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_anchors(batches):
            anchor = table.column("anchor").to_numpy()
            same = np.concatenate(([False], anchor[1:] == anchor[:-1], [False]))
            # The only run of an anchor holds its first windows; the others are sorted.
            alone = ~(same[1:] | same[:-1])
            if alone.any():
                single = table.filter(pa.array(alone))
                lo = single.column("lo").to_numpy()
                size = pa.compute.binary_length(single.column("content")).to_numpy()
                yield found(single, lo, lo + size - window)
            table = table.filter(pa.array(~alone))
            if not table.num_rows:
                continue
            table = table.append_column("at", pa.compute.add(table.column("lo"), table.column("lead")))
            table = table.take(pa.compute.sort_indices(
                table, sort_keys=[(c, "ascending") for c in ("doc_id", "text_key", "at")], null_placement="at_start"))
            data, bounds = binary_bytes(table.column("content").combine_chunks())
            begin = bounds[:-1]
            first = spans(first_windows(data, begin, np.diff(bounds), table.column("lead").to_numpy().astype(np.int64), window))
            # No window begins in the last bytes of a content, so no span reaches into the next.
            owner = np.searchsorted(begin, first[:, 0], side="right") - 1
            shift = (table.column("lo").to_numpy() - begin)[owner]
            yield found(table.take(pa.array(owner)), first[:, 0] + shift, first[:, 1] + shift - 1)

    kind = distinct.schema["place"].dataType["doc_id"].dataType.simpleString()
    sorted_ = others.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run_sorts, f"doc_id {kind}, text_key long, range struct<lo:int,hi:int>")
    return sorted_.union(compared).groupBy("doc_id", "text_key").agg(F.collect_list("range").alias("spared"))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by anchor so that no anchor is split, some SORT_BYTES at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        anchors = table.column("anchor").to_numpy()
        edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        filled = np.cumsum(pa.compute.binary_length(table.column("content")).to_numpy(), dtype=np.int64)[edges - 1] // SORT_BYTES
        first = 0
        for edge in edges[np.diff(filled, prepend=0) > 0]:
            yield table.slice(first, edge - first)
            first = int(edge)
        held = table.slice(first).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def listed(ranges: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which bytes of the texts within ``bounds`` the ranges ``lo`` to ``hi`` listed for each text take in."""
    counts = pa.compute.fill_null(pa.compute.list_value_length(ranges), 0).to_numpy()
    base, flat = np.repeat(bounds[:-1], counts), ranges.flatten()
    lo, hi = (pa.compute.struct_field(flat, c).to_numpy() for c in ("lo", "hi"))
    size = int(bounds[-1]) + 1
    return np.cumsum(np.bincount(base + lo, minlength=size) - np.bincount(base + hi + 1, minlength=size))[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte inside a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or further up in the same text.  Matches never cross texts and are judged
    on the input; overlaps count.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed byte ranges)
    and ``kept`` (the bytes left, which may cut through a character).  NULL is an empty text.  A NULL id counts as
    the smallest; rows repeated under one id are the same text and stay alike.
    """
    keyed = keyed_texts(docs)
    runs = recurring_runs(keyed, window, GRAM, by_word=False)
    # Stored, so that the contents' shuffle files are gone before the texts are shuffled again.
    spared = stored(_first_places(with_texts(keyed, runs), window), "spared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                text, runs, spared = (pa.compute.struct_field(part.column("text"), c) for c in ("text", "runs", "spared"))
                data, bounds = text_bytes(text)
                start = listed(runs, bounds) & ~listed(spared, bounds)
                at = np.flatnonzero(start)
                edge = np.zeros(len(data) + window + 1, dtype=np.int8)
                edge[at] += 1
                edge[at + window] -= 1
                gone = np.cumsum(edge[:len(data)], dtype=np.int32) > 0
                # A removed range ends with its text.
                inner = bounds[:-1][np.diff(bounds) > 0]
                opens, closes = gone.copy(), gone.copy()
                opens[1:] &= ~gone[:-1]
                closes[:-1] &= ~gone[1:]
                opens[inner] = gone[inner]
                closes[inner[1:] - 1] = gone[inner[1:] - 1]
                first, last = np.flatnonzero(opens), np.flatnonzero(closes)
                cuts = np.searchsorted(first, bounds)
                base = np.repeat(bounds[:-1], np.diff(cuts))
                removed = pa.ListArray.from_arrays(cuts.astype(np.int32), pa.StructArray.from_arrays(
                    [pa.array((first - base).astype(np.int32)), pa.array((last + 1 - base).astype(np.int32))], names=["start", "end"]))
                before = np.append(0, np.cumsum(gone))[bounds]
                kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((bounds - before).astype(np.int32)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(before)), removed, kept],
                    names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    fields = "n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept binary"
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranges = runs.withColumn("runs", F.transform("runs", lambda r: F.struct(r["lo"].alias("lo"), r["hi"].alias("hi"))))
    return per_text(keyed, ranges, spared).mapInArrow(run, f"doc_id {kind}, {fields}")

"""Near-duplicate documents by BagMinHash: signatures whose agreement is the weighted Jaccard similarity of shingle bags."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.llm.buffers import BASE, gram_hashes, mix, text_bytes, words
from postlens.llm.common import byte_slices

SHINGLE = 5
THRESHOLD = 0.8
# 32 bands of 6 values find a pair of similarity 0.8 with a chance of 0.99994.
BANDS, ROWS = 32, 6
# Places of the longer signature that tells candidates apart, kept at two bits each.
SKETCH = 768
# Members of each bucket that are compared with all others: one in the first round, then this many times more each round.
LEADER_GROWTH = 32
# Large buckets are dealt out in blocks of about this many members, each of which meets all the bucket's leaders.
BLOCK = 1024


def shingles(word_hashes: np.ndarray, n: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text is one shingle, a text without words has none."""
    return gram_hashes(word_hashes, min(n, len(word_hashes))) if len(word_hashes) else word_hashes


def bag_signature(bag: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The BagMinHash signature of a bag of hashes.

    Weights are cut at 1, 2, 4, 8 and so on.  Each shingle has a Poisson process for every range of weights, with the
    range's length as its rate, and a process is only opened where the shingle's count reaches into it.  A point has
    a time, a weight within its range and a signature place; it counts when the shingle's count covers that weight.
    Each place keeps its earliest point, so two bags agree there with a chance of exactly their weighted Jaccard
    similarity.  Late points can't win, so only points before a deadline are drawn; it moves out if a place stays
    empty.
    """
    shingle, count = np.unique(bag, return_counts=True)
    low, items, weight, rate = 0, [], [], []
    while len(shingle):
        high = max(1, 2 * low)
        items.append(mix(shingle + np.array([high], dtype=np.uint64) * BASE))
        weight.append((count - low) / (high - low))
        rate.append(np.full(len(shingle), float(high - low)))
        deeper = count > high
        shingle, count, low = shingle[deeper], count[deeper], high
    item, covered, rates = (np.concatenate(x) for x in (items, weight, rate))
    deadline = size * (np.log(size) + 4) / len(bag)
    while True:
        signature = np.zeros(size, dtype=np.uint64)
        best = np.full(size, np.inf)
        alive, time, k = np.arange(len(item)), np.zeros(len(item)), 0
        found: list[tuple[np.ndarray, ...]] = []
        while len(alive):
            # Several points at once where each shingle has many.
            block = 1 if k == 0 and len(alive) > size else max(2, int(deadline * rates[alive].max() * 1.2))
            block = min(block, max(1, (1 << 20) // len(alive)))
            steps = np.arange(k, k + block, dtype=np.uint64)
            draw = mix(item[alive][:, None] + (steps * np.uint64(3) + np.uint64(1)) * BASE)
            gaps = -np.log1p(-(draw >> np.uint64(11)).astype(float) / (1 << 53)) / rates[alive][:, None]
            times = time[alive][:, None] + np.cumsum(gaps, axis=1)
            level = (mix(draw + np.uint64(1)) >> np.uint64(11)).astype(float) / (1 << 53)
            hit = (times < deadline) & (level < covered[alive][:, None])
            found.append((times[hit], draw[hit]))
            time[alive] = times[:, -1]
            alive = alive[times[:, -1] < deadline]
            k += block
        when, point = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(-when, kind="stable")
        place = (mix(point[order] + np.uint64(2)) % np.uint64(size)).astype(np.int64)
        best[place], signature[place] = when[order], point[order]
        if np.isfinite(best).all():
            return signature
        deadline *= 2


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags: the overlap of counts over their union."""
    both, first = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(first[:len(a)], minlength=len(both)), np.bincount(first[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


def _bags(column: pa.Array) -> list[np.ndarray]:
    hashed, _, _, at = words(*text_bytes(column), fold=True)
    return [shingles(hashed[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _signed(docs: DataFrame) -> DataFrame:
    """``key``, ``bands``, ``marks`` and ``size``, the number of shingles, for each row with words.

    ``bands`` are the buckets that a document belongs to and ``marks`` the lower halves of their numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 20):
                bags = _bags(part.column("text"))
                full = [i for i, bag in enumerate(bags) if len(bag)]
                if not full:
                    continue
                grid = np.stack([bag_signature(bags[i]) for i in full]).reshape(len(full), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grid.shape[:2])
                for row in range(ROWS):
                    keys = mix(keys * BASE + grid[:, :, row])
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))
                marks = pa.array([row.tobytes() for row in keys.astype(np.uint32)], pa.binary())
                sizes = pa.array([len(bags[i]) for i in full], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(full)), lists, marks, sizes], names=["key", "bands", "marks", "size"])

    return docs.select("key", "text").mapInArrow(run, "key binary, bands array<long>, marks binary, size long")


def packed_sketch(bag: np.ndarray) -> np.ndarray:
    """The two lowest bits of each place of a bag's longer signature, 32 places to a number."""
    low = (bag_signature(bag, SKETCH) & np.uint64(3)).reshape(-1, 32)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def places_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many places each row of packed sketches differs from the other's."""
    apart = a ^ b
    return np.bitwise_count((apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1, dtype=np.int64)


def _sketched(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 20):
                sketches = [packed_sketch(bag).tobytes() for bag in _bags(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(sketches, pa.binary())], names=["key", "sketch"])

    return texts.select("key", "text").mapInArrow(run, "key binary, sketch binary")


def _likely(buckets: DataFrame, leaders: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of a leader and a member of another group whose sizes and signatures don't rule ``threshold`` out.

    Unlike places agree in two bits by chance one time in four.  The number of places apart strays from its mean by a
    known deviation; four of them are allowed for, which misses a pair less often than the buckets do.  A pair that
    shares several buckets is compared in the first of them only.  Rows stream through with the leaders of each block
    first, so a task holds one batch and one block's leaders.
    """
    apart = 0.75 * (1 - threshold)
    most = SKETCH * apart + 4 * (SKETCH * apart * (1 - apart)) ** 0.5
    columns = ["bucket", "block", "leads", "key", "label", "size"]
    members = buckets.where("not led").withColumn("leads", F.lit(False)).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    everywhere = leaders.withColumn("leads", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = everywhere.select(columns).union(members.select(columns)).join(sketches, "key").repartition("bucket", "block").sortWithinPartitions(
        "bucket", "block", F.desc("leads"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            bucket, block, leads, size = (table.column(c).to_numpy() for c in ("bucket", "block", "leads", "size"))
            label = np.frombuffer(b"".join(table.column("label").to_pylist()), "S16")
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH // 32)
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint32).reshape(-1, BANDS)
            here = bucket.astype(np.uint32)[:, None]
            keys = table.column("key").combine_chunks()
            at = np.append(0, np.cumsum((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])))
            leader, member = np.flatnonzero(leads), np.flatnonzero(~leads)
            first = np.searchsorted(at[leader], at[member])
            count = np.searchsorted(at[leader], at[member], side="right") - first
            before = np.append(0, np.cumsum(count))
            cuts = np.unique(np.append(np.searchsorted(before, np.arange(0, before[-1], 1 << 14)), len(member)))
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                n = count[low:high]
                x = np.repeat(member[low:high], n)
                y = leader[np.arange(before[low], before[high]) - np.repeat(before[low:high] - first[low:high], n)]
                fit = (label[x] != label[y]) & (np.minimum(size[x], size[y]) >= threshold * np.maximum(size[x], size[y]))
                x, y = x[fit], y[fit]
                new = ~((marks[x] == marks[y]) & (marks[x] < here[x])).any(axis=1)
                x, y = x[new], y[new]
                close = places_apart(sketch[x], sketch[y]) <= most
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(i[close])) for i in (x, y)], names=["a", "b"])
            held = table.take(pa.array(leader[at[leader] == at[-1]])).combine_chunks().to_batches()
            held = held[0] if held else None

    pairs = rows.mapInArrow(run, "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle bags really overlap enough."""
    both = pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text_b", 1 << 20):
                alike = [
                    bag_similarity(x, y) >= threshold
                    for x, y in zip(_bags(part.column("text_a")), _bags(part.column("text_b")), strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest member of the group that each linked key belongs to, as ``(key, label)``.

    Labels fall to the smallest among the neighbours and then follow the label's own label, so long chains shorten
    by half a round.  Every round is a written table.
    """
    edges = stored(links.union(links.select("b", "a")).toDF("key", "other").distinct(), "groups")
    labels = stored(edges.groupBy("key").agg(F.least("key", F.min("other")).alias("label")), "groups")
    while True:
        near = edges.join(labels.withColumnRenamed("key", "other"), "other").groupBy("key").agg(F.min("label").alias("near"))
        lower = labels.join(near, "key").select("key", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("key").alias("next"), F.col("label").alias("far"))
        moved = stored(lower.join(jump, "next").select("key", F.least("next", "far").alias("label"), F.col("label").alias("old")), "groups")
        labels = moved.select("key", "label")
        if moved.where("label <> old").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row: the smallest ``doc_id`` among the documents it is linked with.

    Documents are linked when their bags of five-word shingles have a weighted Jaccard similarity of ``threshold`` or
    more; classes are the connected groups.  Equal texts are one member.  Texts without words, NULL included, are
    never duplicates and keep their own id; repeated rows share a class.

    A bucket of candidates is never expanded into pairs.  One leader is compared with the other members, and the links
    found anywhere join members into groups.  Only buckets that still hold several groups go on: there the members
    outside the largest group lead in turn, 32 in the second round, then 1024 and so on, and are compared with the other
    groups.  A bucket is done when all members outside its largest group have led, so no pair of different groups is
    left out.  Signatures and numbers of shingles rule most unlike pairs out; the rest are compared by text.
    """
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))).alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    signed = stored(_signed(keyed).groupBy("key").agg(*[F.first(c).alias(c) for c in ("bands", "marks", "size")]), "signatures")
    members = signed.select("key", "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A text that others were made from shares more with them than they share with each other, so it is the best leader.
    central = F.sum("n").over(Window.partitionBy("key")).alias("central")
    buckets = stored(members.join(shared, "bucket").select("bucket", "key", "size", central, F.lit(False).alias("led")), "buckets")
    needed = buckets.select("key").distinct()
    texts = stored(keyed.select("key", "text").join(needed, "key", "left_semi").dropDuplicates(["key"]), "texts")
    sketches = stored(_sketched(texts).join(signed.select("key", "marks"), "key"), "sketches")
    labels = needed.select("key", F.col("key").alias("label")).limit(0)
    lead = 1
    while True:
        grouped = buckets.select("bucket", "key", "size", "central", "led").join(labels, "key", "left").withColumn(
            "label", F.coalesce("label", "key"))
        largest = grouped.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
            F.max(F.struct("n", "label")).getField("label").alias("top"), F.count(F.lit(1)).alias("groups"),
            F.ceil(F.sum("n") / BLOCK).alias("blocks")).where("groups > 1").drop("groups")
        buckets = stored(grouped.join(largest, "bucket"), "buckets")
        turn = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("central"), "key"))
        leaders = stored(buckets.where("not led and label <> top").withColumn("turn", turn).where(F.col("turn") <= lead), "leaders")
        if leaders.isEmpty():
            break
        found = stored(_verified(_likely(buckets, leaders, sketches, threshold), texts, threshold), "links")
        # A group's members stay linked through its label.
        if not found.isEmpty():
            labels = linked_groups(labels.where("key <> label").toDF("a", "b").union(found))
        leads = leaders.select("bucket", "key", F.lit(True).alias("leads"))
        buckets = buckets.join(leads, ["bucket", "key"], "left").withColumn("led", F.col("led") | F.col("leads").isNotNull())
        lead *= LEADER_GROWTH
    # Labels are keys; a class is named by its smallest document.
    classes = firsts.join(labels, "key", "left").select("key", "first", F.coalesce("label", "key").alias("label"))
    named = classes.groupBy("label").agg(F.min("first").alias("class_id"))
    grouped = classes.join(named, "label").select("key", "class_id")
    wordless = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[ \t-\r]+", "") == ""
    ids = keyed.select("doc_id", "key", wordless.alias("wordless"))
    return ids.join(grouped, "key").select("doc_id", F.when(F.col("wordless"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))

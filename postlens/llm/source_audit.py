"""How far the word use of each source departs from the other sources of its language and from the language itself."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.config import bounded_broadcast, stored

MIN_DOCS = 30
TOP_TERMS = 50
PRIOR = 5  # added to every count, so that a term a source never uses still has a share
SCALE = 1_000_000_000  # shares are whole numbers of billionths

# Letters and all bytes of non-ASCII characters make up terms; every other byte parts them.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_HELD = 300_000
_CELLS = 1 << 22


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that hold it, in parts to be added up.

    Each task adds up what it has read before it passes anything on, and does so in portions, so neither a source with
    a third of all documents nor a large vocabulary fills its memory.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def emit(seen: dict, held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in seen.items():
            terms = list(counts)
            within = held[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.string()), pa.array(list(counts.values()), pa.int64()),
                pa.array([within[t] for t in terms], pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
                seen[lang, source].update(terms)
                held[lang, source].update(set(terms))
            if sum(map(len, seen.values())) > _HELD:
                yield from emit(seen, held)
                seen.clear()
                held.clear()
        yield from emit(seen, held)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def skyband(count: np.ndarray, total: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which terms fewer than ``k`` others dominate.

    A term dominates another if it is used at least as often in the group, at most as often in the language, and comes
    earlier in byte order.  Whatever the sizes of group and language turn out to be, it then also ranks before the
    other, so a term outside the band can't be among the first ``k``.
    """
    order = np.lexsort((place, total, -count))
    band = np.zeros(0, dtype=np.int64)
    for first in range(0, len(order), 512):
        part = order[first:first + 512]
        # Only earlier terms can dominate.  Of those before this part, the band itself holds k dominators if any k exist.
        over = np.concatenate((band, part))
        wins = (total[over][:, None] <= total[part]) & (place[over][:, None] < place[part])
        wins[len(band):] &= count[part][:, None] >= count[part]
        band = np.concatenate((band, part[wins.sum(axis=0) < k]))
    return np.sort(band)


def term_bands(terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """For each partition and group, the terms that could still be among the ``k`` which stand out most."""
    names = ["lang", "source", "term", "n", "total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple, tuple] = {}
        for batch in batches:
            found = defaultdict(list)
            for lang, term, total, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "total", "counts")), strict=True):
                for c in counts:
                    found[lang, c["source"]].append((term.encode(), c["n"], total))
            for group, rows in found.items():
                rows += bands.get(group, [])
                rows.sort()
                n, total = (np.array([r[i] for r in rows], dtype=np.int64) for i in (1, 2))
                bands[group] = [rows[i] for i in skyband(n, total, np.arange(len(rows)), k)]
        for (lang, source), rows in bands.items():
            term, n, total = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(rows), pa.string()), pa.array([source] * len(rows), pa.string()),
                pa.array(term, pa.string()), pa.array(n, pa.int64()), pa.array(total, pa.int64())], names=names)

    return terms.select("lang", "term", "total", "counts").mapInArrow(
        run, "lang string, source string, term string, n long, total long")


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / size), exactly: long division, three decimal digits at a time."""
    whole, rest = np.divmod(count, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def source_distances(terms: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, their summed difference in shares.

    ``langs`` has one row for each language: its ``sources`` with their sizes, and the number ``v`` of its terms.  A
    slice of terms is turned into a table of shares by source and gives one partial sum for each pair of sources.
    """
    names = ["lang", "source", "item", "value"]

    def compare(lang: str, rows: list[dict]) -> Iterator[pa.RecordBatch]:
        sources = [s["source"] for s in rows[0]["sources"]]
        place = {s: i for i, s in enumerate(sources)}
        sizes = np.array([s["size"] for s in rows[0]["sources"]], dtype=np.int64) + PRIOR * rows[0]["v"]
        step = max(1, _CELLS // len(sources))
        for first in range(0, len(rows), step):
            part = rows[first:first + step]
            count = np.full((len(sources), len(part)), PRIOR, dtype=np.int64)
            for i, row in enumerate(part):
                for c in row["counts"]:
                    count[place[c["source"]], i] += c["n"]
            share = shares(count, sizes[:, None])
            for i, source in enumerate(sources):
                apart = np.abs(share - share[i]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(sources), pa.string()), pa.array([source] * len(sources), pa.string()),
                    pa.array(sources, pa.string()), pa.array(apart, pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = defaultdict(list)
            for row in batch.to_pylist():
                by_lang[row["lang"]].append(row)
            for lang, rows in by_lang.items():
                yield from compare(lang, rows)

    joined = terms.join(bounded_broadcast(langs), "lang").select("lang", "counts", "sources", "v")
    parts = joined.mapInArrow(run, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(count: Column, size: Column, terms: Column) -> Column:
    scaled = (count + PRIOR).cast("decimal(25,0)") * F.lit(SCALE).cast("decimal(10,0)")
    # A remainder-free quotient is whole, so nothing is rounded.
    size = (size + PRIOR * terms).cast("decimal(20,0)")
    return ((scaled - scaled % size) / size).cast("long") + 1


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source of a language with its other sources, and name the terms that set it apart.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL is empty, and an empty language or source is one like any
    other.  Terms are runs of letters and non-ASCII characters, A-Z in lower case.  A language keeps the terms that at
    least ``min_docs`` of its documents hold; rows that repeat count each.  A term's share of a group is a whole number
    of billionths, from its count plus a small prior.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair``, ``item`` is each other
    source of the language and ``value`` the difference between the two, summed over all kept terms.  In part ``term``,
    ``item`` is a term that the source uses more than the language does, ``value`` by how much, and only the first
    ``top`` are listed.  Greatest values come first, ties in byte order.  A language without kept terms has pairs of
    value 0 only; a table without rows gives none.

    The terms that stand out are found as a skyband: each partition keeps, for each group, only terms that fewer than
    ``top`` others beat on every count.  The bands are then merged and ranked exactly.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = stored(
        count_terms(rows).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(
            F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("total"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs).drop("docs"), "terms")
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    known = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("total").alias("lang_size"))
    none = F.lit(0).cast("long")
    groups = stored(
        rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(known, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, none).alias(c) for c in ("size", "v", "lang_size"))), "groups")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"), F.max("v").alias("v"))

    others = groups.join(langs.select("lang", F.explode("sources.source").alias("item")), "lang").where("source != item")
    pairs = others.join(source_distances(terms, langs), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", none).alias("value"))
    value = _share(F.col("n"), F.col("size"), F.col("v")) - _share(F.col("total"), F.col("lang_size"), F.col("v"))
    apart = term_bands(terms, top).join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")).where("value > 0")

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", order).unionByName(apart.select("*", order).where(F.col("rank") <= top))

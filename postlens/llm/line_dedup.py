"""Dropping lines that repeat an earlier line, exactly or but for one edit, across the whole corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.llm.buffers import BASE, mix, powers
from postlens.llm.common import fresh_name, map_texts

# One edit makes another word or number of a shorter line ("Page 1", "Page 2"), so those must be equal to be repeats.
MIN_CHARS = 30


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def deletion_variants(line: str) -> np.ndarray:
    """Hashes of the line with each of its characters left out, then of the line itself."""
    units = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(units)
    terms = units * powers(BASE, n)
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
    # Characters after the gap move one place down.
    moved = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units[1:] * powers(BASE, n)[:-1])))
    gaps = before[:-1] + (moved[-1] - moved)
    return mix(np.append(gaps, before[-1])).view(np.int64)


def _halves(line: Column) -> Column:
    """Keys of which any two lines one edit apart share at least one.

    For a pair whose longer line has m characters, cut after m div 2: the edit leaves the part before or the part
    behind the cut as it was.  A line is the longer or the shorter one, so it has the keys of two values of m.
    """
    keys = []
    for m in (F.length(line), F.length(line) + 1):
        cut = F.floor(m / 2).cast("int")
        keys += [F.xxhash64(m, F.lit("front"), F.left(line, cut)), F.xxhash64(m, F.lit("back"), F.right(line, m - cut))]
    return F.array(*keys)


def _near_repeats(lines: DataFrame, keyed: DataFrame) -> DataFrame:
    """The ``line`` keys of distinct lines that lie one edit from an earlier line.

    Lines are told apart by variants with one character left out.  Two lines of one length that share the variant and
    the gap differ at most there; a line that equals another's variant lacks that character.  So the earliest line in
    each group settles all others, and no pairs are listed.
    """
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    candidates = halves.join(shared, "half").select("line").distinct()
    wanted = lines.select("line", "at").join(candidates, "line").groupBy("at.doc_id", "at.text_key").agg(
        F.collect_list(F.struct("at", "line")).alias("wanted"))
    texts = keyed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "text")
    lined = texts.join(wanted, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
    lined = lined.select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("w"))
    lined = lined.select("w.line", "w.at", F.get("all", F.col("w.at.n")).alias("text"))
    # Repeated rows give a line more than once; dropping them here spares the whole texts a shuffle.
    lined = stored(lined.dropDuplicates(["line"]), "lines")

    def start():
        return lambda texts: [[deletion_variants(t) for t in texts]]

    variants = map_texts(lined, ["line", "at"], "variants array<bigint>", start).select(
        "line", "at", F.size("variants").alias("whole"), F.posexplode("variants").alias("gap", "variant"))
    # The last variant is the line itself.
    variants = variants.withColumn("gap", F.when(F.col("gap") < F.col("whole") - 1, F.col("gap")))
    here = F.struct("at", "line")
    same_gap = F.min(here).over(Window.partitionBy("variant", "gap"))
    uncut = F.min(F.when(F.col("gap").isNull(), here)).over(Window.partitionBy("variant"))
    gapped = F.min(F.when(F.col("gap").isNotNull(), here)).over(Window.partitionBy("variant"))
    met = variants.select("line", "at", F.when(F.col("gap").isNull(), gapped).otherwise(F.least(same_gap, uncut)).alias("by"))
    met = met.where(F.col("by.at") < F.col("at")).select("line", F.col("by.line").alias("by")).distinct()
    text = lined.select("line", "text")
    pairs = met.join(text, "line").join(text.toDF("by", "earlier"), "by")
    # Equal hashes only nominate; the distance decides.
    return pairs.where(F.levenshtein("text", "earlier", 1) >= 0).select("line").distinct()


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All columns of ``docs``, with repeated lines taken out of ``text``, and a struct column ``repeats``.

    ``repeats`` holds ``n_lines`` and ``n_removed``.  A line with a word, however short, goes when an earlier one
    (smaller doc_id, then higher up) equals it.  If both have ``min_chars`` characters or more, it also goes when the
    earlier one is one insertion, deletion or substitution away.  The earliest stays, and so do blank lines.  Lines
    are judged on the input, not on what is left.  Rows that repeat a whole document under the same id count as one
    and stay alike.  NULL and empty texts pass unchanged; a NULL id counts as the smallest.

    Each distinct line is reduced to its first place before it is shuffled, and only those places travel back to the
    documents, so a line that a third of all documents share costs one row a task.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    places = keyed.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("n", "x")).where(
        _has_word(F.col("x")))
    at = F.struct("doc_id", "text_key", "n").alias("at")
    line = F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), F.col("x"))).alias("line")
    halves = F.when(F.length(F.trim("x")) >= min_chars, _halves(F.col("x"))).alias("halves")
    lines = stored(
        places.select(line, at, halves).groupBy("line").agg(
            F.min("at").alias("at"), F.min("halves").alias("halves")), "lines")
    firsts = lines.select("line", "at").join(_near_repeats(lines, keyed), "line", "left_anti")
    kept = firsts.groupBy(F.col("at.doc_id").alias("_id"), F.col("at.text_key").alias("_key")).agg(
        F.collect_set("at.n").alias("_kept"))
    # The row travels whole, so its extra columns can't clash with the ones added here; the text goes along once.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("key"))
    lines_of = F.split("row.text", "\n")
    judged = F.filter(F.transform(lines_of, lambda x, i: F.when(_has_word(x), i)), lambda i: i.isNotNull())
    done = (
        rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
        .withColumn("lines", lines_of)
        .withColumn("removed", F.array_except(judged, F.coalesce("_kept", F.array().cast("array<int>"))))
        .withColumn("left", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"))
        .withColumn("rest", F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n"))
    )
    text = F.when(F.size("removed") > 0, F.col("rest")).otherwise(F.col("row.text"))
    info = F.struct(
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
    return done.select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns],
        info.alias(fresh_name(docs, "repeats")))

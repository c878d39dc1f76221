"""Line-first cleaning: judge every line, drop the failures, then judge what is left of the document."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import bound, fresh_name, split_words

SYMBOLS = r"[#*$%&|<>]"

# Phrases of page furniture, matched without regard to case.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "accept cookies",
    "uses cookies",
    "enable javascript",
    "javascript is disabled",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "click here to",
    "share on facebook",
    "lorem ipsum",
)

# Marks between the labels of a menu; three or more make a line navigation.
SEPARATORS = r"[|»›•→]"


def repeated_window_words(words: Column, n: int = 5) -> Column:
    """How many words lie in ``n``-word windows that occur twice or more, the first occurrence included.

    Windows are compared by a 64-bit hash within one text.  Texts without a repeated window, the usual case, stop
    after one hashed distinct; the others sort their windows, so the cost stays near-linear in the text's length.
    """
    def count(hashes: Column) -> Column:
        def covered(ordered: Column) -> Column:
            def same(k: Column, step: int) -> Column:
                return F.coalesce(F.get(ordered, k + step)["h"] == F.get(ordered, k)["h"], F.lit(False))

            hit = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda k: same(k, -1) | same(k, 1))
            at = F.sort_array(F.transform(hit, lambda k: F.get(ordered, k)["i"]))
            zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            return F.aggregate(
                at, zero,
                lambda a, p: F.struct((a["n"] + p + n - F.greatest(a["end"], p)).alias("n"), (p + n).alias("end")),
                lambda a: a["n"],
            )

        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bound(F.sort_array(pairs), covered))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - n)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= n, 0).otherwise(bound(bound(hashed, windows), count)).cast("long")


def line_fails(line: Column, min_words: int = 4, max_symbols: float = 0.1) -> Column:
    """Whether a line with text breaks the punctuation, navigation or boilerplate rule.

    Punctuation: a fragment under ``min_words`` words without any sentence mark, or more than ``max_symbols`` of
    its characters are markup symbols.  Navigation: three or more menu separators.  Boilerplate: a phrase of page
    furniture.
    """
    fragment = ~line.rlike(r"[.!?:;…。！？]") & ~line.rlike(rf"(\S+\s+){{{min_words - 1}}}\S")
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) > max_symbols * F.length(line)
    navigation = F.regexp_count(line, F.lit(SEPARATORS)) >= 3
    furniture = bound(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(p)) for p in BOILERPLATE]))
    return fragment | symbols | navigation | furniture


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def assess(text: Column, max_loss: float = 0.5) -> Column:
    """A struct of all measures of one text: base counts, the text without failed lines, and the verdict."""
    text = F.coalesce(text, F.lit(""))

    def judged(words: Column) -> Column:
        def verdict(lines: Column) -> Column:
            worded = F.filter(lines, _has_word)
            good = F.filter(lines, lambda x: ~_has_word(x) | ~line_fails(x))
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
                repeated_window_words(words).alias("n_repeat_words"),
                F.array_join(good, "\n").alias("clean_text"),
            )

        return bound(F.split(text, "\n"), verdict)

    def concluded(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        lost = F.length(text) - F.length(m["clean_text"])
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            (~failed & (lost <= max_loss * F.length(text))).alias("kept"),
            m["clean_text"].alias("clean_text"),
        )

    return bound(bound(split_words(text), judged), concluded)


def quality_report(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """``doc_id`` and the measures of ``assess`` for every row.

    A row-wise projection: nothing is shuffled, repeated rows give repeated results, and an empty table gives an
    empty one.  A NULL or empty text has no words and fails.
    """
    row = docs.select("doc_id", assess(F.col(text), max_loss).alias("q"))
    return row.select("doc_id", "q.*")


def clean_documents(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Keep the documents that pass, without their failed lines; all columns stay, extra ones included."""
    q = fresh_name(docs, "quality")
    judged = docs.withColumn(q, assess(F.col(text), max_loss)).where(F.col(f"{q}.kept"))
    return judged.withColumn(text, F.col(f"{q}.clean_text")).drop(q)

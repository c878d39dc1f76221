"""Removing word passages that recur anywhere in the corpus, located by sharded Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.llm.common import bound, map_texts, split_words
from postlens.llm.recurrence import covered, keyed_texts, per_text, recurring_runs, spans, with_texts

WINDOW = 35
GRAM = 8


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows in recurring runs that occur only once after all, as ranges per document.

    Runs are first told apart as wholes.  A run that recurs whole is done; only where an anchor has several different
    runs, at the edges of passages, are single windows compared.
    """
    def cut(words):
        return F.transform("runs", lambda r: F.struct(
            r, F.array_join(F.slice(words, r["lo"] + 1, r["hi"] - r["lo"] + window), " ")))

    # Runs are cut out before they become rows, so no row carries its whole text.
    parts = texts.select("doc_id", "text_key", F.inline(bound(split_words(F.col("text")), cut)).alias("run", "words"))
    runs = parts.select(
        F.col("run.anchor").alias("anchor"), F.xxhash64("words").alias("whole"),
        F.struct("doc_id", "text_key", "run.lo", "run.hi").alias("place"), "words")
    wholes = stored(
        runs.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "words")).alias("first")), "runs")
    several = wholes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    windows = bound(F.split("first.words", " "), lambda words: F.transform(
        F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window))))
    starts = F.posexplode(windows)
    single = wholes.join(several, "anchor").select("anchor", "n", "first.place", starts.alias("i", "window")).select(
        "anchor", "n", "window",
        F.struct("place.doc_id", "place.text_key", (F.col("place.lo") + F.col("i")).alias("at")).alias("place"))
    once = single.groupBy("anchor", "window").agg(F.sum("n").alias("n"), F.min("place").alias("place")).where("n = 1")
    at = F.col("place.at")
    return once.groupBy("place.doc_id", "place.text_key").agg(F.collect_list(F.struct(at.alias("lo"), at.alias("hi"))).alias("spared"))


def compile_passages(passages: set[str]) -> ahocorasick.Automaton:
    """An automaton over passages whose words are parted, led and followed by one blank."""
    automaton = ahocorasick.Automaton()
    for passage in passages:
        automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    return automaton


def remove_recurring(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else, the same text included.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by blanks.  All copies of
    a passage go, the first too; windows are judged on the input.  NULL and empty texts have no words.  Rows that
    repeat are copies of each other.

    Recurring passages are confirmed by comparing runs of windows across the corpus.  Documents then stream past in
    shards, each with an automaton of the passages confirmed for it, which locates every occurrence in them.
    """
    keyed = keyed_texts(docs)
    runs = recurring_runs(keyed, window, min(GRAM, window), by_word=True)
    single = _single_windows(with_texts(keyed, runs), window)

    def start():
        def work(rows: list) -> list:
            split = [r["text"].encode("utf-8", "surrogatepass").split() for r in rows]
            passages = set()
            for row, words in zip(rows, split, strict=True):
                if row["runs"]:
                    for a, b in spans(covered(row["runs"], row["spared"], window, len(words))):
                        passages.add(_line(words[a:b]))
            kept = split
            if passages:
                automaton = compile_passages(passages)
                kept = [_without(words, automaton) for words in split]
            return [
                list(map(len, split)),
                [len(w) - len(k) for w, k in zip(split, kept, strict=True)],
                [b" ".join(k).decode("utf-8", "surrogatepass") for k in kept],
            ]

        return work

    fields = "n_words long, n_removed long, kept_text string"
    return map_texts(per_text(keyed, runs, single), ["doc_id"], fields, start)


def _line(words: list[bytes]) -> str:
    """Words as the automaton reads them: a character a byte, with a blank around each word."""
    return f" {b' '.join(words).decode('latin-1')} "


def _without(words: list[bytes], automaton: ahocorasick.Automaton) -> list[bytes]:
    found = [(end - n + 1, end) for end, n in automaton.iter(_line(words))] if words else []
    if not found:
        return words
    begin, end = np.array(found).T
    blanks = np.cumsum([0] + [len(w) + 1 for w in words])
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, np.searchsorted(blanks, begin), 1)
    np.add.at(edge, np.searchsorted(blanks, end), -1)
    hit = np.cumsum(edge[:-1]) > 0
    return [w for w, h in zip(words, hit, strict=True) if not h]

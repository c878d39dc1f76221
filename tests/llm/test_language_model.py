"""The n-gram model against counting by hand, and its trie against plain searches; texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm.language_model import PRIOR, score_texts
from postlens.llm.ngram_trie import Rising, Trie, restore

SCHEMA = "doc_id long, text string, train boolean, chunk string, n_tokens int"


@pytest.mark.parametrize("top", [5, 300, 10**6, 2**40, 2**63 - 1])
def test_rising_numbers(top):
    rng = np.random.default_rng(top % 97)
    values = np.unique(rng.integers(0, top, 700))
    code = Rising.unpack(Rising.of(values).pack())
    assert (code.values() == values).all()
    at = rng.permutation(len(values))
    assert (code.get(at) == values[at]).all()
    asked = np.concatenate((values, rng.integers(0, top, 500)))
    low, high = np.sort(rng.integers(0, len(values) + 1, (2, len(asked))), axis=0)
    found = code.find(asked, low, high)
    want = [next((i for i in range(a, b) if values[i] == v), -1) for v, a, b in zip(asked, low, high, strict=True)]
    assert found.tolist() == want


def test_saved_trie_is_read_in_place(tmp_path):
    context, word = np.array([0, 0, 2, 3]), np.array([1, 3, 0, 2])
    trie = Trie.build(np.log10([0.1, 0.2, 0.3, 0.4]), np.full(4, -0.5), [(context, word, np.log10([0.5, 0.25, 1, 0.125]), np.zeros(4))])
    trie.save(tmp_path / "model")
    for opened in (Trie.open(tmp_path / "model"), trie.mapped()):
        assert opened.successor(0, np.array([0, 0, 2, 1, -1, 3]), np.array([3, 2, 0, 1, 1, 2])).tolist() == [1, -1, 2, -1, -1, 3]
        assert np.allclose(restore(opened.levels[0][2]), np.log10([0.5, 0.25, 1, 0.125]), atol=2e-4)


def made_up() -> list[tuple]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abcDEé日", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [None, "", " \n", "one", *(rng.choice(" \t").join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(80))]
    texts += [texts[9], texts[9], "of " * 4000, "new " * 3]
    return [(i, t, i % 5 != 2, "x", 1) for i, t in enumerate(texts)] + [(7, "the same id", True, "x", 1), (None, "no id", False, "x", 1)]


def counted(rows: list[tuple], order: int) -> list[tuple]:
    texts = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")] + [None] for r in rows]
    counts: Counter = Counter()
    for row, text in zip(rows, texts, strict=True):
        if row[2]:
            counts.update((w,) for w in text)
            padded = [None, *text]
            for k in range(2, order + 1):
                counts.update(tuple(padded[i:i + k]) for i in range(len(padded) - k + 1))
    size, known = sum(n for g, n in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def p(context: tuple, word) -> float:
        if not context:
            return (counts[word,] + 1) / (size + known + 1)
        return (counts[*context, word] + PRIOR * p(context[1:], word)) / (counts[context] + PRIOR)

    return [
        (row[0], row[2], len(text), sum(counts[w,] > 0 for w in text), size, sum(math.log10(p((), w)) for w in text),
         sum(math.log10(p(tuple([None, *text][max(0, i - order + 2):i + 1]), w)) for i, w in enumerate(text)))
        for row, text in zip(rows, texts, strict=True)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_counting_by_hand(spark, order):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)

    def key(r: tuple) -> tuple:
        return r[0] is None, r[0] or 0, r[2]

    got = sorted(map(tuple, score_texts(docs, F.col("train"), order, shard_words=2000).collect()), key=key)
    want = sorted(counted(rows, order), key=key)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want, strict=True):
        assert g[5] == pytest.approx(w[5], rel=1e-12)
        assert g[6] == pytest.approx(w[6], abs=4e-4 * order * w[2])


def test_nothing_to_score_or_to_learn_from(spark):
    docs = spark.createDataFrame(made_up()[:6], SCHEMA)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    assert all(r.n_known == 0 and r.base_score == r.score == 0 for r in score_texts(docs, F.lit(False)).collect())


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total = score_texts(docs, F.col("doc_id") % 7 != 2).where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.95 * total[1]

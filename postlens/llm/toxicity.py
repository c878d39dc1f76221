"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic texts are trusted as labels.  All other training text counts as unlabelled, and the share of
toxic texts hidden in it is taken out of the risk estimate with the class prior.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import map_texts

# Bounds of the training sample, in documents, and of the model, in features.
MAX_POSITIVE = 10_000
MAX_UNLABELLED = 20_000
MAX_FEATURES = 5_000
PREFIX = 4

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words of a text; ASCII characters other than letters part them."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).decode("utf-8").split())


def word_features(word: str) -> tuple[str, str]:
    """A word stands for itself and for all words that begin alike."""
    return word, "^" + word[:PREFIX]


@dataclass
class Model:
    """A linear model over the features of a text's distinct words."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        known: dict[str, float] = {}
        get = self.weights.get

        def weight(word: str) -> float:
            w = known.get(word)
            if w is None:
                if len(known) > 500_000:
                    known.clear()
                w = known[word] = math.fsum(get(f, 0.0) for f in word_features(word))
            return w

        def score(text: str | None) -> float:
            z = self.bias + math.fsum(map(weight, distinct_words(text)))
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))

        return score


def fit_nnpu(positive: list[Counter], unlabelled: list[Counter], prior: float, steps: int = 400, rate: float = 0.05,
             decay: float = 1e-4) -> Model:
    """Fit a logistic model by the non-negative risk estimator.

    The risk of negatives is that of unlabelled texts less the prior's share of that of positives.  When it falls
    below zero, which only overfitting can cause, the step goes the other way.
    """
    names = sorted({f for row in positive for f in row})
    at = {f: i for i, f in enumerate(names)}

    def matrix(rows: list[Counter]):
        cells = [(r, at[f], n) for r, row in enumerate(rows) for f, n in row.items() if f in at]
        r, c, v = (np.array(x) for x in zip(*cells, strict=True)) if cells else (np.zeros(0, int),) * 3
        return r.astype(int), c.astype(int), v.astype(float), len(rows)

    p, u = matrix(positive), matrix(unlabelled)
    theta = np.zeros(len(names) + 1)
    theta[-1] = math.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def output(m):
        return np.bincount(m[0], theta[m[1]] * m[2], m[3]) + theta[-1]

    def pull(m, slope):
        return np.append(np.bincount(m[1], slope[m[0]] * m[2], len(names)), slope.sum()) / max(1, m[3])

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    for step in range(1, steps + 1):
        fp, fu = output(p), output(u)
        negative_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        negative = pull(u, sigmoid(fu)) - prior * pull(p, sigmoid(fp))
        if negative_risk < 0:
            gradient = -negative
        else:
            gradient = negative - prior * pull(p, sigmoid(-fp))
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(dict(zip(names, theta[:-1].tolist(), strict=True)), float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """Train on the documents that ``labels`` (``doc_id``, ``toxic``) names.

    At most MAX_POSITIVE toxic and MAX_UNLABELLED other-than-confirmed rows are used, picked by a hash of the id;
    the prior is, unless given, the toxic share among all labels.  Rows without a label or text are passed over.
    Without a toxic text the model scores everything 0.
    """
    rows = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0))).first()
    if not toxic:
        return Model({}, -500.0)
    prior = prior or min(0.9, max(toxic / n, 1e-3))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    positive = rows.where("toxic = 1").orderBy(order, "doc_id").limit(MAX_POSITIVE).select("doc_id", F.lit(1).alias("p"))
    # The unlabelled side draws on all rows alike, the toxic ones included, and never looks at their label.
    other = F.xxhash64(F.lit("unlabelled"), "doc_id")
    unlabelled = rows.orderBy(other, "doc_id").limit(MAX_UNLABELLED).select("doc_id", F.lit(0).alias("p"))
    picked = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(positive.union(unlabelled)), "doc_id")

    def start():
        return lambda texts: [[sorted(f for w in distinct_words(t) for f in word_features(w)) for t in texts]]

    featured = map_texts(picked, ["doc_id", "p"], "features array<string>", start)
    seen = featured.select("p", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").agg(
        F.sum("p").alias("in_p"), F.sum(1 - F.col("p")).alias("in_u"))
    sizes = {r["p"]: r["n"] for r in picked.groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_p, n_u = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    # Features that toxic texts carry much more often than unlabelled ones; common words say nothing and only add noise.
    contrast = F.col("in_p") / n_p - 2 * F.col("in_u") / n_u
    chosen = {
        r["feature"] for r in seen.where("in_p >= 2").where(contrast > 0).orderBy(
            contrast.desc(), "feature").limit(MAX_FEATURES).collect()}
    sent = docs.sparkSession.sparkContext.broadcast(chosen)

    def counted():
        def work(texts: list) -> list:
            kept = sent.value
            return [[[f for w in sorted(distinct_words(t)) for f in word_features(w) if f in kept] for t in texts]]

        return work

    sample = map_texts(picked, ["doc_id", "p"], "features array<string>", counted).collect()
    sample.sort(key=lambda r: (r["p"], r["doc_id"]))
    return fit_nnpu(
        [Counter(r["features"]) for r in sample if r["p"]], [Counter(r["features"]) for r in sample if not r["p"]], prior)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row; whole texts are read, and NULL counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = sent.value.scorer()
        return lambda texts: [[score(t) for t in texts]]

    return map_texts(docs, ["doc_id"], "score double", start)

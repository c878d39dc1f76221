"""Linear three-class sentiment: vectorising, scoring, labelling, fitting, evaluating.

A model is a table of per-term weights ``(term, w_negative, w_neutral,
w_positive)``; the row with term ``''`` holds the intercepts.  A class's score
is its intercept plus the weight of every token occurrence, tokens being the
lower-case runs of two or more word characters of the cleaned text.  The class
with the greatest score (compared after rounding to three decimals) wins; ties
go to the first of negative, neutral, positive.

Scoring runs per row with no shuffle: tokens are extracted in the JVM, and a
vectorised Arrow UDF looks each token up in the model, which is shipped to the
tasks only when its size is below ``MODEL_BROADCAST_MAX_TERMS``.  Larger models
are scored with an explode / join / aggregate plan keyed by the row's id.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.config import BROADCAST_MAX_ROWS, MODEL_BROADCAST_MAX_TERMS, bounded_broadcast
from postlens.functions.text import cleaned, tokens

log = logging.getLogger(__name__)

CLASSES = (-1, 0, 1)
WEIGHT_COLUMNS = ("w_negative", "w_neutral", "w_positive")
SCORE_COLUMNS = ("score_negative", "score_neutral", "score_positive")
LABELS = {1: "Positive", 0: "Neutral"}  # any other class is Negative

_SCORES = T.StructType([T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS])


def _model_arrays(weights: DataFrame) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    n = weights.count()
    if n > MODEL_BROADCAST_MAX_TERMS:
        raise ValueError(f"model has {n} terms, above the in-row scoring bound")
    rows = weights.select("term", *WEIGHT_COLUMNS).collect()
    intercept = np.zeros(3)
    terms: dict[str, int] = {}
    matrix = []
    for r in rows:
        w = [float(r[c] or 0.0) for c in WEIGHT_COLUMNS]
        if r["term"] == "":
            intercept = np.array(w)
        elif r["term"] is not None and r["term"] not in terms:
            terms[r["term"]] = len(matrix)
            matrix.append(w)
    return terms, np.array(matrix, dtype=np.float64).reshape(-1, 3), intercept


def _token_scorer(weights: DataFrame):
    terms, matrix, intercept = _model_arrays(weights)
    vocab = pd.Series(np.arange(len(terms)), index=pd.Index(list(terms), dtype=object))

    @F.pandas_udf(_SCORES)
    def score_tokens(toks: pd.Series) -> pd.DataFrame:
        n = len(toks)
        lengths = toks.map(lambda a: 0 if a is None else len(a)).to_numpy()
        out = np.tile(intercept, (n, 1))
        if lengths.sum():
            flat = pd.Series(np.concatenate([a for a in toks if a is not None and len(a)]))
            ids = flat.map(vocab).to_numpy()
            known = ~pd.isna(ids)
            rows = np.repeat(np.arange(n), lengths)[known]
            ids = ids[known].astype(np.int64)
            for c in range(3):
                out[:, c] += np.bincount(rows, weights=matrix[ids, c], minlength=n)
        frame = pd.DataFrame(out, columns=list(SCORE_COLUMNS))
        frame.loc[toks.isna().to_numpy()] = np.nan
        return frame

    return score_tokens


def predicted_class(neg: Column, neu: Column, pos: Column) -> Column:
    """Greatest score after rounding to three decimals; ties to the earlier class."""
    n, u, p = F.round(neg, 3), F.round(neu, 3), F.round(pos, 3)
    return (
        F.when(neg.isNull(), F.lit(None).cast("int"))
        .when((n >= u) & (n >= p), F.lit(-1))
        .when(u >= p, F.lit(0))
        .otherwise(F.lit(1))
    )


def sentiment_label(cls: Column, text: Column) -> Column:
    """'Error' when the text is NULL, else Positive for 1, Neutral for 0, Negative otherwise."""
    return (
        F.when(text.isNull(), F.lit("Error"))
        .when(cls == 1, F.lit(LABELS[1]))
        .when(cls == 0, F.lit(LABELS[0]))
        .otherwise(F.lit("Negative"))
    )


def sentiment(text: Column, weights: DataFrame) -> Column:
    """Sentiment name of raw post text as a Column: clean, score and label in one expression.

    The model is read once here and shipped with the scoring function; it
    must be within the in-row scoring bound.
    """
    s = _token_scorer(weights)(tokens(cleaned(text)))
    cls = predicted_class(*(s.getField(c) for c in SCORE_COLUMNS))
    return sentiment_label(cls, text)


def score_text(df: DataFrame, text_col: str, weights: DataFrame) -> DataFrame:
    """Add the three class scores and ``class`` for already-cleaned text.

    NULL text gives NULL scores and class.  A model without an intercept row
    has intercepts of zero.  Models too large to ship to every task give the
    same rows through a join.
    """
    n_terms = weights.count()
    if n_terms <= MODEL_BROADCAST_MAX_TERMS:
        s = _token_scorer(weights)(tokens(F.col(text_col)))
        out = df.withColumns({c: s.getField(c) for c in SCORE_COLUMNS})
    else:
        out = _score_by_join(df, text_col, weights)
    return out.withColumn("class", predicted_class(*(F.col(c) for c in SCORE_COLUMNS)))


def _score_by_join(df: DataFrame, text_col: str, weights: DataFrame) -> DataFrame:
    # Each distinct text is scored once: a row per token, joined to the weights and summed back per text.
    texts = df.select(F.col(text_col).alias("_text")).where("_text is not null").distinct()
    per_text = (
        texts.select("_text", F.explode(tokens(F.col("_text"))).alias("term"))
        .join(weights.filter(F.col("term") != ""), "term")
        .groupBy("_text")
        .agg(*(F.sum(w).alias(s) for w, s in zip(WEIGHT_COLUMNS, SCORE_COLUMNS)))
    )
    # An aggregate without keys is always one row, also when the model has no intercept.
    intercept = weights.filter(F.col("term") == "").agg(
        *(F.coalesce(F.first(w), F.lit(0.0)).alias(f"b_{s}") for w, s in zip(WEIGHT_COLUMNS, SCORE_COLUMNS))
    )
    out = df.join(per_text, F.col(text_col) == F.col("_text"), "left").crossJoin(F.broadcast(intercept))
    return out.withColumns(
        {
            s: F.when(F.col(text_col).isNotNull(), F.coalesce(F.col(s), F.lit(0.0)) + F.col(f"b_{s}"))
            for s in SCORE_COLUMNS
        }
    ).drop("_text", *(f"b_{s}" for s in SCORE_COLUMNS))


def label_posts(
    df: DataFrame,
    weights: DataFrame,
    content_col: str = "content",
    keep_scores: bool = False,
) -> DataFrame:
    """Clean ``content_col``, score it and add ``cleaned_content`` and ``sentiment``."""
    out = df.withColumn("cleaned_content", cleaned(F.col(content_col)))
    out = score_text(out, "cleaned_content", weights)
    out = out.withColumn("sentiment", sentiment_label(F.col("class"), F.col(content_col)))
    if not keep_scores:
        out = out.drop(*SCORE_COLUMNS, "class")
    return out


def counted_terms(df: DataFrame, key: str, terms: Column) -> DataFrame:
    """One row per row of ``df`` and distinct value of the array ``terms``: ``key``, ``term`` and ``count``."""
    schema = T.StructType([df.schema[key], *T.StructType.fromDDL("term string, count long").fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            found = lists.flatten().dictionary_encode()
            row = pc.list_parent_indices(lists).to_numpy()
            size = max(1, len(found.dictionary))
            pairs, counts = np.unique(row * size + found.indices.to_numpy(), return_counts=True)
            row, term = np.divmod(pairs, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(row)), found.dictionary.take(pa.array(term)), pa.array(counts, pa.int64())], names=names)

    return df.select(key, terms.alias("terms")).mapInArrow(run, schema)


def term_counts(df: DataFrame, key: str, text_col: str, weights: DataFrame) -> DataFrame:
    """One row per (key, vocabulary term) present in the cleaned text, with its count.

    Each text's terms are counted within its row, so nothing is shuffled as
    long as the vocabulary is small enough to broadcast.
    """
    vocab = weights.filter(F.col("term") != "").select("term").distinct()
    texts = df.filter(F.col(text_col).isNotNull())
    return counted_terms(texts, key, tokens(cleaned(F.col(text_col)))).join(
        bounded_broadcast(vocab, BROADCAST_MAX_ROWS), "term", "left_semi").select(key, "term", "count")


def evaluate(df: DataFrame, text_col: str, label_col: str, weights: DataFrame) -> DataFrame:
    """Support, predictions, hits, precision and recall per class.

    Rows are reduced to a confusion matrix (at most nine cells) in one
    aggregation; the per-class figures are computed from that.
    """
    scored = score_text(
        df.filter(F.col(label_col).isNotNull()).withColumn("_clean", cleaned(F.col(text_col))),
        "_clean",
        weights,
    )
    cells = scored.groupBy(F.col(label_col).alias("truth"), F.col("class").alias("guess")).agg(
        F.count(F.lit(1)).alias("n")
    )
    classes = cells.sparkSession.createDataFrame([(c,) for c in CLASSES], "label int")
    joined = classes.join(F.broadcast(cells), (F.col("truth") == F.col("label")) | (F.col("guess") == F.col("label")), "left")
    agg = joined.groupBy("label").agg(
        F.coalesce(F.sum(F.when(F.col("truth") == F.col("label"), F.col("n"))), F.lit(0)).alias("support"),
        F.coalesce(F.sum(F.when(F.col("guess") == F.col("label"), F.col("n"))), F.lit(0)).alias("predicted"),
        F.coalesce(
            F.sum(F.when((F.col("truth") == F.col("label")) & (F.col("guess") == F.col("label")), F.col("n"))),
            F.lit(0),
        ).alias("correct"),
    )
    return agg.select(
        F.col("label").cast("int"),
        F.col("support").cast("long"),
        F.col("predicted").cast("long"),
        F.col("correct").cast("long"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
    )


def fit_weights(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    min_docs: int = 2,
    reg: float = 0.1,
) -> DataFrame:
    """Fit a multinomial logistic model on cleaned text and return it as a weights table.

    Features are raw token counts over every term seen in at least
    ``min_docs`` texts.  Labels -1, 0, 1 are shifted to MLlib's 0, 1, 2 and back.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    data = df.filter(F.col(label_col).isNotNull()).select(
        tokens(cleaned(F.col(text_col))).alias("_tokens"), (F.col(label_col) + 1).cast("double").alias("_y")
    )
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="_tokens", outputCol="_x", vocabSize=(1 << 31) - 1, minDF=min_docs),
            LogisticRegression(
                featuresCol="_x", labelCol="_y", family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=200
            ),
        ]
    )
    fitted = pipeline.fit(data)
    vocab = fitted.stages[0].vocabulary
    lr = fitted.stages[1]
    coef = lr.coefficientMatrix.toArray()
    intercept = lr.interceptVector.toArray()
    rows = [("", *map(float, intercept))] + [(t, *map(float, coef[:, j])) for j, t in enumerate(vocab)]
    return df.sparkSession.createDataFrame(
        rows, "term string, w_negative double, w_neutral double, w_positive double"
    )


def accuracy(df: DataFrame, text_col: str, label_col: str, weights: DataFrame) -> float:
    """Share of labelled rows whose predicted class equals the label."""
    scored = score_text(
        df.filter(F.col(label_col).isNotNull()).withColumn("_clean", cleaned(F.col(text_col))), "_clean", weights
    )
    row = scored.agg(F.avg((F.col("class") == F.col(label_col)).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)

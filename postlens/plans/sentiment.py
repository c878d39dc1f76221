"""Sentiment jobs: vectorising, scoring, labelling and sentiment breakdowns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import bounded_broadcast, run_dir
from postlens.functions.normalize import post_time, utc_date
from postlens.functions.text import hashtags
from postlens.operators import posts as ops
from postlens.operators import ranking as rk
from postlens.operators import sentiment as sm
from postlens.sources import index as ix
from postlens.plans.normalize import PARSE_TIMESTAMPS_SQL, cleaned_sql
from postlens.sources.tables import read_table

log = logging.getLogger(__name__)

POSTS = "crawled_posts"
WEIGHTS = "sentiment_weights"


def _weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEIGHTS)


def vectorize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the model's vocabulary terms in each post's cleaned text."""
    posts = read_table(spark, tables_dir, POSTS)
    return sm.term_counts(posts, "record_id", "content", _weights(spark, tables_dir))


_TOKENS_SQL = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}_]{{2,}}')"

VECTORIZE_TEXT_SQL = f"""
WITH t AS (
  SELECT record_id, unnest({_TOKENS_SQL.format(cleaned_sql('content'))}) AS term
  FROM crawled_posts WHERE content IS NOT NULL)
SELECT record_id, term, count(*) AS count
FROM t WHERE term IN (SELECT term FROM sentiment_weights WHERE term <> '')
GROUP BY record_id, term
"""


def scores_sql(source: str, key: str, text: str) -> str:
    """DuckDB statement giving (key, three scores, class) for cleaned ``text`` of ``source``."""
    return f"""
WITH p AS (SELECT {key} AS k, {cleaned_sql(text)} AS c FROM {source} WHERE {text} IS NOT NULL),
t AS (SELECT k, unnest({_TOKENS_SQL.format('c')}) AS term FROM p),
s AS (SELECT k, sum(w_negative) AS sn, sum(w_neutral) AS su, sum(w_positive) AS sp
      FROM t JOIN sentiment_weights w ON t.term = w.term AND w.term <> '' GROUP BY k),
b AS (SELECT w_negative AS bn, w_neutral AS bu, w_positive AS bp FROM sentiment_weights WHERE term = ''),
r AS (SELECT p.k, bn + coalesce(sn, 0) AS score_negative, bu + coalesce(su, 0) AS score_neutral,
             bp + coalesce(sp, 0) AS score_positive
      FROM p CROSS JOIN b LEFT JOIN s USING (k))
SELECT k AS {key}, score_negative, score_neutral, score_positive,
  CASE WHEN round(score_negative, 3) >= round(score_neutral, 3)
             AND round(score_negative, 3) >= round(score_positive, 3) THEN -1
       WHEN round(score_neutral, 3) >= round(score_positive, 3) THEN 0 ELSE 1 END AS class
FROM r
"""


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three linear class scores of each post and the winning class."""
    posts = read_table(spark, tables_dir, POSTS).filter(F.col("content").isNotNull())
    scored = sm.label_posts(posts, _weights(spark, tables_dir), keep_scores=True)
    return scored.select("record_id", *sm.SCORE_COLUMNS, "class")


PREDICT_CLASS_SQL = scores_sql("crawled_posts", "record_id", "content")


def _label_sql(source: str, key: str, text: str) -> str:
    return f"""
SELECT x.{key}, CASE WHEN x.{text} IS NULL THEN 'Error' WHEN s.class = 1 THEN 'Positive'
                     WHEN s.class = 0 THEN 'Neutral' ELSE 'Negative' END AS sentiment
FROM {source} x LEFT JOIN ({scores_sql(source, key, text)}) s USING ({key})
"""


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's sentiment name, 'Error' when it has no content."""
    posts = read_table(spark, tables_dir, POSTS)
    return sm.label_posts(posts, _weights(spark, tables_dir)).select("record_id", "sentiment")


LABEL_SENTIMENT_SQL = _label_sql("crawled_posts", "record_id", "content")


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every collected row with its cleaned content and sentiment."""
    posts = read_table(spark, tables_dir, POSTS).select("record_id", "url", "author", "timestamp", "content")
    out = sm.label_posts(posts, _weights(spark, tables_dir))
    return out.select("record_id", "url", "author", "timestamp", "cleaned_content", "sentiment")


def label_stored_posts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Label every collected row and store the result as a Parquet table.

    Returns the stored table read back.  ``output`` defaults to a fresh folder
    under the shared checkpoint folder.
    """
    output = output or run_dir(spark, "label_stored_posts")
    labelled_posts(spark, tables_dir).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


LABEL_STORED_POSTS_SQL = f"""
SELECT p.record_id, url, author, timestamp, {cleaned_sql('content')} AS cleaned_content, l.sentiment
FROM crawled_posts p JOIN ({LABEL_SENTIMENT_SQL}) l USING (record_id)
"""


def write_sentiment_index(
    spark: SparkSession, tables_dir: str, index: str | None = None, id_col: str | None = None
) -> DataFrame:
    """Write every labelled row to the search index and return the index read back.

    By default documents carry author, timestamp and sentiment and no id, so
    writing the same rows twice doubles them.  With ``id_col='url'`` rows
    with a NULL or empty url are skipped and the index keeps one document per
    url (the copy with the greatest record id).
    """
    index = index or f"{run_dir(spark, 'sentiment_index')}/index"
    rows = labelled_posts(spark, tables_dir)
    fields = ["author", "timestamp", "sentiment"]
    if id_col:
        ix.write_index(rows, index, [id_col, *fields], id_col=id_col, version=["record_id"])
    else:
        ix.write_index(rows, index, fields)
    return ix.read_index(spark, index).select("author", "timestamp", "sentiment")


WRITE_SENTIMENT_INDEX_SQL = f"SELECT author, timestamp, sentiment FROM ({LABEL_STORED_POSTS_SQL})"


def latest_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty url (its latest copy) with its sentiment."""
    posts = read_table(spark, tables_dir, POSTS).select(
        "url", "author", "timestamp", "content", "crawled_at", "record_id"
    )
    latest = ops.latest_copies(posts)
    return sm.label_posts(latest, _weights(spark, tables_dir))


# Latest copy per non-empty url, for the DuckDB statements.
LATEST_SQL = """
SELECT * FROM crawled_posts
WHERE url IS NOT NULL AND url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1
"""

_LATEST_LABELLED_SQL = f"""
SELECT l.*, s.sentiment FROM ({LATEST_SQL}) l
JOIN ({_label_sql('crawled_posts', 'record_id', 'content')}) s USING (record_id)
"""


def _sentiment_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
        F.count_if(F.col("sentiment") == "Error").alias("error"),
    )


_COUNTS_SQL = """count(*) AS posts, count(*) FILTER (sentiment = 'Positive') AS positive,
  count(*) FILTER (sentiment = 'Neutral') AS neutral, count(*) FILTER (sentiment = 'Negative') AS negative,
  count(*) FILTER (sentiment = 'Error') AS error"""


def sentiment_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author by sentiment, over the latest copy of each url."""
    return _sentiment_counts(latest_labelled(spark, tables_dir), "author")


SENTIMENT_PER_AUTHOR_SQL = f"SELECT author, {_COUNTS_SQL} FROM ({_LATEST_LABELLED_SQL}) GROUP BY author"


def sentiment_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per hashtag by sentiment; a post counts once per distinct hashtag."""
    latest = latest_labelled(spark, tables_dir)
    tagged = latest.select(F.explode(F.array_distinct(hashtags("content"))).alias("hashtag"), "sentiment")
    return _sentiment_counts(tagged, "hashtag")


SENTIMENT_PER_HASHTAG_SQL = rf"""
WITH t AS (SELECT DISTINCT url, unnest(regexp_extract_all(content, '#[\p{{L}}\p{{N}}_]+')) AS hashtag, sentiment
           FROM ({_LATEST_LABELLED_SQL}))
SELECT hashtag, {_COUNTS_SQL} FROM t GROUP BY hashtag
"""


def sentiment_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts each saved search collected, by sentiment of their latest copy."""
    runs = bounded_broadcast(read_table(spark, tables_dir, "crawl_runs").select("crawl_id", "keywords"))
    posts = read_table(spark, tables_dir, POSTS).filter(ops.non_empty("url")).select("crawl_id", "url")
    pairs = posts.join(runs, "crawl_id").select("keywords", "url").distinct()
    labelled = latest_labelled(spark, tables_dir).select("url", "sentiment")
    return _sentiment_counts(pairs.join(labelled, "url"), "keywords")


SENTIMENT_PER_KEYWORD_SQL = f"""
WITH pairs AS (SELECT DISTINCT r.keywords, p.url FROM crawled_posts p JOIN crawl_runs r USING (crawl_id)
               WHERE p.url IS NOT NULL AND p.url <> '')
SELECT keywords, {_COUNTS_SQL} FROM pairs JOIN ({_LATEST_LABELLED_SQL}) l USING (url) GROUP BY keywords
"""


def negative_terms_per_keyword(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The terms that add most to the negative score of each search's negative posts.

    A post's score is a sum over its terms, so each term's part in it is its occurrences times its weight.
    """
    weights = _weights(spark, tables_dir)
    negative = latest_labelled(spark, tables_dir).where("sentiment = 'Negative'").select("url", "content")
    terms = sm.term_counts(negative, "url", "content", weights)
    runs = bounded_broadcast(read_table(spark, tables_dir, "crawl_runs").select("crawl_id", "keywords"))
    posts = read_table(spark, tables_dir, POSTS).filter(ops.non_empty("url")).select("crawl_id", "url")
    pairs = posts.join(runs, "crawl_id").select("keywords", "url").distinct()
    pulls = weights.where("term <> '' AND w_negative > 0").groupBy("term").agg(F.first("w_negative").alias("w_negative"))
    counts = pairs.join(terms, "url").groupBy("keywords", "term").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("count").alias("occurrences"))
    pulled = counts.join(bounded_broadcast(pulls), "term").withColumn("pull", F.col("occurrences") * F.col("w_negative"))
    ranked = rk.top_n(pulled, n, [F.round("pull", 3).desc(), F.col("term").asc()], by=["keywords"])
    return ranked.select("keywords", "rank", "term", "posts", "occurrences", "pull")


NEGATIVE_TERMS_PER_KEYWORD_SQL = f"""
WITH pairs AS (SELECT DISTINCT r.keywords, p.url FROM crawled_posts p JOIN crawl_runs r USING (crawl_id) WHERE p.url <> ''),
l AS (SELECT url, record_id FROM ({_LATEST_LABELLED_SQL}) WHERE sentiment = 'Negative'),
t AS (SELECT keywords, term, count(*) AS posts, sum(count)::BIGINT AS occurrences
      FROM pairs JOIN l USING (url) JOIN ({VECTORIZE_TEXT_SQL}) v USING (record_id) GROUP BY ALL)
SELECT keywords, row_number() OVER (PARTITION BY keywords ORDER BY round(occurrences * w_negative, 3) DESC, encode(term))::INT AS rank,
  term, posts, occurrences, occurrences * w_negative AS pull
FROM t JOIN sentiment_weights USING (term) WHERE occurrences * w_negative > 0 QUALIFY rank <= 10
"""


def sentiment_per_keyword_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved search and UTC posting day, the distinct posts its runs collected, by sentiment.

    Shows how the tone of what a search finds moves over time.  Each url takes
    the sentiment of its latest copy; posts without a parseable time are left
    out.
    """
    runs = bounded_broadcast(read_table(spark, tables_dir, "crawl_runs").select("crawl_id", "keywords"))
    posts = read_table(spark, tables_dir, POSTS).filter(ops.non_empty("url")).select("crawl_id", "url")
    pairs = posts.join(runs, "crawl_id").select("keywords", "url").distinct()
    labelled = latest_labelled(spark, tables_dir).select(
        "url", utc_date(post_time("timestamp")).alias("day"), "sentiment"
    ).filter(F.col("day").isNotNull())
    return _sentiment_counts(pairs.join(labelled, "url"), "keywords", "day")


SENTIMENT_PER_KEYWORD_DAILY_SQL = f"""
WITH pairs AS (SELECT DISTINCT r.keywords, p.url FROM crawled_posts p JOIN crawl_runs r USING (crawl_id)
               WHERE p.url IS NOT NULL AND p.url <> ''),
l AS (SELECT x.url, CAST(t.post_time AS DATE) AS day, x.sentiment
      FROM ({_LATEST_LABELLED_SQL}) x JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id) WHERE t.post_time IS NOT NULL)
SELECT keywords, day, {_COUNTS_SQL} FROM pairs JOIN l USING (url) GROUP BY keywords, day
"""


def sentiment_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC day of posting and sentiment; posts without a time are left out."""
    latest = latest_labelled(spark, tables_dir)
    dated = latest.select(utc_date(post_time("timestamp")).alias("day"), "sentiment").filter(F.col("day").isNotNull())
    return dated.groupBy("day", "sentiment").agg(F.count(F.lit(1)).alias("posts"))


SENTIMENT_COUNTS_PER_DAY_SQL = f"""
SELECT CAST(t.post_time AS DATE) AS day, l.sentiment, count(*) AS posts
FROM ({_LATEST_LABELLED_SQL}) l JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id)
WHERE t.post_time IS NOT NULL GROUP BY 1, 2
"""


def evaluate_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class support, predictions, hits, precision and recall of the stored weights."""
    texts = read_table(spark, tables_dir, "labelled_posts")
    return sm.evaluate(texts, "text", "label", _weights(spark, tables_dir))


EVALUATE_SENTIMENT_MODEL_SQL = f"""
WITH g AS (SELECT l.label AS truth, s.class AS guess FROM labelled_posts l
           JOIN ({scores_sql('labelled_posts', 'sample_id', 'text')}) s USING (sample_id) WHERE l.label IS NOT NULL),
c AS (SELECT unnest([-1, 0, 1]) AS label)
SELECT c.label::INT AS label,
  count(*) FILTER (truth = c.label) AS support, count(*) FILTER (guess = c.label) AS predicted,
  count(*) FILTER (truth = c.label AND guess = c.label) AS correct,
  CASE WHEN count(*) FILTER (guess = c.label) > 0
       THEN (count(*) FILTER (truth = c.label AND guess = c.label)) / (count(*) FILTER (guess = c.label)) END AS precision,
  CASE WHEN count(*) FILTER (truth = c.label) > 0
       THEN (count(*) FILTER (truth = c.label AND guess = c.label)) / (count(*) FILTER (truth = c.label)) END AS recall
FROM c CROSS JOIN g GROUP BY c.label
"""


def split_training(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows and held-out rows (every fifth sample id), labelled only."""
    labelled = texts.filter(F.col("label").isNotNull())
    held = F.pmod(F.col("sample_id"), F.lit(5)) == 0
    return labelled.filter(~held), labelled.filter(held)


def train_sentiment_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fit a linear three-class model, save it as a weights table, report held-out accuracy.

    Returns the saved table read back.
    """
    train, held_out = split_training(read_table(spark, tables_dir, "labelled_posts"))
    weights = sm.fit_weights(train)
    output = output or run_dir(spark, "sentiment_model")
    weights.write.mode("overwrite").parquet(output)
    saved = spark.read.parquet(output)
    log.warning("held-out accuracy %.4f over %s", sm.accuracy(held_out, "text", "label", saved), output)
    return saved

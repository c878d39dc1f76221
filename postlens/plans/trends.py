"""Where the tone turns: alerts per search, the tone of reply threads, and posts that the model is unsure of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.functions.text import cleaned, tokens
from postlens.operators import ranking as rk
from postlens.operators import sentiment as sm
from postlens.plans.analytics import REPLY_THREAD_ROOTS_SQL, reply_thread_roots
from postlens.plans.normalize import cleaned_sql
from postlens.plans.sentiment import (
    LABEL_SENTIMENT_SQL,
    LATEST_SQL,
    PREDICT_CLASS_SQL,
    SENTIMENT_PER_KEYWORD_DAILY_SQL,
    latest_labelled,
    sentiment_per_keyword_daily,
)
from postlens.sources.tables import read_table


def sentiment_alerts(spark: SparkSession, tables_dir: str, min_posts: int = 10, min_score: float = 3.0) -> DataFrame:
    """Days on which a search's posts are clearly more negative than in the seven days before.

    ``score`` is the z-score of a test of two proportions.  A day raises an alert from ``min_posts`` posts and
    ``min_score`` upwards.
    """
    days = sentiment_per_keyword_daily(spark, tables_dir).select("keywords", "day", "posts", "negative")
    week = Window.partitionBy("keywords").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    zero = F.lit(0).cast("long")
    days = days.withColumns({f"week_{c}": F.coalesce(F.sum(c).over(week), zero) for c in ("posts", "negative")})
    both = (F.col("negative") + F.col("week_negative")) / (F.col("posts") + F.col("week_posts"))
    spread = F.sqrt(both * (1 - both) * (1 / F.col("posts") + F.try_divide(F.lit(1), F.col("week_posts"))))
    score = F.try_divide(F.col("negative") / F.col("posts") - F.try_divide("week_negative", "week_posts"), spread)
    alert = (F.col("posts") >= min_posts) & (F.round("score", 3) >= min_score)
    return days.withColumn("score", score).withColumn("alert", F.coalesce(alert, F.lit(False))).select(
        "keywords", "day", "posts", "negative", "week_posts", "week_negative", "score", "alert")


SENTIMENT_ALERTS_SQL = f"""
WITH d AS (SELECT keywords, day, posts, negative FROM ({SENTIMENT_PER_KEYWORD_DAILY_SQL})),
w AS (SELECT a.*, coalesce(sum(b.posts), 0)::BIGINT AS week_posts, coalesce(sum(b.negative), 0)::BIGINT AS week_negative
      FROM d a LEFT JOIN d b ON a.keywords = b.keywords AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
r AS (SELECT *, (negative + week_negative) / (posts + week_posts) AS r FROM w),
s AS (SELECT keywords, day, posts, negative, week_posts, week_negative, CASE WHEN week_posts > 0 AND r > 0 AND r < 1 THEN
        (negative / posts - week_negative / week_posts) / sqrt(r * (1 - r) * (1 / posts + 1 / week_posts)) END AS score FROM r)
SELECT *, coalesce(posts >= 10 AND round(score, 3) >= 3, false) AS alert FROM s
"""


def reply_sentiment_by_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replies of each thread by sentiment, at any depth, next to the sentiment of the post that started it."""
    labelled = stored(latest_labelled(spark, tables_dir).select("url", "sentiment"), "thread-sentiment")
    roots = reply_thread_roots(spark, tables_dir).select("url", "root_url", "depth")
    replies = roots.filter("depth >= 1").join(labelled, "url")
    # Counted before the root's own sentiment is joined, so a huge thread is one row by then.
    kinds = {c.lower(): F.count_if(F.col("sentiment") == c) for c in ("Positive", "Neutral", "Negative", "Error")}
    counts = replies.groupBy("root_url").agg(F.count(F.lit(1)).alias("replies"), *(n.alias(c) for c, n in kinds.items()))
    named = labelled.select(F.col("url").alias("root_url"), F.col("sentiment").alias("root_sentiment"))
    return counts.join(named, "root_url").select("root_url", "root_sentiment", "replies", *kinds)


_THREAD_LABELS_SQL = f"SELECT url, sentiment FROM ({LATEST_SQL}) JOIN ({LABEL_SENTIMENT_SQL}) USING (record_id)"

REPLY_SENTIMENT_BY_THREAD_SQL = f"""
WITH l AS ({_THREAD_LABELS_SQL}), t AS ({REPLY_THREAD_ROOTS_SQL})
SELECT t.root_url, any_value(r.sentiment) AS root_sentiment, count(*) AS replies,
  {", ".join(f"count(*) FILTER (l.sentiment = '{c}') AS {c.lower()}" for c in ("Positive", "Neutral", "Negative", "Error"))}
FROM t JOIN l USING (url) JOIN l r ON r.url = t.root_url WHERE t.depth >= 1 GROUP BY t.root_url
"""


def posts_to_label(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` posts whose two best sentiment scores lie closest together, for labelling by hand.

    Posts with the same cleaned text are one candidate; texts without a token, or labelled before, are left out.
    """
    posts = read_table(spark, tables_dir, "crawled_posts").select("record_id", "content").withColumn("text", cleaned("content"))
    done = read_table(spark, tables_dir, "labelled_posts").filter("label IS NOT NULL").select(cleaned("text").alias("text"))
    texts = posts.filter(F.size(tokens("text")) > 0).groupBy("text").agg(
        F.min(F.struct("record_id", "content")).alias("post")).join(done, "text", "left_anti").select("text", "post.*")
    scored = sm.score_text(texts, "text", read_table(spark, tables_dir, "sentiment_weights"))
    best = F.sort_array(F.array(*sm.SCORE_COLUMNS), asc=False)
    rows = scored.select(
        "record_id", "content", sm.sentiment_label(F.col("class"), F.col("content")).alias("sentiment"),
        F.round(best[0] - best[1], 3).alias("margin"))
    return rk.top_n(rows, n, [F.col("margin").asc(), F.col("record_id").asc()]).select(
        "rank", "record_id", "content", "sentiment", "margin")


POSTS_TO_LABEL_SQL = rf"""
WITH c AS (SELECT record_id, content, {cleaned_sql("content")} AS text FROM crawled_posts),
u AS (SELECT * FROM c WHERE regexp_matches(text, '[\p{{L}}\p{{N}}_]{{2,}}')
        AND text NOT IN (SELECT {cleaned_sql("text")} FROM labelled_posts WHERE label IS NOT NULL AND text IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY text ORDER BY record_id) = 1),
s AS (SELECT record_id, list_reverse_sort([score_negative, score_neutral, score_positive]) AS best FROM ({PREDICT_CLASS_SQL})),
m AS (SELECT record_id, content, sentiment, abs(round(best[1] - best[2], 3)) AS margin
      FROM u JOIN s USING (record_id) JOIN ({LABEL_SENTIMENT_SQL}) USING (record_id))
SELECT row_number() OVER (ORDER BY margin, record_id)::INT AS rank, * FROM m QUALIFY rank <= 1000
"""

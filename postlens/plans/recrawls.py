"""What changes from one collection to the next: engagement gained, and searches that lost touch with earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.normalize import as_long, display_count_or_null, post_time
from postlens.operators.posts import COUNT_FIELDS, non_empty
from postlens.plans.normalize import PARSE_COUNTS_SQL, PARSE_TIMESTAMPS_SQL
from postlens.sources.tables import read_table


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each copy of a post gained in likes, views and reposts since the copy before it.

    Only copies with at least one count take part.  A gain is NULL when either copy lacks that count.
    """
    posts = read_table(spark, tables_dir, "crawled_posts").where(non_empty("url")).where(
        " OR ".join(f"{c} IS NOT NULL" for c in COUNT_FIELDS))
    counts = posts.select("record_id", "url", "crawled_at", *(display_count_or_null(c).alias(c) for c in COUNT_FIELDS))
    before = F.lag(F.struct("record_id", "crawled_at", *COUNT_FIELDS)).over(Window.partitionBy("url").orderBy("crawled_at", "record_id"))
    return counts.withColumn("before", before).where("before IS NOT NULL").select(
        "record_id", "url", F.col("before.record_id").alias("previous_record_id"),
        ((F.unix_micros("crawled_at") - F.unix_micros("before.crawled_at")) / 1e6).alias("seconds"),
        *(as_long(F.col(c).cast("decimal(20,0)") - F.col(f"before.{c}")).alias(f"{c}_gained") for c in COUNT_FIELDS))


ENGAGEMENT_GROWTH_SQL = f"""
WITH copies AS (
  SELECT p.record_id, url, crawled_at, CASE WHEN p.likes IS NOT NULL THEN c.likes END AS likes,
    CASE WHEN p.views IS NOT NULL THEN c.views END AS views, CASE WHEN p.reposts IS NOT NULL THEN c.reposts END AS reposts
  FROM crawled_posts p JOIN ({PARSE_COUNTS_SQL}) c USING (record_id)
  WHERE url <> '' AND coalesce(p.likes, p.views, p.reposts) IS NOT NULL)
SELECT record_id, url, lag(record_id) OVER w AS previous_record_id,
  (epoch_us(crawled_at) - lag(epoch_us(crawled_at)) OVER w) / 1e6 AS seconds,
  likes - lag(likes) OVER w AS likes_gained, views - lag(views) OVER w AS views_gained,
  reposts - lag(reposts) OVER w AS reposts_gained
FROM copies WINDOW w AS (PARTITION BY url ORDER BY crawled_at, record_id)
QUALIFY previous_record_id IS NOT NULL
"""


def missed_post_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of a repeated newest-first search that found only posts no earlier run of it had found.

    Between such a run and the one before it, posts may have been missed, unless the run had reached the end of the
    results.  A run is all new if as many of its urls were first seen by it as it has; so urls are counted twice, and runs
    are never compared with each other.
    """
    runs = read_table(spark, tables_dir, "crawl_runs").where("order_by = 'live'").select(
        "crawl_id", "keywords", "lang", "max_posts", "started_at")
    posts = read_table(spark, tables_dir, "crawled_posts").select("crawl_id", "url", post_time("timestamp").alias("posted"))
    found = posts.where(non_empty("url")).join(runs.drop("max_posts"), "crawl_id")
    firsts = found.groupBy("keywords", "lang", "url").agg(F.min(F.struct("started_at", "crawl_id")).alias("first"))
    new = firsts.groupBy(F.col("first.crawl_id").alias("crawl_id")).agg(F.count(F.lit(1)).alias("new"))
    collected = posts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.when(non_empty("url"), F.col("url"))).alias("urls"),
        F.min("posted").alias("oldest"), F.max("posted").alias("newest"))
    search = Window.partitionBy("keywords", "lang").orderBy("started_at", "crawl_id")
    before = F.lag(F.struct("crawl_id", "newest")).over(search)
    return (
        runs.join(collected.where("urls > 0"), "crawl_id").join(new, "crawl_id", "left").withColumn("before", before)
        .where("before IS NOT NULL AND rows >= max_posts AND new = urls")
        .select(
            "crawl_id", "keywords", "lang", F.col("before.crawl_id").alias("previous_crawl_id"),
            F.col("before.newest").alias("gap_from"), F.col("oldest").alias("gap_to")))


MISSED_POST_GAPS_SQL = f"""
WITH found AS (
  SELECT r.*, p.url, t.post_time FROM crawl_runs r JOIN crawled_posts p USING (crawl_id)
  JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id) WHERE r.order_by = 'live'),
runs AS (
  SELECT crawl_id, keywords, lang, started_at, max_posts, count(*) AS n, min(post_time) AS oldest, max(post_time) AS newest
  FROM found GROUP BY ALL HAVING count(*) FILTER (url <> '') > 0),
ordered AS (
  SELECT *, lag(crawl_id) OVER w AS previous_crawl_id, lag(newest) OVER w AS gap_from
  FROM runs WINDOW w AS (PARTITION BY keywords, lang ORDER BY started_at, crawl_id))
SELECT crawl_id, keywords, lang, previous_crawl_id, gap_from, oldest AS gap_to FROM ordered o
WHERE previous_crawl_id IS NOT NULL AND n >= max_posts AND NOT EXISTS (
  SELECT 1 FROM found a JOIN found b ON a.url = b.url AND a.keywords = b.keywords AND a.lang = b.lang
  WHERE a.crawl_id = o.crawl_id AND a.url <> '' AND (b.started_at, b.crawl_id) < (a.started_at, a.crawl_id))
"""

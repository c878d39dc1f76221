"""Reports over collected posts: tags, mentions, engagement, replies, repeats, crawl runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.functions.normalize import as_long, display_count, post_time, utc_date
from postlens.functions.text import hashtags, mentions
from postlens.operators import posts as ops
from postlens.operators import ranking as rk
from postlens.operators import replies as rp
from postlens.operators.influence import influence
from postlens.plans.normalize import PARSE_COUNTS_SQL, PARSE_TIMESTAMPS_SQL
from postlens.plans.sentiment import LATEST_SQL, _LATEST_LABELLED_SQL, latest_labelled
from postlens.sources.tables import read_table

POSTS = "crawled_posts"


def _latest(spark: SparkSession, tables_dir: str, *cols: str, parent: bool = False) -> DataFrame:
    keep = set(cols) | {"url", "crawled_at", "record_id"} | ({"parent_url"} if parent else set())
    posts = read_table(spark, tables_dir, POSTS)
    posts = posts.select(*(c for c in posts.columns if c in keep))
    return ops.latest_copies(posts, parent="parent_url" if parent else None)


def trending_hashtags_daily(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each UTC posting day's ``n`` most used hashtags (a post counts once per tag)."""
    latest = _latest(spark, tables_dir, "timestamp", "content")
    tagged = latest.select(
        utc_date(post_time("timestamp")).alias("day"), F.explode(F.array_distinct(hashtags("content"))).alias("hashtag")
    ).filter(F.col("day").isNotNull())
    counts = tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    ranked = rk.top_n(counts, n, [F.col("posts").desc(), F.col("hashtag").asc()], by=["day"])
    return ranked.select("day", "rank", "hashtag", "posts")


_LATEST_TIMED_SQL = f"""
SELECT l.*, t.post_time, CAST(t.post_time AS DATE) AS day
FROM ({LATEST_SQL}) l JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id)
"""

TRENDING_HASHTAGS_DAILY_SQL = rf"""
WITH t AS (SELECT DISTINCT url, day, unnest(regexp_extract_all(content, '#[\p{{L}}\p{{N}}_]+')) AS hashtag
           FROM ({_LATEST_TIMED_SQL}) WHERE day IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS posts FROM t GROUP BY day, hashtag)
SELECT day, rank, hashtag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag)::INT AS rank FROM c)
WHERE rank <= 10
"""



def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and distinct authors mentioning each handle (latest copy of each url)."""
    latest = _latest(spark, tables_dir, "author", "content")
    found = latest.select("author", F.explode(F.array_distinct(mentions("content"))).alias("mention"))
    return found.groupBy("mention").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author").alias("authors")
    )


MENTION_COUNTS_SQL = rf"""
WITH m AS (SELECT DISTINCT url, author, unnest(regexp_extract_all(content, '@[\p{{L}}\p{{N}}_]+')) AS mention
           FROM ({LATEST_SQL}))
SELECT mention, count(*) AS posts, count(DISTINCT author) AS authors FROM m GROUP BY mention
"""


def engagement_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, summed likes, views and reposts, and the best likes.

    Each url counts once, through its latest copy that has counts.
    """
    posts = read_table(spark, tables_dir, POSTS).filter(F.col("likes").isNotNull())
    posts = posts.select("url", "author", "likes", "views", "reposts", "crawled_at", "record_id")
    latest = ops.latest_copies(posts).filter(F.col("author").isNotNull())
    counted = latest.select("author", *(display_count(c).cast("decimal(20,0)").alias(c) for c in ("likes", "views", "reposts")))
    return counted.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        *(as_long(F.sum(c)).alias(c) for c in ("likes", "views", "reposts")),
        F.max("likes").cast("long").alias("max_likes"),
    )


ENGAGEMENT_PER_AUTHOR_SQL = f"""
WITH l AS (SELECT * FROM crawled_posts WHERE url IS NOT NULL AND url <> '' AND likes IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1)
SELECT l.author, count(*) AS posts, sum(c.likes)::BIGINT AS likes, sum(c.views)::BIGINT AS views,
       sum(c.reposts)::BIGINT AS reposts, max(c.likes) AS max_likes
FROM l JOIN ({PARSE_COUNTS_SQL}) c USING (record_id) WHERE l.author IS NOT NULL GROUP BY l.author
"""

# Latest copy per url with the parent chosen from the latest copy that has one.
_POSTS_WITH_PARENT_SQL = f"""
SELECT l.url, l.author, l.timestamp, l.content, p.parent_url
FROM ({LATEST_SQL}) l LEFT JOIN (
  SELECT url, parent_url FROM crawled_posts WHERE url IS NOT NULL AND url <> ''
    AND parent_url IS NOT NULL AND parent_url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1) p USING (url)
"""


def reply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct replies and distinct repliers per parent url, collected or not."""
    return rp.reply_counts(_latest(spark, tables_dir, "author", parent=True))


REPLY_COUNTS_SQL = f"""
WITH p AS ({_POSTS_WITH_PARENT_SQL})
SELECT parent_url, count(*) FILTER (url <> parent_url) AS replies,
  count(DISTINCT author) FILTER (url <> parent_url) AS repliers,
  parent_url IN (SELECT url FROM p) AS collected
FROM p WHERE parent_url IS NOT NULL GROUP BY parent_url
"""


def nest_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post (latest copy of each url) with the ordered list of its direct replies."""
    return rp.nest_replies(_latest(spark, tables_dir, "author", "timestamp", "content", parent=True))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's influence in the reply network, and the replies by others that it rests on."""
    posts = _latest(spark, tables_dir, "author", parent=True)
    named = stored(posts.where(ops.non_empty("author")).select("url", "author", "parent_url"), "author_influence")
    parents = named.select(F.col("url").alias("parent_url"), F.col("author").alias("to"))
    links = stored(
        named.join(parents, "parent_url").where("author <> to").groupBy(F.col("author").alias("member"), "to")
        .agg(F.count(F.lit(1)).alias("weight")), "author_influence")
    replies = links.groupBy(F.col("to").alias("author")).agg(F.sum("weight").alias("replies"))
    ranked = influence(named.select(F.col("author").alias("member")).distinct(), links)
    return ranked.withColumnRenamed("member", "author").join(replies, "author", "left").select(
        "author", F.coalesce("replies", F.lit(0).cast("long")).alias("replies"), "influence")


def reply_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's thread root, depth, and the uncollected parent above the root if any."""
    return rp.thread_roots(_latest(spark, tables_dir, parent=True))


REPLY_THREAD_ROOTS_SQL = f"""
WITH RECURSIVE p AS ({_POSTS_WITH_PARENT_SQL}),
e AS (SELECT p.url, p.parent_url AS parent, q.url IS NOT NULL AS known FROM p LEFT JOIN p q ON q.url = p.parent_url),
walk(start, cur, depth, path) AS (
  SELECT url, url, 0, [url] FROM e
  UNION ALL
  SELECT w.start, e.parent, w.depth + 1, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.url = w.cur
  WHERE e.known AND NOT list_contains(w.path, e.parent)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
fin AS (SELECT l.start AS url, l.cur, l.depth, e.parent, e.known FROM last l JOIN e ON e.url = l.cur)
SELECT url, CASE WHEN known THEN NULL ELSE cur END AS root_url,
  CASE WHEN known THEN NULL ELSE depth END::INT AS depth,
  CASE WHEN known THEN NULL ELSE parent END AS missing_parent
FROM fin
"""


def repeated_posts_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls collected more than once: copies, runs, first and last crawl, content versions."""
    posts = read_table(spark, tables_dir, POSTS).filter(ops.non_empty("url"))
    per_url = posts.groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("crawl_id").alias("runs"),
        F.min("crawled_at").alias("first_crawled"),
        F.max("crawled_at").alias("last_crawled"),
        F.count_distinct("content").alias("content_versions"),
    )
    return per_url.filter(F.col("copies") >= 2)


REPEATED_POSTS_ACROSS_RUNS_SQL = """
SELECT url, count(*) AS copies, count(DISTINCT crawl_id) AS runs, min(crawled_at) AS first_crawled,
  max(crawled_at) AS last_crawled, count(DISTINCT content) AS content_versions
FROM crawled_posts WHERE url IS NOT NULL AND url <> '' GROUP BY url HAVING count(*) >= 2
"""


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: rows, distinct and first-seen urls, unparseable times, duration."""
    runs = read_table(spark, tables_dir, "crawl_runs").select("crawl_id", "keywords", "started_at", "finished_at")
    posts = read_table(spark, tables_dir, POSTS).select("crawl_id", "url", "timestamp", "crawled_at", "record_id")
    per_run = posts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"),
        F.count_if(post_time("timestamp").isNull()).alias("bad_times"),
    )
    first_seen = (
        posts.filter(ops.non_empty("url"))
        .groupBy("url")
        .agg(F.min_by("crawl_id", F.struct("crawled_at", "record_id")).alias("crawl_id"))
        .groupBy("crawl_id")
        .agg(F.count(F.lit(1)).alias("new_urls"))
    )
    zero = F.lit(0).cast("long")
    return (
        runs.join(per_run, "crawl_id", "left")
        .join(first_seen, "crawl_id", "left")
        .select(
            "crawl_id",
            "keywords",
            F.coalesce("posts", zero).alias("posts"),
            F.coalesce("urls", zero).alias("urls"),
            F.coalesce("new_urls", zero).alias("new_urls"),
            F.coalesce("bad_times", zero).alias("bad_times"),
            ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)).alias("seconds"),
        )
    )


CRAWL_RUN_SUMMARY_SQL = f"""
WITH t AS (SELECT p.*, x.post_time FROM crawled_posts p JOIN ({PARSE_TIMESTAMPS_SQL}) x USING (record_id)),
pr AS (SELECT crawl_id, count(*) AS posts, count(DISTINCT CASE WHEN url <> '' THEN url END) AS urls,
              count(*) FILTER (post_time IS NULL) AS bad_times FROM t GROUP BY crawl_id),
f AS (SELECT crawl_id, count(*) AS new_urls FROM (
        SELECT url, arg_min(crawl_id, (crawled_at, record_id)) AS crawl_id FROM crawled_posts
        WHERE url IS NOT NULL AND url <> '' GROUP BY url) GROUP BY crawl_id)
SELECT r.crawl_id, r.keywords, coalesce(pr.posts, 0) AS posts, coalesce(pr.urls, 0) AS urls,
  coalesce(f.new_urls, 0) AS new_urls, coalesce(pr.bad_times, 0) AS bad_times,
  (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS seconds
FROM crawl_runs r LEFT JOIN pr USING (crawl_id) LEFT JOIN f USING (crawl_id)
"""


def approx_hashtag_heavy_hitters(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Hashtags carried by at least ``support`` of the posts with content.

    Counts are exact: a grouped count reduces each task's tags before the
    shuffle, and its output is bounded by the number of distinct tags.
    """
    posts = read_table(spark, tables_dir, POSTS).filter(F.col("content").isNotNull()).select("content")
    total = posts.agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        posts.select(F.explode(F.array_distinct(hashtags("content"))).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("posts_est"))
    )
    return counts.crossJoin(F.broadcast(total)).filter(F.col("posts_est") >= F.col("_n") * support).drop("_n")


APPROX_HASHTAG_HEAVY_HITTERS_SQL = r"""
WITH p AS (SELECT content FROM crawled_posts WHERE content IS NOT NULL),
t AS (SELECT DISTINCT rowid AS r, unnest(regexp_extract_all(content, '#[\p{L}\p{N}_]+')) AS hashtag
      FROM (SELECT row_number() OVER () AS rowid, content FROM p))
SELECT hashtag, count(*) AS posts_est FROM t GROUP BY hashtag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM p)
"""


def approx_likes_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per post language."""
    posts = read_table(spark, tables_dir, POSTS).filter(F.col("likes").isNotNull() & F.col("language").isNotNull())
    q = F.percentile_approx(display_count("likes"), [0.5, 0.9, 0.99], 10_000)
    per_lang = posts.groupBy("language").agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return per_lang.select(
        "language",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "n",
    )

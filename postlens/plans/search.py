"""Search and ranking jobs: keyword matches, newest and most engaged posts, crawl results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import bounded_broadcast, stored
from postlens.functions.normalize import post_time
from postlens.functions.text import keyword_words, search_words
from postlens.operators import posts as ops
from postlens.operators import ranking as rk
from postlens.operators.search import match_keywords, results_as_of
from postlens.plans.normalize import PARSE_COUNTS_SQL, PARSE_TIMESTAMPS_SQL
from postlens.sources.tables import read_table

POSTS = "crawled_posts"


def search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keywords, record_id) for every saved search and every row holding all its words."""
    runs = read_table(spark, tables_dir, "crawl_runs")
    posts = read_table(spark, tables_dir, POSTS).select("record_id", "content")
    return match_keywords(posts, "content", runs).select("keywords", "record_id")


SEARCH_POSTS_SQL = r"""
WITH s AS (SELECT keywords, list_distinct(list_filter(string_split(lower(keywords), ' '), lambda w: w <> '')) AS words
           FROM (SELECT DISTINCT keywords FROM crawl_runs)),
p AS (SELECT record_id, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS toks
      FROM crawled_posts WHERE content IS NOT NULL)
SELECT s.keywords, p.record_id FROM s CROSS JOIN p
WHERE len(s.words) > 0 AND list_has_all(p.toks, s.words)
"""


def _ranked_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTS).select("record_id", "url", "author", "timestamp", "likes", "reposts")


def latest_posts(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest rows by post time (NULL last), ties by url then record id."""
    df = rk.with_post_time(_ranked_posts(spark, tables_dir))
    return rk.top_n(df, n, rk.newest_first()).select("rank", "record_id", "url", "post_time")


_TIMED_SQL = f"SELECT p.*, t.post_time FROM crawled_posts p JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id)"

LATEST_POSTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY post_time DESC NULLS LAST, url ASC NULLS LAST, record_id)::INT AS rank,
         record_id, url, post_time FROM ({_TIMED_SQL}))
WHERE rank <= 3
"""


def latest_posts_per_author(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each author's ``n`` newest rows."""
    df = rk.with_post_time(_ranked_posts(spark, tables_dir).filter(F.col("author").isNotNull()))
    return rk.top_n(df, n, rk.newest_first(), by=["author"]).select("author", "rank", "record_id", "url", "post_time")


LATEST_POSTS_PER_AUTHOR_SQL = f"""
SELECT * FROM (
  SELECT author, row_number() OVER (PARTITION BY author
           ORDER BY post_time DESC NULLS LAST, url ASC NULLS LAST, record_id)::INT AS rank,
         record_id, url, post_time FROM ({_TIMED_SQL}) WHERE author IS NOT NULL)
WHERE rank <= 3
"""


def top_posts(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the greatest likes + reposts, ties by url then record id."""
    df = rk.with_engagement(_ranked_posts(spark, tables_dir))
    return rk.top_n(df, n, rk.most_engaged_first()).select("rank", "record_id", "url", "score")


_SCORED_SQL = f"""
SELECT p.record_id, p.url, p.author, c.likes + c.reposts AS score
FROM crawled_posts p JOIN ({PARSE_COUNTS_SQL}) c USING (record_id)
"""

TOP_POSTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC, url ASC NULLS LAST, record_id)::INT AS rank, record_id, url, score
  FROM ({_SCORED_SQL}))
WHERE rank <= 3
"""


def top_posts_per_author(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each author's ``n`` most engaged rows."""
    df = rk.with_engagement(_ranked_posts(spark, tables_dir).filter(F.col("author").isNotNull()))
    return rk.top_n(df, n, rk.most_engaged_first(), by=["author"]).select("author", "rank", "record_id", "url", "score")


TOP_POSTS_PER_AUTHOR_SQL = f"""
SELECT * FROM (
  SELECT author, row_number() OVER (PARTITION BY author ORDER BY score DESC, url ASC NULLS LAST, record_id)::INT AS rank,
         record_id, url, score FROM ({_SCORED_SQL}) WHERE author IS NOT NULL)
WHERE rank <= 3
"""


def crawl_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, the stored posts its search returns, newest or top first, up to max_posts.

    Candidates are the latest copy of each url.  A candidate qualifies for a
    run when it holds all the run's keywords, its language is unknown or the
    run's, and it was posted no later than the run started.
    """
    runs = read_table(spark, tables_dir, "crawl_runs").select(
        "crawl_id", "keywords", "lang", "order_by", "max_posts", "started_at"
    )
    posts = read_table(spark, tables_dir, POSTS).select(
        "url", "content", "language", "timestamp", "likes", "reposts", "crawled_at", "record_id"
    )
    candidates = rk.with_engagement(ops.latest_copies(posts)).select(
        "url",
        "content",
        "language",
        post_time("timestamp").alias("post_time"),
        "score",
    )
    matched = match_keywords(candidates.filter(F.col("post_time").isNotNull()), "content", runs).drop("content")
    searches = runs.select("keywords", "lang", "order_by").distinct()
    matched = matched.join(bounded_broadcast(searches), "keywords").filter("language is null or language = lang")
    sort_key = F.when(F.col("order_by") == "top", F.col("score")).otherwise(F.unix_micros("post_time"))
    matches = matched.select("keywords", "lang", "order_by", "url", "post_time", sort_key.alias("sort_key"))
    return results_as_of(stored(matches, "search-matches"), runs)


CRAWL_SEARCH_RESULTS_SQL = rf"""
WITH latest AS (
  SELECT * FROM crawled_posts WHERE url IS NOT NULL AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1),
c AS (SELECT l.url, l.content, l.language, t.post_time, k.likes + k.reposts AS score
      FROM latest l JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id) JOIN ({PARSE_COUNTS_SQL}) k USING (record_id)
      WHERE t.post_time IS NOT NULL),
r AS (SELECT *, list_distinct(list_filter(string_split(lower(keywords), ' '), lambda w: w <> '')) AS words
      FROM crawl_runs),
m AS (SELECT r.crawl_id, r.order_by, r.max_posts, c.url, c.post_time, c.score
      FROM r JOIN c ON (c.language IS NULL OR c.language = r.lang) AND c.post_time <= r.started_at
      WHERE len(r.words) > 0 AND list_has_all(regexp_extract_all(lower(c.content), '[\p{{L}}\p{{N}}_]+'), r.words))
SELECT crawl_id, rank, url, post_time FROM (
  SELECT crawl_id, url, post_time, max_posts,
    row_number() OVER (PARTITION BY crawl_id ORDER BY
      CASE WHEN order_by = 'top' THEN score ELSE epoch_us(post_time) END DESC, url)::INT AS rank
  FROM m)
WHERE rank <= max_posts
"""


def suggest_search_words(spark: SparkSession, tables_dir: str, n: int = 10, min_posts: int = 5) -> DataFrame:
    """The words that set each search's posts apart most from all other posts, as candidates to add to the search.

    ``score`` is the log-likelihood ratio of a word's posts inside and outside the search's results.  Words are counted for
    all posts once and for each search's posts; what lies outside is the difference, so no search meets the other posts.
    """
    runs = read_table(spark, tables_dir, "crawl_runs").select("crawl_id", "keywords")
    posts = read_table(spark, tables_dir, POSTS)
    latest = ops.latest_copies(posts.select("url", "content", "crawled_at", "record_id"))
    words = latest.select("url", F.array_distinct(search_words("content")).alias("words"))
    found = posts.filter(ops.non_empty("url")).select("crawl_id", "url").join(bounded_broadcast(runs), "crawl_id")
    pairs = stored(found.select("keywords", "url").distinct(), "search-posts")
    one = F.count(F.lit(1))
    inside = pairs.join(words, "url").select("keywords", F.explode("words").alias("word")).groupBy("keywords", "word").agg(one.alias("posts"))
    inside = inside.filter(F.col("posts") >= min_posts)
    total = words.select(F.explode("words").alias("word")).groupBy("word").agg(one.alias("all")).filter(F.col("all") >= min_posts)
    sizes = pairs.groupBy("keywords").agg(one.alias("n")).crossJoin(F.broadcast(latest.agg(one.alias("size"))))
    a, b = F.col("posts"), F.col("other_posts")
    e, f = (F.col("n") * F.col("all") / F.col("size"), (F.col("size") - F.col("n")) * F.col("all") / F.col("size"))
    score = 2 * (a * F.ln(a / e) + F.when(b > 0, b * F.ln(b / f)).otherwise(0.0))
    scored = (
        inside.join(total, "word").join(bounded_broadcast(sizes), "keywords")
        .withColumn("other_posts", F.col("all") - a)
        .filter((a > e) & ~F.array_contains(keyword_words("keywords"), F.col("word")))
        .withColumn("score", score))
    ranked = rk.top_n(scored, n, [F.round("score", 3).desc(), F.col("word").asc()], by=["keywords"])
    return ranked.select("keywords", "rank", "word", "posts", "other_posts", "score")


SUGGEST_SEARCH_WORDS_SQL = r"""
WITH latest AS (
  SELECT url, list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+')) AS words FROM crawled_posts WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, record_id DESC) = 1),
pairs AS (SELECT DISTINCT keywords, url FROM crawled_posts JOIN crawl_runs USING (crawl_id) WHERE url <> ''),
w AS (SELECT url, unnest(words) AS word FROM latest),
i AS (SELECT keywords, word, count(*) AS a FROM pairs JOIN w USING (url) GROUP BY ALL),
t AS (SELECT word, count(*) AS c FROM w GROUP BY word),
s AS (SELECT keywords, count(*) AS n, (SELECT count(*) FROM latest) AS size FROM pairs GROUP BY keywords),
x AS (SELECT *, c - a AS b, n * c / size AS e, (size - n) * c / size AS f FROM i JOIN t USING (word) JOIN s USING (keywords)
      WHERE a >= 5 AND a > n * c / size AND NOT list_contains(string_split(lower(keywords), ' '), word)),
y AS (SELECT *, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS score FROM x)
SELECT keywords, row_number() OVER (PARTITION BY keywords ORDER BY round(score, 3) DESC, encode(word))::INT AS rank,
  word, a AS posts, b AS other_posts, score
FROM y QUALIFY rank <= 10
"""

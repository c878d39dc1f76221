"""The table of complete post records, kept up to date run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import run_dir
from postlens.operators.consolidation import COUNTS, NO_COUNT, add_posts, read_posts
from postlens.plans.normalize import PARSE_TIMESTAMPS_SQL, count_sql
from postlens.sources.tables import read_table


def consolidate_posts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One record per post, each field from the latest copy that has it.

    ``table`` is the folder that holds the records between runs; without it, a new one is made under the shared checkpoint
    folder.  Only runs that the table lacks, or that have more records by now, are added to it.
    """
    table = table or run_dir(spark, "consolidated-posts")
    posts = read_table(spark, tables_dir, "crawled_posts")
    runs = posts.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("records"))
    known = f"{table}/runs"
    # Appending nothing makes the list readable on the first call.
    runs.limit(0).write.mode("append").parquet(known)
    new = runs.join(spark.read.schema(runs.schema).parquet(known), ["crawl_id", "records"], "left_anti")
    new.write.parquet(added := f"{run_dir(spark, 'new-runs')}/runs")
    new = spark.read.schema(runs.schema).parquet(added)
    add_posts(posts.join(new.select("crawl_id"), "crawl_id", "left_semi"), f"{table}/posts")
    # Noted last: a call that breaks off adds the same runs again, which does no harm.
    new.write.mode("append").parquet(known)
    return read_posts(spark, f"{table}/posts")


def _latest_sql(value: str, known: str) -> str:
    return f"arg_max({value}, (crawled_at, record_id)) FILTER ({known})"


CONSOLIDATE_POSTS_SQL = f"""
WITH c AS (SELECT p.*, t.post_time, {", ".join(f"{count_sql(c)} AS n_{c}" for c in COUNTS)}
           FROM crawled_posts p JOIN ({PARSE_TIMESTAMPS_SQL}) t USING (record_id) WHERE url <> '')
SELECT url, {_latest_sql("author", "author <> ''")} AS author, {_latest_sql("post_time", "post_time IS NOT NULL")} AS post_time,
  {_latest_sql("content", "content <> ''")} AS content,
  {", ".join(f"coalesce({_latest_sql(f'n_{c}', f'n_{c} IS NOT NULL AND {c} <> {NO_COUNT!r}')}, CASE WHEN count({c}) > 0 THEN 0 END) AS {c}"
             for c in COUNTS)},
  {_latest_sql("language", "language <> ''")} AS language, {_latest_sql("parent_url", "parent_url <> ''")} AS parent_url,
  min(crawled_at) AS first_crawled, max(crawled_at) AS last_crawled
FROM c GROUP BY url
"""

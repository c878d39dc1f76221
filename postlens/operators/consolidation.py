"""One complete record per post, merged field by field from all copies that were ever collected.

Each field keeps the time and record it came from, so merging is a maximum for each field: records can be added in any order, in
any number of batches and more than once.  A table grows by appending the reduced records of each batch; reading merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.normalize import post_time, read_count
from postlens.operators.posts import non_empty

COUNTS = ("likes", "views", "reposts")
# What the collector writes when a page shows no count.
NO_COUNT = "00"


def field_versions(posts: DataFrame) -> DataFrame:
    """A row per non-empty url: each field's latest value with its origin, and when the post was first and last crawled."""
    def latest(value: Column, known: Column) -> Column:
        return F.max(F.when(known, F.struct("crawled_at", "record_id", value.alias("value"))))

    texts = [latest(F.col(c), non_empty(c)).alias(c) for c in ("author", "content", "language", "parent_url")]
    time = post_time("timestamp")
    counts = [latest(read_count(c), read_count(c).isNotNull() & (F.col(c) != NO_COUNT)).alias(c) for c in COUNTS]
    shown = [F.bool_or(F.col(c).isNotNull()).alias(f"has_{c}") for c in COUNTS]
    return posts.filter(non_empty("url")).groupBy("url").agg(
        *texts, latest(time, time.isNotNull()).alias("post_time"), *counts, *shown,
        F.min("crawled_at").alias("first_crawled"), F.max("crawled_at").alias("last_crawled"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Reduce rows of :func:`field_versions` to one for each url."""
    how = {"first_crawled": F.min} | {f"has_{c}": F.bool_or for c in COUNTS}
    return versions.groupBy("url").agg(*(how.get(c, F.max)(c).alias(c) for c in versions.columns if c != "url"))


def complete_posts(versions: DataFrame) -> DataFrame:
    """The merged records; a count that no copy could tell is 0 if some copy has a text for it, else NULL."""
    zero = F.lit(0).cast("long")
    counts = [F.coalesce(F.col(c)["value"], F.when(F.col(f"has_{c}"), zero)).alias(c) for c in COUNTS]
    return merge_versions(versions).select(
        "url", *(F.col(c)["value"].alias(c) for c in ("author", "post_time", "content")), *counts,
        *(F.col(c)["value"].alias(c) for c in ("language", "parent_url")), "first_crawled", "last_crawled")


def add_posts(posts: DataFrame, table: str) -> None:
    """Append the records of new runs to the table in folder ``table``; adding them again changes nothing."""
    field_versions(posts).write.mode("append").parquet(table)


def read_posts(spark: SparkSession, table: str) -> DataFrame:
    """The table as one complete record per post."""
    return complete_posts(spark.read.parquet(table))


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the table to the new folder ``target`` with one stored row per post, so that later reads merge less."""
    merge_versions(spark.read.parquet(table)).write.parquet(target)

"""Feed export and import, and the date-partitioned post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import run_dir
from postlens.functions.normalize import display_count_or_null, post_time, utc_date
from postlens.functions.text import hashtags, mentions, strip_ws
from postlens.operators import messages as msg
from postlens.sources import feed as fd
from postlens.sources.tables import read_table


def export_feed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every collected row in the four-field form to feed files; the files read back."""
    output = output or run_dir(spark, "feeds")
    posts = read_table(spark, tables_dir, "crawled_posts").select(
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("author", F.lit("")).alias("author"),
        msg.wire_time_text("timestamp").alias("timestamp"),
        F.coalesce("content", F.lit("")).alias("content"),
    )
    fd.write_feed(posts, output)
    return fd.read_feed_files(spark, output).select("url", "author", "timestamp", "content")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of the exported feed files kept as lines, arrays written back to back included."""
    return fd.read_feed_lines(read_table(spark, tables_dir, "feed_lines"))


READ_FEED_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
             regexp_replace(regexp_replace(line, '\A[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+\z', '', 'g'), ',\z', '') AS t
           FROM feed_lines),
j AS (SELECT * FROM l WHERE json_valid(t) AND t LIKE '{%' AND try(json_type(t)) = 'OBJECT')
SELECT file_name, line_no, json_extract_string(t, '$.url') AS url, json_extract_string(t, '$.author') AS author,
  json_extract_string(t, '$.timestamp') AS timestamp, json_extract_string(t, '$.content') AS content
FROM j
"""


def normalised_posts(posts: DataFrame) -> DataFrame:
    """Collected rows normalised for storage: parsed time, trimmed text, counts, tags, date."""
    text = strip_ws("content")
    ts = post_time("timestamp")
    empty = F.array().cast("array<string>")
    return posts.select(
        "record_id",
        "url",
        "author",
        ts.alias("post_time"),
        text.alias("content"),
        *(display_count_or_null(c).alias(c) for c in ("likes", "views", "reposts")),
        F.coalesce(hashtags(text), empty).alias("hashtags"),
        F.coalesce(mentions(text), empty).alias("mentions"),
        "language",
        "parent_url",
        utc_date(ts).alias("post_date"),
    )


def store_posts_by_day(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write normalised posts partitioned by UTC post date; rows without a time go to the NULL date.

    Reads that filter on ``post_date`` then open only the matching folders.
    """
    output = output or run_dir(spark, "posts_by_day")
    posts = normalised_posts(read_table(spark, tables_dir, "crawled_posts"))
    # Each task holds a range of dates, or a part of a busy one, so files follow the data and not tasks x dates.
    ranged = posts.repartitionByRange("post_date", "record_id")
    ranged.write.mode("overwrite").partitionBy("post_date").parquet(output)
    stored = spark.read.parquet(output)
    return stored.select(*(c for c in stored.columns if c != "post_date"), "post_date")

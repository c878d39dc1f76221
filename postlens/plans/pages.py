"""Jobs over stored rendered pages: extraction, detail lookup, run union, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import run_dir, stored
from postlens.operators import messages as msg
from postlens.operators.posts import non_empty
from postlens.sources import delivery as dl
from postlens.sources import pages as pg
from postlens.sources.tables import read_table

PAGES = "post_pages"


def extract_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post article of each listing page."""
    return pg.extract_posts(read_table(spark, tables_dir, PAGES)).drop("layout")


def extract_post_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per detail page with post fields, raw counts, link mentions and language."""
    return pg.extract_post_details(read_table(spark, tables_dir, PAGES))


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed posts joined to the detail record of their permalink; unmatched posts dropped.

    When several detail pages give the same url, the one fetched last wins.  All pages are parsed once, and the posts
    found are stored before they are joined to each other.
    """
    pages = read_table(spark, tables_dir, PAGES).select("page_id", "kind", "fetched_at", "html")
    posts = stored(pg.extract_articles(pages).where(non_empty("url")), "page-posts")
    latest = posts.where("kind = 'detail' AND position = 0").groupBy("url").agg(
        F.max_by(F.struct("likes", "views", "reposts", "mentions"), F.struct("fetched_at", "page_id")).alias("_d"))
    return posts.where("kind = 'listing'").select("page_id", "position", "url", "author", "timestamp", "content").join(
        latest, "url").select(
        "page_id", "position", "url", "author", "timestamp", "content",
        "_d.likes", "_d.views", "_d.reposts", "_d.mentions", F.lit("en").alias("language"))


def combine_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of every run, from stored records and from listing pages, duplicates kept."""
    records = read_table(spark, tables_dir, "crawled_posts").select(
        "url", "author", "timestamp", "content", "likes", "views", "reposts", "language",
        F.lit("record").alias("source"),
    )
    from_pages = extract_posts(spark, tables_dir).select(
        "url", "author", "timestamp", "content", F.lit("page").alias("source")
    )
    return records.unionByName(from_pages, allowMissingColumns=True)


def extract_and_publish_pages(
    spark: SparkSession, tables_dir: str, connect: dl.Connect | None = None, log: str | None = None
) -> DataFrame:
    """Publish each listed post as a four-field JSON message to topic 'posts'; the messages that arrived."""
    posts = extract_posts(spark, tables_dir)
    value = msg.encode_record(
        [
            ("url", F.col("url")),
            ("author", F.col("author")),
            ("timestamp", msg.wire_time_text("timestamp")),
            ("content", F.col("content")),
        ]
    )
    prepared = posts.select(
        "page_id", "position", F.lit("posts").alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.lit(None).cast("int").alias("partition"), value.alias("value"),
    )
    sent = dl.deliver(prepared, connect or dl.stored_topics(), log or run_dir(spark, "extract_and_publish_pages"))
    return dl.arrived(sent).select("page_id", "position", "topic", "value")

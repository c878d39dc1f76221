"""Filling the sentiment index from stored posts and pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import run_dir
from postlens.operators import messages as msg
from postlens.operators import sentiment as sm
from postlens.operators.posts import non_empty
from postlens.plans.pages import extract_and_publish_pages
from postlens.sources import delivery as dl
from postlens.sources import feed
from postlens.sources import index as ix
from postlens.sources import pages as pg
from postlens.sources.tables import read_table
from postlens.streaming import jobs, runner


def stored_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of a post in any store: the post, its ``source``, when it was ``seen``, and its ``place`` there.

    Feed files don't say when they were written, so their posts count as older than all others.
    """
    def copies(rows: DataFrame, source: str, rank: int, seen: str | None, place: tuple, timestamp=F.col("timestamp")) -> DataFrame:
        name, first, second = place
        at = F.col(seen) if seen else F.lit(None).cast("timestamp")
        return rows.select(
            "url", "author", timestamp.alias("timestamp"), "content", F.lit(source).alias("source"), at.alias("seen"),
            F.struct(F.lit(rank).alias("rank"), name.alias("name"), first.cast("long").alias("first"), second.cast("long").alias("second"))
            .alias("place"))

    none, zero, parsed = F.lit(""), F.lit(0), msg.wire_time_text("timestamp")
    listing = read_table(spark, tables_dir, "post_pages").where("kind = 'listing'").select("page_id", "fetched_at", "html")
    topic = read_table(spark, tables_dir, "topic_messages").select("topic", "partition", "offset", F.col("timestamp").alias("arrived"), "value")
    every = [
        copies(read_table(spark, tables_dir, "crawled_posts"), "record", 3, "crawled_at", (none, F.col("record_id"), zero), parsed),
        copies(pg.extract_articles(listing), "page", 2, "fetched_at", (none, F.col("page_id"), F.col("position")), parsed),
        copies(msg.decode_posts(topic), "message", 1, "arrived", (F.col("topic"), F.col("partition"), F.col("offset"))),
        copies(feed.read_feed_lines(read_table(spark, tables_dir, "feed_lines")), "feed", 0, None, (F.col("file_name"), F.col("line_no"), zero)),
    ]
    return reduce(DataFrame.unionByName, every).where(non_empty("url"))


def rebuild_sentiment_index(spark: SparkSession, tables_dir: str, index: ix.SearchIndex | str | None = None) -> DataFrame:
    """Write one current document per post url to the index, from the copy of the post that any store saw last.

    Documents carry the time they were seen as their version, so running the job again, or late, changes nothing newer.
    """
    index = index or f"{run_dir(spark, 'rebuild_sentiment_index')}/index"
    latest = stored_copies(spark, tables_dir).groupBy("url").agg(
        F.max_by(F.struct("author", "timestamp", "content", "source", "seen", "place"), F.struct("seen", "place")).alias("post"))
    labelled = sm.label_posts(latest.select("url", "post.*"), read_table(spark, tables_dir, "sentiment_weights"))
    ix.write_index(labelled, index, ["url", "author", "timestamp", "sentiment", "source"], id_col="url", version=("seen", "place"))
    return ix.read_index(spark, index) if isinstance(index, str) else labelled.select("url", "author", "timestamp", "sentiment", "source")


def pages_to_sentiment_index(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Extract the posts of stored pages, publish them, read the topic as a stream, label each message and index it.

    ``base`` holds the topic, the index and the stream's checkpoint.  Calling the job again with the same folder
    publishes the pages again and labels only what is new in the topic.
    """
    base = base or run_dir(spark, "pages_to_sentiment_index")
    extract_and_publish_pages(spark, tables_dir, log=f"{base}/topic")
    weights = read_table(spark, tables_dir, "sentiment_weights")
    runner.run_to_end(jobs.sentiment_to_index(dl.stream_topic(spark, f"{base}/topic"), weights, f"{base}/index", f"{base}/checkpoint"))
    return ix.read_index(spark, f"{base}/index").select("author", "timestamp", "sentiment")

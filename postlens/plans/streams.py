"""Streaming jobs run over stored tables read as streams, to completion.

Each function reads its source table as a stream, runs the job with a fresh
checkpoint under the shared checkpoint folder until everything present is
processed, and returns what the sink then holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.config import run_dir
from postlens.sources import delivery as dl
from postlens.sources import index as ix
from postlens.sources import topic as tp
from postlens.sources.tables import read_table, stream_table
from postlens.streaming import jobs, runner

TOPIC = "topic_messages"
WEIGHTS = "sentiment_weights"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.read_stored_topic(spark, tables_dir, TOPIC, stream=True)


def stream_sentiment_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message labelled and appended to the index as (author, timestamp, sentiment)."""
    base = run_dir(spark, "stream_sentiment_to_index")
    weights = read_table(spark, tables_dir, WEIGHTS)
    runner.run_to_end(jobs.sentiment_to_index(_messages(spark, tables_dir), weights, f"{base}/index", f"{base}/ckpt"))
    return ix.read_index(spark, f"{base}/index").select("author", "timestamp", "sentiment")


def upsert_sentiment_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current sentiment document per url, upserted with url as document id."""
    base = run_dir(spark, "upsert_sentiment_by_url")
    weights = read_table(spark, tables_dir, WEIGHTS)
    runner.run_to_end(
        jobs.upsert_sentiment_by_url(_messages(spark, tables_dir), weights, f"{base}/index", f"{base}/ckpt")
    )
    return ix.read_index(spark, f"{base}/index").select("url", "author", "timestamp", "sentiment")


def stream_author_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sentiment counts per author over the message stream, as they stand at the end."""
    base = run_dir(spark, "stream_author_sentiment_totals")
    weights = read_table(spark, tables_dir, WEIGHTS)
    runner.run_to_end(
        jobs.author_sentiment_totals(_messages(spark, tables_dir), weights, f"{base}/totals", f"{base}/ckpt")
    )
    return runner.read_versioned(spark, f"{base}/totals", ["author"]).select(
        "author", "posts", "positive", "neutral", "negative", "error"
    )


def stream_window_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts per ten-minute event-time window and sentiment, one hour of lateness allowed."""
    base = run_dir(spark, "stream_window_sentiment")
    weights = read_table(spark, tables_dir, WEIGHTS)
    runner.run_to_end(jobs.window_sentiment(_messages(spark, tables_dir), weights, f"{base}/windows", f"{base}/ckpt"))
    return runner.read_versioned(spark, f"{base}/windows", ["window_start", "sentiment"]).select(
        "window_start", "sentiment", "posts"
    )


def dedupe_stream_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each url of the message stream passed on once."""
    base = run_dir(spark, "dedupe_stream_posts")
    runner.run_to_end(jobs.dedupe_posts(_messages(spark, tables_dir), f"{base}/posts", f"{base}/ckpt"))
    return spark.read.parquet(f"{base}/posts").select("url", "author", "timestamp", "content")


def stream_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery totals per topic and partition, kept up to date as log lines stream in."""
    base = run_dir(spark, "stream_delivery_report")
    log = stream_table(spark, tables_dir, "send_attempts")
    runner.run_to_end(jobs.delivery_report(log, f"{base}/report", f"{base}/ckpt"))
    return runner.read_versioned(spark, f"{base}/report", ["topic", "partition"]).select(
        "topic", "partition", "attempts", "delivered", "failed", "bytes", "first_sent", "last_sent"
    )


def stream_publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected records published continuously; the target topics read back."""
    base = run_dir(spark, "stream_publish_posts")
    posts = stream_table(spark, tables_dir, "crawled_posts")
    runs = read_table(spark, tables_dir, "crawl_runs")
    runner.run_to_end(jobs.publish_posts(posts, runs, dl.stored_topics(), f"{base}/delivery-log", f"{base}/ckpt"))
    return dl.arrived(spark.read.parquet(f"{base}/delivery-log")).select("topic", "key", "partition", "value")

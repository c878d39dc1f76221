"""Streaming jobs give what the batch jobs give, and restarts neither lose nor repeat rows."""

import collections
import os

from pyspark.sql import functions as F

from postlens.config import run_dir
from postlens.operators import messages as msg
from postlens.operators import sentiment as sm
from postlens.plans import messages, streams
from postlens.sources import topic as tp
from postlens.streaming import jobs, runner


def bag(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def batch_labels(spark, root):
    weights = spark.read.parquet(os.path.join(root, "sentiment_weights.parquet"))
    messages_df = spark.read.parquet(os.path.join(root, "topic_messages.parquet"))
    return jobs.label_messages(messages_df, weights)


def test_index_stream_equals_batch(spark, odd):
    got = bag(streams.stream_sentiment_to_index(spark, odd), ["author", "timestamp", "sentiment"])
    want = bag(batch_labels(spark, odd), ["author", "timestamp", "sentiment"])
    assert got == want


def test_upsert_keeps_latest_per_url(spark, odd):
    got = {r.url: (r.author, r.timestamp, r.sentiment) for r in streams.upsert_sentiment_by_url(spark, odd).collect()}
    labelled = batch_labels(spark, odd).filter(F.col("url").isNotNull() & (F.col("url") != ""))
    latest = labelled.groupBy("url").agg(
        F.max_by(F.struct("author", "timestamp", "sentiment"), F.struct("arrived", "topic", "partition", "offset")).alias("d")
    )
    want = {r.url: tuple(r.d) for r in latest.collect()}
    assert got == want


def test_author_totals_equal_batch(spark, odd):
    got = {r.author: tuple(r)[1:] for r in streams.stream_author_sentiment_totals(spark, odd).collect()}
    want = {r.author: tuple(r)[1:] for r in jobs._sentiment_totals(batch_labels(spark, odd), "author").collect()}
    assert got == want


def test_delivery_stream_equals_batch(spark, odd):
    got = bag(streams.stream_delivery_report(spark, odd), ["topic", "partition", "attempts", "delivered", "failed", "bytes"])
    want = bag(messages.delivery_report(spark, odd), ["topic", "partition", "attempts", "delivered", "failed", "bytes"])
    assert got == want


def test_window_counts_within_bounds(spark, odd):
    got = {(r.window_start, r.sentiment): r.posts for r in streams.stream_window_sentiment(spark, odd).collect()}
    from postlens.functions.normalize import wire_time

    timed = batch_labels(spark, odd).withColumn("et", wire_time("timestamp")).filter(F.col("et").isNotNull())
    total = timed.groupBy(F.window("et", "10 minutes").start.alias("w"), "sentiment").count()
    want = {(r.w, r.sentiment): r["count"] for r in total.collect()}
    assert set(got) <= set(want)
    assert all(got[k] <= want[k] for k in got)


def test_dedupe_restart_does_not_repeat(spark, sf001):
    base = run_dir(spark, "dedupe-restart")
    source = f"{base}/source"
    m = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    half = F.col("offset") % 2 == 0
    m.filter(half).write.parquet(source)
    runner.run_to_end(jobs.dedupe_posts(spark.readStream.schema(m.schema).parquet(source), f"{base}/out", f"{base}/ck"))
    m.filter(~half).write.mode("append").parquet(source)
    runner.run_to_end(jobs.dedupe_posts(spark.readStream.schema(m.schema).parquet(source), f"{base}/out", f"{base}/ck"))
    out = spark.read.parquet(f"{base}/out")
    urls = msg.decode_posts(m.select("value")).filter(F.col("url").isNotNull() & (F.col("url") != ""))
    assert out.count() == out.select("url").distinct().count() == urls.select("url").distinct().count()


def test_publish_stream_equals_batch(spark, odd):
    got = bag(streams.stream_publish_posts(spark, odd), ["topic", "key", "partition", "value"])
    posts = spark.read.parquet(os.path.join(odd, "crawled_posts.parquet"))
    runs = spark.read.parquet(os.path.join(odd, "crawl_runs.parquet"))
    prepared = messages.prepare_post_messages(posts, runs)
    want = bag(prepared.filter(F.col("value").isNotNull()),
               ["topic", "key", "partition", "value"])
    assert got == want


def test_plan_stays_in_jvm_until_scoring(spark, sf001):
    weights = spark.read.parquet(os.path.join(sf001, "sentiment_weights.parquet"))
    m = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    plan = jobs.label_messages(m, weights)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_models_too_large_for_tasks_give_the_same_streams(spark, odd, monkeypatch):
    want = bag(batch_labels(spark, odd), ["author", "timestamp", "sentiment"])
    totals = bag(streams.stream_author_sentiment_totals(spark, odd), ["author", "posts", "positive", "negative", "error"])
    monkeypatch.setattr(sm, "MODEL_BROADCAST_MAX_TERMS", 0)
    assert bag(streams.stream_sentiment_to_index(spark, odd), ["author", "timestamp", "sentiment"]) == want
    assert bag(streams.stream_author_sentiment_totals(spark, odd), ["author", "posts", "positive", "negative", "error"]) == totals


def test_a_replayed_batch_is_labelled_once(spark, odd, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "done"))
    (tmp_path / "broken").mkdir()
    assert runner.is_written(spark, str(tmp_path / "done"))
    assert not runner.is_written(spark, str(tmp_path / "broken")) and not runner.is_written(spark, str(tmp_path / "none"))

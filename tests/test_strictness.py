"""Hand-written cases at the edges: what is not a post, a time or a sum, and threads that never end."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postlens.functions.normalize import post_time
from postlens.operators import messages as msg
from postlens.operators import ranking, replies, sentiment
from postlens.plans import analytics, recrawls
from postlens.sources import delivery, feed


# Made-up message values, broken on purpose.
@pytest.mark.parametrize("text", [
    '{"url":"a"} junk', '{"url":"a"}{"url":"b"}', '{"url":"a"},{"url":"b"}', "{'url':'a'}", '{"url":NaN}', "[1]", '"x"', "", "{", '{"url":"a"},',
    '{"url":"a"},{"end of text":"1"}] junk'])
def test_text_that_is_not_one_json_object_is_rejected(spark, text):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    row = msg.decode_posts(df, with_status=True).first()
    assert (row.status, row.url) == ("rejected", None)
    assert msg.decode_posts(df).first().url is None


def test_very_long_text_is_decoded(spark):
    df = spark.range(1).select(F.concat(F.lit('{"content":"'), F.repeat(F.lit("long text "), 2_500_000), F.lit('"}')).cast("binary").alias("value"))
    assert msg.decode_posts(df).select(F.length("content")).first()[0] == 25_000_000


def test_one_json_object_is_decoded(spark):
    df = spark.createDataFrame([(bytearray(b' {"url":"a","content":5,"more":[{}]} '),)], "value binary")
    row = msg.decode_posts(df, with_status=True).first()
    assert (row.status, row.url, row.content, row.author) == ("ok", "a", "5", None)


def test_feed_lines_lose_one_comma_only(spark):
    lines = spark.createDataFrame([("f", 1, '{"url":"a"},'), ("f", 2, '{"url":"b"},,'), ("f", 3, '{"url":"c"} x')],
                                  "file_name string, line_no long, line string")
    assert [r.url for r in feed.read_feed_lines(lines).collect()] == ["a"]


def test_time_followed_by_a_line_feed_is_not_a_time(spark):
    df = spark.createDataFrame([("2026-03-05T07:08:09.1Z",), ("2026-03-05T07:08:09.1Z\n",)], "t string")
    assert [r[0] is None for r in df.select(post_time("t")).collect()] == [False, True]


def test_huge_counts_do_not_stop_the_ranking(spark):
    df = spark.createDataFrame([("9000000000b", "9000000000b"), ("-9000000000b", "-9000000000b")], "likes string, reposts string")
    assert [r.score for r in ranking.with_engagement(df).collect()] == [(1 << 63) - 1, -(1 << 63)]


def test_huge_counts_of_one_author_are_summed(spark, tmp_path):
    made_up = [(i, f"u{i}", "a", f"{n}b", n, "1", datetime(2026, 1, i)) for i, n in ((1, "9000000000"), (2, "9000000000"))]
    spark.createDataFrame(
        made_up, "record_id long, url string, author string, likes string, views string, reposts string, crawled_at timestamp"
    ).write.parquet(str(tmp_path / "crawled_posts.parquet"))
    row = analytics.engagement_per_author(spark, str(tmp_path)).first()
    assert (row.posts, row.likes, row.views, row.reposts) == (2, (1 << 63) - 1, 18_000_000_000, 2)
    grown = recrawls.engagement_growth(spark, str(tmp_path))
    assert grown.count() == 0


def test_large_message_is_published(spark, tmp_path):
    rows = [("t", None, bytearray(b"x" * 2_000_000), None, 1), ("t", None, None, None, 2)]
    df = spark.createDataFrame(rows, "topic string, key binary, value binary, partition int, record_id long")
    df = df.withColumn("error", F.when(F.col("value").isNull(), "not encodable"))
    sent = delivery.deliver(df, delivery.stored_topics(), str(tmp_path / "log"))
    assert [(r.record_id, len(r.value)) for r in delivery.arrived(sent).collect()] == [(1, 2_000_000)]
    log = {r.record_id: (r.error, r.value_bytes) for r in delivery.log_lines(sent).collect()}
    assert log == {1: (None, 2_000_000), 2: ("not encodable", None)}


def test_large_models_label_alike(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "good good bad"), (2, "nothing"), (3, None), (4, "bad"), (4, "bad")], "id long, text string")
    weights = spark.createDataFrame([("good", 0.0, 0.1, 2.0), ("bad", 1.5, 0.0, 0.0)],
                                    "term string, w_negative double, w_neutral double, w_positive double")
    small = sorted(map(str, sentiment.score_text(texts, "text", weights).select("id", "class").collect()))
    monkeypatch.setattr(sentiment, "MODEL_BROADCAST_MAX_TERMS", 0)
    large = sorted(map(str, sentiment.score_text(texts, "text", weights).select("id", "class").collect()))
    assert small == large and len(small) == 5


def test_a_loop_beside_a_long_thread(spark):
    chain = [(f"p{i}", f"p{i - 1}" if i else None) for i in range(300)]
    posts = spark.createDataFrame([*chain, ("a", "b"), ("b", "a"), ("c", "a"), ("o", "gone")], "url string, parent_url string")
    got = {r.url: (r.root_url, r.depth, r.missing_parent) for r in replies.thread_roots(posts).collect()}
    assert all(got[f"p{i}"] == ("p0", i, None) for i in range(300))
    assert got["a"] == got["b"] == got["c"] == (None, None, None)
    assert got["o"] == ("o", 0, "gone")

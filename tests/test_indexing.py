"""The sentiment index rebuilt from all stores, and filled from pages by way of a topic."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from postlens.operators.sentiment import sentiment
from postlens.plans import feeds, indexing, messages, pages
from postlens.sources import index as ix
from postlens.sources.tables import read_table


def expected(spark, tables: str) -> dict[str, tuple]:
    """Walk over the copies of all stores, oldest first, and let each overwrite what was there."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    seen = {name: dict(con.sql(f"SELECT {key}, epoch_us({at}) FROM '{tables}/{name}.parquet'").fetchall())
            for name, key, at in (("post_pages", "page_id", "fetched_at"), ("topic_messages", "(topic, partition, \"offset\")", "timestamp"))}
    crawled = con.sql(f"SELECT record_id, epoch_us(crawled_at), url, author, timestamp, content FROM '{tables}/crawled_posts.parquet'").fetchall()
    rows = [(at, 3, (i,), "record", *post) for i, at, *post in crawled]
    rows += [(seen["post_pages"][r[0]], 2, tuple(r[:2]), "page", *r[2:]) for r in pages.extract_posts(spark, tables).collect()]
    arrival = {tuple(k.values() if isinstance(k, dict) else k): v for k, v in seen["topic_messages"].items()}
    rows += [(arrival[tuple(r[:3])], 1, tuple(r[:3]), "message", *r[3:]) for r in messages.decode_posts(spark, tables).collect()]
    rows += [(-1, 0, tuple(r[:2]), "feed", *r[2:]) for r in feeds.read_feed(spark, tables).collect()]
    return {r[4]: r[3:] for r in sorted(rows, key=lambda r: r[:3]) if r[4]}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_rebuilt_index_holds_the_copy_seen_last(spark, request, tmp_path, name):
    tables, index = request.getfixturevalue(name), str(tmp_path / "index")
    want = expected(spark, tables)
    got = {r.url: r for r in indexing.rebuild_sentiment_index(spark, tables, index).collect()}
    assert got.keys() == want.keys()
    assert Counter(r.source for r in got.values()) == Counter(w[0] for w in want.values())
    assert all((r.source, r.author) == (want[u][0], want[u][2]) for u, r in got.items())
    assert all(r.timestamp == want[u][3] for u, r in got.items() if r.source in ("message", "feed"))
    texts = spark.createDataFrame([(u, w[4]) for u, w in want.items()], "url string, content string")
    labels = texts.select("url", sentiment(F.col("content"), read_table(spark, tables, "sentiment_weights"))).collect()
    assert {u: r.sentiment for u, r in got.items()} == dict(map(tuple, labels))
    again = {r.url: r for r in indexing.rebuild_sentiment_index(spark, tables, index).collect()}
    assert again == got


def test_an_old_document_does_not_replace_a_newer_one(spark, tmp_path):
    for text, version in (("new", 5), ("old", 3)):
        ix.write_index(spark.createDataFrame([("u", text, version)], "url string, text string, at long"), str(tmp_path / "i"), ["url", "text"], "url", ["at"])
    assert [tuple(r) for r in ix.read_index(spark, str(tmp_path / "i")).collect()] == [("u", "new")]


def test_pages_reach_the_index_through_the_topic(spark, odd, tmp_path):
    got = indexing.pages_to_sentiment_index(spark, odd, str(tmp_path))
    posts = pages.extract_posts(spark, odd)
    label = sentiment(F.col("content"), read_table(spark, odd, "sentiment_weights"))
    want = posts.select("author", indexing.msg.wire_time_text("timestamp"), label)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert indexing.pages_to_sentiment_index(spark, odd, str(tmp_path)).count() == 2 * posts.count()

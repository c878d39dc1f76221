"""Jobs without a DuckDB statement: round trips, brute-force checks and stated laws."""

import collections
import json
import math
import os
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from postlens.config import run_dir
from postlens.operators import replies as rp
from postlens.operators.search import results_as_of
from postlens.plans import analytics, feeds, messages, pages, sentiment
from postlens.sources import feed as fd
from postlens.sources import pages as pg

TABLES = ("sf001", "odd")


def table(root, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")


@pytest.mark.parametrize("where", TABLES)
def test_thread_roots_match_walk(spark, request, where):
    root = request.getfixturevalue(where)
    got = {r.url: (r.root_url, r.depth, r.missing_parent) for r in analytics.reply_thread_roots(spark, root).collect()}
    # Brute force: latest copy per url, parent from the latest copy with one, then walk.
    rows = table(root, "crawled_posts").fetchall()
    cols = [d[0] for d in table(root, "crawled_posts").description]
    rows = [dict(zip(cols, r)) for r in rows]
    latest, parent = {}, {}
    for r in rows:
        u = r["url"]
        if not u:
            continue
        k = (r["crawled_at"], r["record_id"])
        if u not in latest or k > latest[u]:
            latest[u] = k
        if r["parent_url"] and (u not in parent or k > parent[u][0]):
            parent[u] = (k, r["parent_url"])
    parent = {u: p for u, (_, p) in parent.items()}
    for u in latest:
        seen, cur, depth = {u}, u, 0
        while parent.get(cur) in latest:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        want = (None, None, None) if cur is None else (cur, depth, parent.get(cur))
        assert got[u] == want, u
    assert len(got) == len(latest)


def test_thread_roots_with_loops(spark):
    # Made-up reply graph: a chain, a loop, a path into the loop and a missing parent.
    posts = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "x"), ("z", "x"), ("m", "gone"), ("n", "m"), ("s", "s")],
        "url string, parent_url string",
    )
    got = {r.url: (r.root_url, r.depth, r.missing_parent) for r in rp.thread_roots(posts).collect()}
    assert got["c"] == ("a", 2, None) and got["a"] == ("a", 0, None)
    assert got["x"] == got["y"] == got["z"] == got["s"] == (None, None, None)
    assert got["n"] == ("m", 1, "gone") and got["m"] == ("m", 0, "gone")


def test_nest_replies_lists(spark, sf001):
    out = {r.url: r.replies for r in analytics.nest_replies(spark, sf001).collect()}
    counts = {r.parent_url: r.replies for r in analytics.reply_counts(spark, sf001).collect()}
    for url, replies in out.items():
        assert len(replies) == counts.get(url, 0)
        keys = [(r.timestamp is None, r.timestamp, r.url) for r in replies]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def test_extract_posts_round_trip(spark):
    # Made-up posts, rendered into listing pages and parsed back.
    posts = [
        ("https://s.example/1", "Zoë & <co>", "2024-01-01T00:03:52.824Z", "good & quick @x", "1.2K", "7", "2.1M"),
        ("https://s.example/2", "user 2", "", "a\nb  ", "00", "", "5"),
    ]

    def render(p):
        import html

        time = f'<time datetime="{p[2]}"></time>' if p[2] else ""
        return (
            f'<article data-testid="tweet"><span class="author">{html.escape(p[1])}</span>'
            f'<a class="permalink" href="{p[0]}">{time}</a>'
            f'<div data-testid="tweetText">{html.escape(p[3])}</div>'
            f'<a href="/s/likes"><span>{p[4]}</span></a><a href="/s/retweets"><span>{p[5]}</span></a>'
            f'<span class="views">{p[6]}</span></article>'
        )

    page = "<html><body>" + "".join(render(p) for p in posts) + '<article data-testid="tweet"><span class="author">cut'
    pages_df = spark.createDataFrame([(1, "listing", page), (2, "listing", "<p>sign in</p>"), (3, "listing", None)],
                                     "page_id long, kind string, html string")
    got = pg.extract_posts(pages_df).orderBy("position").collect()
    assert [(r.url, r.author, r.timestamp, r.content) for r in got] == [(p[0], p[1], p[2], p[3]) for p in posts]
    details = pg.extract_post_details(pages_df.withColumn("kind", F.lit("detail"))).collect()
    assert [(d.likes, d.reposts, d.views, d.language) for d in details] == [("1.2K", "7", "2.1M", "en")]


def test_pages_of_odd_tables_do_not_fail(spark, odd):
    assert pages.extract_posts(spark, odd).count() > 0
    assert pages.attach_details(spark, odd).count() > 0
    n_records = spark.read.parquet(os.path.join(odd, "crawled_posts.parquet")).count()
    combined = pages.combine_runs(spark, odd)
    assert combined.filter(F.col("source") == "record").count() == n_records


def test_feed_round_trip(spark, sf001):
    exported = feeds.export_feed(spark, sf001)
    posts = spark.read.parquet(os.path.join(sf001, "crawled_posts.parquet"))
    assert exported.count() == posts.count()
    assert exported.filter(F.col("url").isNull() | F.col("author").isNull()).count() == 0


def test_feed_back_to_back_arrays(spark):
    # Made-up feed file: the same array written twice, joined by '][', then a truncated line.
    lines = [
        "[",
        '{"url": "https://social.example/status/2", "author": "Zoë ∞", "timestamp": "2024-03-05 07:09:00", "content": "it’s good ][ really"},',
        '{"url": "https://social.example/status/1", "author": "user 1", "timestamp": "2024-03-05 07:08:09", "content": "the experience was bad"}',
        "][",
        '{"url": "https://social.example/status/2", "author": "Zoë ∞", "timestamp": "2024-03-05 07:09:00", "content": "it’s good ][ really"},',
        '{"url": "https://social.example/status/1", "author": "user 1", "timestamp": "2024-03-05 07:08:09", "content": "the experience was bad"}',
        "]",
        '{"url": "https://social.example/status/3", "auth',
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    got = fd.read_feed_lines(df.unionByName(df)).collect()
    assert len(got) == 4 and len({r.url for r in got}) == 2


def test_store_posts_by_day_partitions(spark, sf001):
    stored = feeds.store_posts_by_day(spark, sf001)
    assert stored.count() == spark.read.parquet(os.path.join(sf001, "crawled_posts.parquet")).count()
    day = stored.filter(F.col("post_date").isNotNull()).select("post_date").first()[0]
    one_day = stored.filter(F.col("post_date") == F.lit(day))
    assert "PartitionFilters" in one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.filter(F.to_date(F.col("post_time")) != F.lit(day)).count() == 0
    assert stored.filter(F.col("post_date").isNull()).count() == stored.filter(F.col("post_time").isNull()).count()


def test_model_fit_quality_and_reload(spark, sf001):
    weights = sentiment.train_sentiment_model(spark, sf001)
    texts = spark.read.parquet(os.path.join(sf001, "labelled_posts.parquet"))
    _, held = sentiment.split_training(texts)
    from postlens.operators import sentiment as sm

    acc = sm.accuracy(held, "text", "label", weights)
    top = held.groupBy("label").count().agg(F.max("count")).first()[0] / held.count()
    assert acc >= 0.75 and acc > top
    path = run_dir(spark, "model-copy")
    weights.write.parquet(path)
    again = spark.read.parquet(path)
    a = sm.score_text(held, "text", weights).select("sample_id", "class")
    b = sm.score_text(held, "text", again).select("sample_id", F.col("class").alias("c2"))
    assert a.join(b, "sample_id").filter(F.col("class") != F.col("c2")).count() == 0


def test_encode_posts_parse_back(spark, sf001):
    enc = messages.encode_posts(spark, sf001).collect()
    raw = {r.record_id: r for r in spark.read.parquet(os.path.join(sf001, "crawled_posts.parquet")).collect()}
    for r in enc:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        src = raw[r.record_id]
        assert list(obj) == ["url", "author", "timestamp", "content", "likes", "views", "reposts", "mentions",
                             "language", "parent_url"]
        assert (obj["url"], obj["content"], obj["mentions"]) == (src.url, src.content, src.mentions)


def test_heavy_hitters_law(spark, sf001):
    got = {r.hashtag: r.posts_est for r in analytics.approx_hashtag_heavy_hitters(spark, sf001).collect()}
    import re

    posts = spark.read.parquet(os.path.join(sf001, "crawled_posts.parquet")).select("content").collect()
    contents = [r.content for r in posts if r.content is not None]
    n = len(contents)
    f = collections.Counter(t for c in contents for t in set(re.findall(r"#[^\W]+", c)))
    for h, c in f.items():
        if c >= 0.01 * n:
            assert h in got and abs(got[h] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert h not in got


def test_likes_percentiles_law(spark, sf001):
    from postlens.functions.normalize import display_count

    got = {r.language: r for r in analytics.approx_likes_percentiles(spark, sf001).collect()}
    posts = spark.read.parquet(os.path.join(sf001, "crawled_posts.parquet"))
    values = collections.defaultdict(list)
    for r in posts.filter(F.col("likes").isNotNull() & F.col("language").isNotNull()).select(
        "language", display_count("likes").alias("n")
    ).collect():
        values[r.language].append(r.n)
    for lang, xs in values.items():
        xs.sort()
        row = got[lang]
        assert row.n == len(xs)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            target = math.ceil(q * len(xs))
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(xs) + 1e-9


def test_distinct_authors_estimate(spark, sf001):
    got = {r.day: r.authors_est for r in messages.approx_distinct_authors_daily(spark, sf001).collect()}
    decoded = messages.decode_posts(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).select(
            "topic", "partition", "offset", F.col("timestamp").alias("arrived")
        ),
        ["topic", "partition", "offset"],
    )
    exact = {r.day: r.n for r in decoded.groupBy(F.to_date("arrived").alias("day")).agg(F.count_distinct("author").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_quarantine_is_a_partition_of_input(spark, odd):
    out = messages.quarantine_bad_messages(spark, odd)
    n = spark.read.parquet(os.path.join(odd, "topic_messages.parquet")).count()
    assert out.count() == n
    assert out.filter((F.col("status") == "rejected") & F.col("reason").isNull()).count() == 0
    assert out.filter((F.col("status") == "rejected") & F.col("url").isNotNull()).count() == 0


def test_sentiment_index_by_url(spark, odd):
    by_url = sentiment.write_sentiment_index(spark, odd, id_col="url")
    posts = spark.read.parquet(os.path.join(odd, "crawled_posts.parquet"))
    urls = posts.filter(F.col("url").isNotNull() & (F.col("url") != "")).select("url").distinct().count()
    assert by_url.count() == urls


def test_runs_of_a_busy_hour_do_not_meet_all_its_posts(spark):
    n = 60_000
    # Made-up matches of one search, 50 ms apart, and a run at every third of them.
    moment = F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 50_000)
    search = [F.lit("a b").alias("keywords"), F.lit("en").alias("lang"), F.lit("top").alias("order_by")]
    posts = spark.range(n).select(
        *search, F.format_string("u%05d", "id").alias("url"), moment.alias("post_time"), (F.col("id") * 7919 % n).alias("sort_key"))
    runs = spark.range(0, n, 3).select(F.col("id").alias("crawl_id"), F.lit(1).alias("max_posts"), *search, moment.alias("started_at"))
    started = time.monotonic()
    got = {r.crawl_id: r.url for r in results_as_of(posts, runs).collect()}
    assert time.monotonic() - started < 60
    best, want = 0, {}
    for i in range(n):
        best = max(best, i, key=lambda k: k * 7919 % n)
        if i % 3 == 0:
            want[i] = f"u{best:05d}"
    assert got == want

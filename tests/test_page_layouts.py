"""Posts read from pages of changing layouts; all markup is made up for the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from postlens.plans import pages as plans
from postlens.sources.pages import Layout, Select, extract_posts, read_posts
from postlens.sources.tables import read_table


def article(author: str, url: str, body: str, inner: str = "") -> str:
    return (
        f'<article data-testid="tweet"><span class="x author">{author}</span><a class="permalink" href="{url}"><time datetime="t-{url}">'
        f'</time></a><div data-testid="tweetText">{body}</div>{inner}</article>')


def fields(html: str, layout: Layout | None = None) -> list[tuple]:
    return [(p["position"], p["url"], p["author"], p["timestamp"], p["content"]) for p in read_posts(html, layout or Layout())]


def test_a_post_within_a_post_keeps_both():
    html = article("Ada", "u1", "outer", article("Bo", "u2", "quoted")) + article("Cy", "u3", "next")
    assert fields(html) == [(0, "u1", "Ada", "t-u1", "outer"), (1, "u2", "Bo", "t-u2", "quoted"), (2, "u3", "Cy", "t-u3", "next")]


def test_missing_parts_are_not_taken_from_the_post_within():
    html = f'<article data-testid="tweet">{article("Bo", "u2", "quoted")}<div data-testid="tweetText">own</div></article>'
    assert fields(html)[0] == (0, "", "", "", "own")


@pytest.mark.parametrize(("html", "found"), [
    (None, []),
    ("", []),
    ("<p>Sign in</p>", []),
    ('<article data-testid="tweet"><span class="author">cut', []),
    ('<div><article data-testid="tweet"></div><span class="author">A &amp; B</span></article>', [(0, "", "A & B", "", "")]),
    ('<article data-testid="tweet"><a class="permalink">x</a><time datetime="outside"></time></article>', [(0, "", "", "", "")]),
    ("<b>" * 5000 + article("Ada", "u", "a<br>b<i> c</i>") + "</i>" * 50, [(0, "u", "Ada", "t-u", "ab c")]),
])
def test_odd_markup(html, found):
    assert fields(html) == found


def test_a_new_layout_is_only_a_new_entry(spark, sf001):
    pages = read_table(spark, sf001, "post_pages")
    days = [datetime(2026, m, 1, tzinfo=timezone.utc) for m in (3, 5)]
    html, layouts = F.col("html"), [Layout()]
    for i, day in enumerate(days):
        changed = F.regexp_replace("html", 'class="author"|class="css-a0"', f'class="css-a{i}"')
        html = F.when(F.col("fetched_at") >= F.lit(day), changed).otherwise(html)
        layouts.append(Layout(since=day, author=Select("span", "class", f"css-a{i}")))
    got = extract_posts(pages.withColumn("html", html), layouts)
    assert {r.layout for r in got.select("layout").distinct().collect()} == {1, 2, 3}
    want = plans.extract_posts(spark, sf001)
    assert sorted(map(tuple, got.drop("layout").collect())) == sorted(map(tuple, want.collect()))


def test_details_equal_a_walk_over_the_pages(spark, sf001):
    pages = [r.asDict() for r in read_table(spark, sf001, "post_pages").collect()]
    details = {}
    for page in sorted((p for p in pages if p["kind"] == "detail"), key=lambda p: (p["fetched_at"], p["page_id"])):
        for post in read_posts(page["html"])[:1]:
            details[post["url"]] = post
    want = [
        (p["page_id"], post["position"], post["url"], post["content"], details[post["url"]]["likes"], details[post["url"]]["mentions"])
        for p in pages if p["kind"] == "listing" for post in read_posts(p["html"]) if post["url"] and post["url"] in details]
    got = plans.attach_details(spark, sf001).select("page_id", "position", "url", "content", "likes", "mentions")
    assert want
    assert sorted(map(tuple, got.collect())) == sorted(want)

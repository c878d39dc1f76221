"""The table of complete posts is the same however its records arrive."""

import random

from postlens.operators.consolidation import add_posts, compact, read_posts
from postlens.plans.consolidation import consolidate_posts
from postlens.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batches_in_any_order_and_repeated_give_the_same_table(spark, odd, tmp_path):
    posts = read_table(spark, odd, "crawled_posts")
    add_posts(posts, str(tmp_path / "whole"))
    want = _rows(read_posts(spark, str(tmp_path / "whole")))
    batches = [posts.filter(f"pmod(hash(record_id), 4) = {i}") for i in range(4)]
    order = [0, 1, 2, 3, 2]
    random.Random(7).shuffle(order)
    for i in order:
        add_posts(batches[i], str(tmp_path / "parts"))
    assert want and _rows(read_posts(spark, str(tmp_path / "parts"))) == want
    compact(spark, str(tmp_path / "parts"), str(tmp_path / "compact"))
    assert spark.read.parquet(str(tmp_path / "compact")).count() == len(want)
    assert _rows(read_posts(spark, str(tmp_path / "compact"))) == want


def test_a_second_call_adds_only_new_runs(spark, odd, tmp_path):
    posts = read_table(spark, odd, "crawled_posts").cache()
    newest = posts.agg({"crawl_id": "max"}).first()[0]
    table = str(tmp_path / "table")
    for folder, part in (("before", posts.filter(f"crawl_id < {newest}")), ("after", posts)):
        part.write.parquet(str(tmp_path / folder / "crawled_posts.parquet"))
    first = _rows(consolidate_posts(spark, str(tmp_path / "before"), table))
    stored = spark.read.parquet(f"{table}/posts").count()
    second = _rows(consolidate_posts(spark, str(tmp_path / "after"), table))
    added = posts.filter(f"crawl_id = {newest} and url <> ''").select("url").distinct().count()
    assert len(first) == stored and spark.read.parquet(f"{table}/posts").count() == stored + added
    assert second == _rows(consolidate_posts(spark, str(tmp_path / "after")))

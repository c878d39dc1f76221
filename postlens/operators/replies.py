"""Reply structure: direct replies, reply counts and thread roots.

Posts are keyed by url; a post's parent is its ``parent_url`` when non-empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.functions.normalize import post_time


def direct_replies(posts: DataFrame) -> DataFrame:
    """(parent_url, reply rows) for every post with a non-empty parent other than itself."""
    return posts.filter(
        F.col("parent_url").isNotNull() & (F.col("parent_url") != "") & (F.col("parent_url") != F.col("url"))
    )


def nest_replies(posts: DataFrame) -> DataFrame:
    """Each post with the list of its direct replies, ordered by time (NULL last) then url.

    Replies are grouped with a partial ``collect_list`` per parent, so a post
    with very many replies is assembled from per-task pieces; the result row
    holds the whole list, as the output requires.
    """
    replies = direct_replies(posts).select(
        "parent_url",
        F.struct(
            post_time("timestamp").isNull().alias("_late"),
            post_time("timestamp").alias("timestamp"),
            F.col("url"),
            F.col("author"),
            F.col("content"),
        ).alias("_r"),
    )
    grouped = replies.groupBy("parent_url").agg(F.sort_array(F.collect_list("_r")).alias("_rs"))
    nested = F.transform(
        F.col("_rs"),
        lambda r: F.struct(
            r["url"].alias("url"), r["author"].alias("author"), r["timestamp"].alias("timestamp"), r["content"].alias("content")
        ),
    )
    empty = F.array().cast("array<struct<url:string,author:string,timestamp:timestamp,content:string>>")
    return (
        posts.select("url")
        .join(grouped.withColumnRenamed("parent_url", "url"), "url", "left")
        .select("url", F.coalesce(nested, empty).alias("replies"))
    )


def reply_counts(posts: DataFrame) -> DataFrame:
    """Per parent url: replies (other than itself), distinct reply authors, and whether it was collected."""
    with_parent = posts.filter(F.col("parent_url").isNotNull() & (F.col("parent_url") != ""))
    counts = with_parent.groupBy("parent_url").agg(
        F.count_if(F.col("url") != F.col("parent_url")).alias("replies"),
        F.count_distinct(F.when(F.col("url") != F.col("parent_url"), F.col("author"))).alias("repliers"),
    )
    known = posts.select(F.col("url").alias("parent_url"), F.lit(True).alias("collected"))
    return counts.join(known, "parent_url", "left").select(
        "parent_url", "replies", "repliers", F.coalesce("collected", F.lit(False)).alias("collected")
    )


def thread_roots(posts: DataFrame) -> DataFrame:
    """The top of each post's reply thread, found by pointer doubling.

    Every round joins each unfinished post's current ancestor to that
    ancestor's own pointer, doubling the distance covered, so a thread of depth
    d takes about log2(d) rounds.  Only unfinished posts move on; each round is
    a written table, which keeps lineage and size estimates short.  A thread
    has posts at every depth, so once a round finishes none, those left lie on
    or lead into a loop; their root and depth are NULL.
    """
    base = posts.select("url", F.when(F.col("parent_url") != "", F.col("parent_url")).alias("parent"))
    top = (F.col("url").alias("hop"), F.lit(0).cast("long").alias("steps"))
    nothing = F.lit(None).cast("string")
    # Most posts have no parent; they are roots without a join.
    roots = base.where("parent is null").select("url", *top, nothing.alias("missing"))
    urls = base.select(F.col("url").alias("known"))
    linked = base.where("parent is not null").join(urls, F.col("parent") == F.col("known"), "left")
    orphans = linked.where("known is null").select("url", *top, F.col("parent").alias("missing"))
    done = [stored(roots.union(orphans), "thread_roots")]
    waiting = stored(
        linked.where("known is not null").select("url", F.col("parent").alias("hop"), F.lit(1).cast("long").alias("steps")),
        "thread_roots",
    )
    while not waiting.isEmpty():
        finished = reduce(DataFrame.union, done).select(
            F.col("url").alias("via"), F.col("hop").alias("to"), F.col("steps").alias("more"), "missing", F.lit(True).alias("end"))
        onward = waiting.select(
            F.col("url").alias("via"), F.col("hop").alias("to"), F.col("steps").alias("more"), nothing.alias("missing"),
            F.lit(False).alias("end"))
        moved = stored(
            waiting.join(finished.union(onward), F.col("hop") == F.col("via")).select(
                "url", F.col("to").alias("hop"), (F.col("steps") + F.col("more")).alias("steps"), "missing", "end"),
            "thread_roots",
        )
        ended = moved.where("end").drop("end")
        waiting = moved.where("not end").drop("end", "missing")
        if ended.isEmpty():
            break
        done.append(ended)
    looped = waiting.select("url", nothing.alias("hop"), F.lit(None).cast("long").alias("steps"), nothing.alias("missing"))
    return reduce(DataFrame.union, [*done, looped]).select(
        "url", F.col("hop").alias("root_url"), F.col("steps").cast("int").alias("depth"), F.col("missing").alias("missing_parent"))

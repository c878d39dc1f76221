"""Keyword search over post text, and what a search returns at a given time.

A post matches a search when every word of the search equals some token of
the post's lower-cased text.  Searches are few next to posts, so they are
broadcast (behind a size check) and met by one of their words, the longest,
which is seldom a common one; the other words are tested within the row.  Posts
are not shuffled, so common words cause no skew.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.config import bounded_broadcast, stored
from postlens.functions.text import keyword_words, search_words


def match_keywords(posts: DataFrame, text_col: str, searches: DataFrame) -> DataFrame:
    """``posts`` with ``keywords``: a row for every search whose words the text all holds.

    ``searches`` has a ``keywords`` column of space-separated words.
    """
    longest = F.array_min(F.transform("_words", lambda w: F.struct((-F.length(w)).alias("n"), w.alias("word"))))
    words = (
        searches.select("keywords")
        .distinct()
        .withColumn("_words", keyword_words("keywords"))
        .filter(F.size("_words") > 0)
        .select("keywords", "_words", longest["word"].alias("_token"))
    )
    tokens = posts.withColumn("_tokens", F.array_distinct(search_words(F.col(text_col))))
    met = tokens.withColumn("_token", F.explode("_tokens")).join(bounded_broadcast(words), "_token")
    return met.filter(F.size(F.array_except("_words", "_tokens")) == 0).drop("_token", "_tokens", "_words")


def results_as_of(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """The first ``max_posts`` matches of each run among those posted no later than it started, with their ``rank``.

    ``matches`` has ``keywords``, ``lang``, ``order_by``, ``url``, ``post_time`` and ``sort_key`` (greatest first).
    Matches and runs of a search are put in one order of time, which is cut into slices of about equal size.  Each slice
    starts with the best matches of the slices before it and is read once, so no run is joined with its matches.
    """
    search = ["keywords", "lang", "order_by"]
    most = int(runs.agg(F.max("max_posts")).first()[0] or 0)
    posted = matches.select(*search, F.unix_micros("post_time").alias("time"), "url", F.col("sort_key").cast("long").alias("sort_key"))
    # Runs that repeat under one id share their ranks.
    started = runs.dropna(subset=[*search, "started_at", "max_posts"]).groupBy(
        "crawl_id", "max_posts", *search, F.unix_micros("started_at").alias("time")).agg(F.count(F.lit(1)).alias("copies"))
    events = posted.withColumn("is_run", F.lit(False)).unionByName(started.withColumn("is_run", F.lit(True)), allowMissingColumns=True)
    order = [*search, "time", "is_run"]
    slices = stored(events.repartitionByRange(*order, "url", "crawl_id").withColumn("slice", F.spark_partition_id()), "search-slices")
    best_first = [F.col("sort_key").desc(), F.col("url").asc()]

    def best(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*search, "slice").orderBy(*best_first))
        return rows.withColumn("place", place).filter(F.col("place") <= most).drop("place")

    heads = best(slices.filter(~F.col("is_run")).select(*search, "slice", "time", "url", "sort_key"))
    later = slices.filter("is_run").select(*search, "slice").distinct()
    earlier = best(later.join(heads.withColumnRenamed("slice", "from"), search).filter(F.col("from") < F.col("slice")).drop("from"))
    rows = slices.unionByName(earlier.withColumn("is_run", F.lit(False)), allowMissingColumns=True)
    kind = runs.schema["crawl_id"].dataType.simpleString()
    found = rows.repartition("slice", *search).sortWithinPartitions("slice", *order).mapInArrow(
        partial(_walk, most=most), f"crawl_id {kind}, rank int, url string, time long")
    return found.select("crawl_id", "rank", "url", F.timestamp_micros("time").alias("post_time"))


def _walk(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Read matches and runs in order of time, keep the best matches so far and list them for each run."""
    names = ["crawl_id", "rank", "url", "time"]
    group, best = None, []
    for batch in batches:
        kinds = [batch.schema.field("crawl_id").type, pa.int32(), pa.string(), pa.int64()]
        found: list[list] = [[] for _ in names]
        columns = ("slice", "keywords", "lang", "order_by", "time", "is_run", "url", "sort_key", "crawl_id", "max_posts", "copies")
        for *own, time, is_run, url, sort_key, crawl_id, max_posts, copies in zip(
                *(batch.column(c).to_pylist() for c in columns), strict=True):
            if own != group:
                group, best = own, []
            if not is_run:
                match = (-sort_key, url, time)
                if len(best) < most or (best and match < best[-1]):
                    insort(best, match)
                    del best[most:]
                continue
            listed = [m for m in best[:max(0, max_posts)] for _ in range(copies)][:max(0, max_posts)]
            made = ([crawl_id] * len(listed), range(1, len(listed) + 1), [m[1] for m in listed], [m[2] for m in listed])
            for column, values in zip(found, made, strict=True):
                column.extend(values)
            if len(found[0]) >= 1 << 16:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(found, kinds, strict=True)], names=names)
                found = [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(found, kinds, strict=True)], names=names)

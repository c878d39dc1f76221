"""Top-N selections: newest or most engaged posts, overall or per group.

Global top-N compiles to a partial top-k per task (TakeOrderedAndProject).
Per-group top-N uses ``row_number`` with a literal bound, which Spark turns
into a WindowGroupLimit before the shuffle, so a hot group sends at most N
rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.normalize import as_long, display_count, post_time


def newest_first() -> list[Column]:
    return [F.col("post_time").desc_nulls_last(), F.col("url").asc_nulls_last(), F.col("record_id").asc()]


def most_engaged_first() -> list[Column]:
    return [F.col("score").desc(), F.col("url").asc_nulls_last(), F.col("record_id").asc()]


def with_post_time(df: DataFrame) -> DataFrame:
    return df.withColumn("post_time", post_time("timestamp"))


def with_engagement(df: DataFrame) -> DataFrame:
    """Engagement score: likes plus reposts, each parsed (unparseable counts 0), within the range of a long."""
    likes, reposts = (display_count(c).cast("decimal(20,0)") for c in ("likes", "reposts"))
    return df.withColumn("score", as_long(likes + reposts))


def top_n(df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by ``order``, overall or within each ``by`` group, with a 1-based rank."""
    if not by:
        top = df.orderBy(*order).limit(n)
        # The rank is numbered over at most n rows.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)

"""Post-record transforms: fallbacks, record modes, field lists, latest copies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.normalize import display_count, display_count_or_null, post_time
from postlens.functions.text import hashtags, mentions, strip_ws

# The collector's fallback for each field it failed to extract.
TEXT_FALLBACK = ""
COUNT_FALLBACK = "00"
TEXT_FIELDS = ("url", "author", "timestamp", "content", "language")
COUNT_FIELDS = ("likes", "views", "reposts")
CONTENT_ONLY_FIELDS = ("url", "author", "timestamp", "content")


def non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace NULL post fields with the collector's fallbacks ('' , '00', [])."""
    fills: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit(TEXT_FALLBACK)) for c in TEXT_FIELDS if c in df.columns}
    fills |= {c: F.coalesce(F.col(c), F.lit(COUNT_FALLBACK)) for c in COUNT_FIELDS if c in df.columns}
    if "mentions" in df.columns:
        fills["mentions"] = F.coalesce(F.col("mentions"), F.array().cast("array<string>"))
    return df.withColumns(fills)


def select_mode(df: DataFrame, content_only: bool = True, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Choose the four-field content-only record or the full normalised one.

    Content-only keeps url, author, parsed time and the untouched content.  The
    full record also trims the content, parses counts, and takes hashtags and
    mentions from the trimmed content.
    """
    keep = [c for c in keep if c in df.columns]
    if content_only:
        return df.select(*keep, "url", "author", post_time("timestamp").alias("timestamp"), "content")
    return normalise_full(df, keep)


def normalise_full(df: DataFrame, keep: Sequence[str] = ("record_id",), counts_keep_null: bool = False) -> DataFrame:
    count = display_count_or_null if counts_keep_null else display_count
    text = strip_ws("content")
    return df.select(
        *keep,
        "url",
        "author",
        post_time("timestamp").alias("timestamp"),
        text.alias("content"),
        *(count(c).alias(c) for c in COUNT_FIELDS),
        hashtags(text).alias("hashtags"),
        mentions(text).alias("mentions"),
        "language",
    )


def select_fields(df: DataFrame, fields: Sequence[str], include_empty: bool = True, default: str = "") -> DataFrame:
    """Export an ordered allow-list of fields.

    Listed fields the records lack are given ``default`` when
    ``include_empty`` is set and are left out otherwise.
    """
    out = []
    for f in fields:
        if f in df.columns:
            out.append(F.col(f))
        elif include_empty:
            out.append(F.lit(default).alias(f))
    return df.select(*out)


def apply_serializers(df: DataFrame, serializers: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace each named field by its own export transform (``Column -> Column``).

    Fields the records lack are ignored, so one set of serializers serves
    every record mode.
    """
    return df.withColumns({name: fn(F.col(name)) for name, fn in serializers.items() if name in df.columns})


def drop_paths(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Drop fields by dotted path; unknown paths do nothing.

    The first segment names a column.  Alone it drops the column.  For a map
    column the rest of the path, dots included, names a key removed from each
    map; for a struct column it names a nested field.
    """
    for path in paths:
        head, _, rest = path.partition(".")
        if head not in df.columns:
            continue
        if not rest:
            df = df.drop(head)
            continue
        dtype = df.schema[head].dataType.typeName()
        if dtype == "map":
            df = df.withColumn(head, F.map_filter(F.col(head), lambda k, v: k != F.lit(rest)))
        elif dtype == "struct":
            df = _drop_struct_path(df, head, rest)
    return df


def _drop_struct_path(df: DataFrame, head: str, rest: str) -> DataFrame:
    field_type = df.schema[head].dataType
    parts = rest.split(".")
    for p in parts[:-1]:
        names = {f.name: f for f in field_type.fields}
        if p not in names or names[p].dataType.typeName() != "struct":
            return df
        field_type = names[p].dataType
    if parts[-1] not in field_type.fieldNames():
        return df
    if len(field_type.fields) == 1:
        # A struct cannot lose its last field; drop the parent instead.
        return drop_paths(df, [".".join([head, *parts[:-1]])])
    return df.withColumn(head, F.col(head).dropFields(rest))


def latest_copies(
    df: DataFrame,
    key: str = "url",
    order: Sequence[str] = ("crawled_at", "record_id"),
    parent: str | None = None,
) -> DataFrame:
    """One row per non-empty ``key``: the copy that is greatest by ``order``.

    Written as a grouped ``max_by`` so that each task pre-reduces its rows
    before the shuffle; a url crawled many times costs one row per task.  With
    ``parent`` the result also carries ``parent_url``: the non-empty value of
    the latest copy that has one.
    """
    cols = [c for c in df.columns if c != key]
    ordering = F.struct(*(F.col(c) for c in order))
    aggs = [F.max_by(F.struct(*cols), ordering).alias("_latest")]
    if parent:
        aggs.append(F.max_by(F.col(parent), F.when(non_empty(parent), ordering)).alias("_parent"))
    out = df.filter(non_empty(key)).groupBy(key).agg(*aggs).select(key, "_latest.*", *(["_parent"] if parent else []))
    if parent:
        out = out.drop(parent).withColumnRenamed("_parent", parent)
    return out

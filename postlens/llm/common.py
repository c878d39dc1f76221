"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# White space as the corpus contracts use it: blank and the controls from tab to carriage return.
SPACES = r"[ \t-\r]+"


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever extra columns it carries."""
    taken = {c.lower() for c in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, which may use it inside its own lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """Words between white space; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def rank_within(df: DataFrame, group: Iterable[str], bucket: str, order: Iterable[str], rank: str, total: str) -> DataFrame:
    """Number the rows of each group from 0 without ever sorting a whole group in one task.

    ``bucket`` splits every group into ordered slices (rows of a lower bucket come first).  The slices are counted
    with partial aggregation, the counts are summed up per group, and only single slices are sorted.  Adds ``rank``
    and ``total``, the rows of the group.  Groups must not be NULL.
    """
    group = list(group)
    counts = df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_slice"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, bucket,
        F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_before"),
        F.sum("_slice").over(Window.partitionBy(*group)).alias(total),
    )
    inside = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    return (
        df.withColumn("_inside", inside)
        .join(offsets, [*group, bucket])
        .withColumn(rank, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text, so that a task's arrays stay small."""
    texts = batch.column(column)
    if pa.types.is_struct(texts.type):
        texts = pa.compute.struct_field(texts, column)
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
    first = held = 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += n
    if first < batch.num_rows:
        yield batch.slice(first)


def map_texts(docs: DataFrame, carry: list[str], fields: str, start: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Run Python over the column ``text`` in Arrow batches, passing the columns ``carry`` through unchanged.

    ``start`` is called once in each task and returns the function that turns a list of texts into one list for each
    column of the DDL string ``fields``.  ``text`` may be a struct that holds a text of that name and more.
    """
    schema = T.StructType([docs.schema[c] for c in carry] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in byte_slices(batch, "text"):
                made = work(part.column("text").to_pylist())
                columns = [part.column(c) for c in carry]
                columns += [pa.array(v, arrow.field(len(carry) + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return docs.select(*carry, "text").mapInArrow(run, schema)

"""Starting streams and keeping per-key results that micro-batches update."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "epoch"


def start(
    writer_of: Callable[[DataFrame], object],
    stream: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``writer_of(stream)`` (a DataStreamWriter) with a checkpoint.

    ``available_now`` processes everything present and stops; otherwise the
    query runs on ``processing_time`` (or the default trigger) until stopped.
    """
    writer = writer_of(stream).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has ended."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def versioned_upsert(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each batch's changed rows under its batch id.

    Rewriting a batch id replaces that batch's rows, so a replayed batch after a
    restart leaves the same result.  :func:`read_versioned` keeps the latest
    row per key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_versioned(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key across all recorded batches."""
    rows = spark.read.parquet(path)
    fields = [c for c in rows.columns if c not in (*keys, BATCH)]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*fields), F.col(BATCH)).alias("_row"))
        .select(*keys, "_row.*")
    )

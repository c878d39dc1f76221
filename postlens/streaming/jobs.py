"""Streaming jobs over the post topic, the collected records and the delivery log.

Every job takes a streaming DataFrame (from Kafka or from a stored table read
as a stream), applies the same row transforms as the batch jobs and writes
with a checkpoint, so a restart resumes where the last committed micro-batch
ended.  Per-key results are kept with :func:`runner.versioned_upsert`, which a
replayed micro-batch rewrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.normalize import wire_time
from postlens.operators import messages as msg
from postlens.operators import sentiment as sm
from postlens.operators.posts import non_empty
from postlens.sources import delivery as dl
from postlens.sources import index as ix
from postlens.streaming import runner

MESSAGE_ID = ("topic", "partition", "offset")


def label_messages(messages: DataFrame, weights: DataFrame) -> DataFrame:
    """Decode and label messages: id, arrival time, url, author, post time text, sentiment.

    The model is read once when the query is defined; malformed messages are
    labelled 'Error' and never stop the query.
    """
    renamed = messages.select(*MESSAGE_ID, F.col("timestamp").alias("arrived"), "value")
    decoded = msg.decode_posts(renamed)
    labelled = sm.label_posts(decoded, weights)
    return labelled.select(*MESSAGE_ID, "arrived", "url", "author", "timestamp", "sentiment")


def labelled_stream(messages: DataFrame, weights: DataFrame, checkpoint: str, available_now: bool = True) -> DataFrame:
    """As :func:`label_messages` for a stream, with models of any size.

    A model too large to ship to every task is joined to the texts, which a stream can't do before it aggregates.  Then a
    stream of its own labels each micro-batch into a folder under ``checkpoint``, and the result is that folder as a stream.
    """
    if not messages.isStreaming or weights.count() <= sm.MODEL_BROADCAST_MAX_TERMS:
        return label_messages(messages, weights)
    spark = messages.sparkSession
    folder = f"{checkpoint}/labelled"

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after it was written stays as it is, so its rows are not read twice.
        if not runner.is_written(spark, f"{folder}/rows/{batch_id}"):
            label_messages(batch, weights).write.mode("overwrite").parquet(f"{folder}/rows/{batch_id}")

    query = runner.start(lambda df: df.writeStream.foreachBatch(write), messages, f"{folder}/progress", available_now)
    if available_now:
        runner.run_to_end(query)
    schema = label_messages(spark.createDataFrame([], messages.schema), weights).schema
    return spark.readStream.schema(schema).parquet(f"{folder}/rows/*")


def sentiment_to_index(
    messages: DataFrame, weights: DataFrame, index: ix.SearchIndex | str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append (author, timestamp, sentiment) documents without an id to the index."""
    docs = labelled_stream(messages, weights, checkpoint, available_now).select("author", "timestamp", "sentiment")
    if isinstance(index, ix.SearchIndex):
        def writer(df: DataFrame):
            return df.writeStream.format("org.elasticsearch.spark.sql").options(
                **ix._es_options(index)
            ).option("path", index.resource)
    else:
        def writer(df: DataFrame):
            return df.writeStream.format("parquet").option("path", index).outputMode("append")
    return runner.start(writer, docs, checkpoint, available_now)


def sentiment_to_files(
    messages: DataFrame, weights: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Label messages into a Parquet file sink keyed by message id (exactly once per message)."""
    rows = labelled_stream(messages, weights, checkpoint, available_now).select(*MESSAGE_ID, "author", "timestamp", "sentiment")
    return runner.start(
        lambda df: df.writeStream.format("parquet").option("path", path).outputMode("append"),
        rows,
        checkpoint,
        available_now,
    )


def upsert_sentiment_by_url(
    messages: DataFrame, weights: DataFrame, index: ix.SearchIndex | str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one document per url: the labelled row of its greatest (arrival, topic, partition, offset).

    Each micro-batch is first reduced to one row per url, then upserted with
    that ordering as the version, so replays and restarts change nothing.
    """
    labelled = labelled_stream(messages, weights, checkpoint, available_now).filter(non_empty("url"))
    version = ("arrived", *MESSAGE_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("url").agg(
            F.max_by(F.struct("author", "timestamp", "sentiment", *version), F.struct(*version)).alias("_doc"))
        fields = ["url", "author", "timestamp", "sentiment"]
        ix.write_index(latest.select("url", "_doc.*"), index, fields, id_col="url", version=version)

    return runner.start(lambda df: df.writeStream.foreachBatch(write), labelled, checkpoint, available_now)


def _sentiment_totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
        F.count_if(F.col("sentiment") == "Error").alias("error"),
    )


def author_sentiment_totals(
    messages: DataFrame, weights: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running sentiment counts per decoded author, every message counted, updated per micro-batch."""
    totals = _sentiment_totals(labelled_stream(messages, weights, checkpoint, available_now), "author")
    return runner.start(
        lambda df: df.writeStream.outputMode("update").foreachBatch(runner.versioned_upsert(path, ["author"])),
        totals,
        checkpoint,
        available_now,
    )


def window_sentiment(
    messages: DataFrame,
    weights: DataFrame,
    path: str,
    checkpoint: str,
    window: str = "10 minutes",
    lateness: str = "1 hour",
    available_now: bool = True,
    emit: str = "update",
) -> StreamingQuery:
    """Labelled posts per event-time window and sentiment, tolerating ``lateness``.

    The watermark trails the greatest event time by ``lateness``; older
    messages are dropped and a window's state is dropped once the watermark
    passes its end.  ``emit='append'`` writes each window once, when it
    closes; ``'update'`` (default) also keeps the counts of windows still
    open, so a finite run ends with every window present.
    """
    timed = labelled_stream(messages, weights, checkpoint, available_now).withColumn("event_time", wire_time("timestamp"))
    counts = (
        timed.filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("w.start").alias("window_start"), "sentiment", "posts")
    )
    if emit == "append":
        return runner.start(
            lambda df: df.writeStream.outputMode("append").format("parquet").option("path", path),
            counts,
            checkpoint,
            available_now,
        )
    return runner.start(
        lambda df: df.writeStream.outputMode("update").foreachBatch(
            runner.versioned_upsert(path, ["window_start", "sentiment"])
        ),
        counts,
        checkpoint,
        available_now,
    )


def dedupe_posts(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each url on once over the whole stream; a restart never emits a url again.

    The set of urls seen lives in the query's state store, keyed by url.
    """
    decoded = msg.decode_posts(messages.select("value")).filter(non_empty("url"))
    unique = decoded.select("url", "author", "timestamp", "content").dropDuplicates(["url"])
    return runner.start(
        lambda df: df.writeStream.format("parquet").option("path", path).outputMode("append"),
        unique,
        checkpoint,
        available_now,
    )


def delivery_report(log: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Delivery totals per (topic, partition), updated per micro-batch.

    Repeated log lines are removed by attempt id across all micro-batches
    before they are counted.
    """
    totals = msg.delivery_report(log, streaming=True)
    return runner.start(
        lambda df: df.writeStream.outputMode("update").foreachBatch(
            runner.versioned_upsert(path, ["topic", "partition"])
        ),
        totals,
        checkpoint,
        available_now,
    )


def publish_posts(
    posts: DataFrame, runs: DataFrame, connect: dl.Connect, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish every new collected record as a routed JSON message, one retry per send.

    Messages are prepared, sent and logged as in the batch job.  A micro-batch
    that is replayed after a restart sends its messages again and loses none.
    """
    from postlens.plans.messages import prepare_post_messages

    prepared = prepare_post_messages(posts, runs).drop("brokers")

    def write(batch: DataFrame, batch_id: int) -> None:
        dl.deliver(batch, connect, log)

    return runner.start(lambda df: df.writeStream.foreachBatch(write), prepared, checkpoint, available_now)

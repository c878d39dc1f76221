"""Message topics: a Kafka topic, or a stored copy of one in Kafka's row shape.

Both give rows ``key, value, topic, partition, offset, timestamp,
timestampType``, so every job downstream is the same for either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import stream_table

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
SINK_COLUMNS = ("topic", "key", "value", "partition")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka cluster and topic.  ``options`` are passed to the connector."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)


def read_kafka(spark: SparkSession, where: KafkaTopic, stream: bool = True, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic from ``starting`` offsets, tolerating lost offsets."""
    reader = spark.readStream if stream else spark.read
    opts = {
        "kafka.bootstrap.servers": where.servers,
        "subscribe": where.topic,
        "startingOffsets": starting,
        "failOnDataLoss": "false",
    } | dict(where.options)
    return reader.format("kafka").options(**opts).load()


def read_stored_topic(
    spark: SparkSession, tables_dir: str, name: str, topic: str | None = None, stream: bool = False
) -> DataFrame:
    """Read a stored topic table, optionally one topic of it, as a batch or a stream."""
    if stream:
        df = stream_table(spark, tables_dir, name)
    else:
        df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df.select(*MESSAGE_COLUMNS)


def write_kafka(df: DataFrame, where: KafkaTopic, retries: int = 1) -> None:
    """Publish rows with ``topic, key, value[, partition]`` columns, one retry per send.

    The topic column routes each row; ``where.topic`` fills rows without one.
    """
    out = df.withColumn("topic", F.coalesce(F.col("topic"), F.lit(where.topic)))
    (
        out.select(*(c for c in SINK_COLUMNS if c in out.columns))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", where.servers)
        .option("kafka.retries", str(retries))
        .options(**where.options)
        .save()
    )

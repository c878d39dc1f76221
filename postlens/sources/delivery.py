"""Sending messages to the clusters they name, one by one in their outcome and in batches on the wire.

A sender takes a batch of messages and gives, for each, the partition and offset it got, or the error it met.  Messages
that fail are sent once more and then left out; the others never wait for them.  What became of every message is written
to the delivery log, which is also where later runs look for what is still missing.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Outcome = tuple[int, int] | Exception
Sender = Callable[[list[dict]], list[Outcome]]
# Called once in a task for each broker list ('host:port,host:port', None for the default cluster).
Connect = Callable[[str | None], Sender]

MESSAGE = ("topic", "key", "value", "partition")
_ATTEMPTS = "attempts array<struct<attempt:int,partition:int,offset:bigint,acked_at:timestamp,sent_at:timestamp,error:string>>"
_BATCH = 1000


def kafka(default: str, **options: object) -> Connect:
    """Senders for Kafka clusters; ``options`` go to the client.  Needs the package confluent_kafka on the executors."""

    def connect(brokers: str | None) -> Sender:
        from confluent_kafka import KafkaException, Producer

        producer = Producer({"bootstrap.servers": brokers or default, **options})

        def send(messages: list[dict]) -> list[Outcome]:
            outcomes: list[Outcome] = [TimeoutError("no acknowledgement")] * len(messages)

            def note(i: int) -> Callable:
                def done(error, message) -> None:
                    outcomes[i] = KafkaException(error) if error else (message.partition(), message.offset())
                return done

            for i, m in enumerate(messages):
                where = {} if m["partition"] is None else {"partition": m["partition"]}
                try:
                    while True:
                        try:
                            producer.produce(m["topic"], m["value"], m["key"], on_delivery=note(i), **where)
                            break
                        except BufferError:  # the client's queue is full
                            producer.poll(1)
                except KafkaException as e:
                    outcomes[i] = e
            producer.flush()
            return outcomes

        return send

    return connect


def stored_topics(partitions: int = 8, first_offset: int = 0) -> Connect:
    """Senders for topics that are kept in the delivery log itself, where no cluster is at hand.

    Messages go to the partition they name, or to one by their key.  Offsets rise within a task and are never given twice
    in a run; ``first_offset`` lets a later run go on behind an earlier one.
    """

    def connect(brokers: str | None) -> Sender:
        task = TaskContext.get()
        offsets = count(first_offset + ((task.partitionId() if task else 0) << 33))

        def send(messages: list[dict]) -> list[Outcome]:
            return [
                (zlib.crc32(m["key"] or b"") % partitions if m["partition"] is None else m["partition"], next(offsets))
                for m in messages]

        return send

    return connect


def _send_batch(rows: list[dict], connect: Connect, senders: dict, retries: int) -> list[list[dict]]:
    """All attempts made for each message.  Those that come with an error are withheld, and only logged."""
    attempts: list[list[dict]] = [[] for _ in rows]
    waiting: dict[str | None, list[int]] = defaultdict(list)
    for i, row in enumerate(rows):
        if row.get("error") is None:
            waiting[",".join(row["brokers"]) if row.get("brokers") else None].append(i)
        else:
            attempts[i].append({"attempt": 1, "sent_at": datetime.now(timezone.utc), "error": row["error"]})
    for attempt in range(1, retries + 2):
        failed = defaultdict(list)
        for brokers, places in waiting.items():
            sent_at = datetime.now(timezone.utc)
            try:
                if brokers not in senders:
                    senders[brokers] = connect(brokers)
                outcomes = senders[brokers]([rows[i] for i in places])
            except Exception as e:  # an unreachable cluster fails its own messages only
                outcomes = [e] * len(places)
            acked_at = datetime.now(timezone.utc)
            for i, outcome in zip(places, outcomes, strict=True):
                made = {"attempt": attempt, "sent_at": sent_at}
                if isinstance(outcome, Exception):
                    made["error"] = f"{type(outcome).__name__}: {outcome}"
                    failed[brokers].append(i)
                else:
                    made |= {"partition": outcome[0], "offset": outcome[1], "acked_at": acked_at}
                attempts[i].append(made)
        waiting = failed
    return attempts


def deliver(messages: DataFrame, connect: Connect, log: str, retries: int = 1) -> DataFrame:
    """Send every message to its cluster and add what became of it to the delivery log in the folder ``log``.

    ``messages`` has ``topic``, ``key``, ``value`` and ``partition``; any more columns, such as an id, stay with it.
    ``brokers``, a list of addresses, names the cluster; NULL and a missing column mean the default one.  A message with
    an ``error`` (it could not be encoded, say) is logged and not sent.  Returns this run's messages with their
    ``attempts``.  A task that is run again sends its messages again.
    """
    schema = T.StructType([*messages.schema.fields, *T.StructType.fromDDL(_ATTEMPTS).fields])
    arrow = to_arrow_schema(schema)
    read = [c for c in (*MESSAGE, "brokers", "error") if c in messages.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        senders: dict[str | None, Sender] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH):
                part = batch.slice(first, _BATCH)
                made = _send_batch(part.select(read).to_pylist(), connect, senders, retries)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, arrow.field("attempts").type)], names=arrow.names)

    path = f"{log}/run={uuid.uuid4().hex}"
    messages.mapInArrow(run, schema).write.parquet(path)
    return messages.sparkSession.read.schema(schema).parquet(path)


def arrived(outcomes: DataFrame) -> DataFrame:
    """The messages whose last attempt was acknowledged."""
    return outcomes.where(F.exists("attempts", lambda a: a["acked_at"].isNotNull()))


def _as_messages(outcomes: DataFrame) -> DataFrame:
    last = F.element_at("attempts", -1)
    return arrived(outcomes).select(
        "key", "value", "topic", last["partition"].alias("partition"), last["offset"].alias("offset"), last["acked_at"].alias("timestamp"),
        F.lit(0).alias("timestampType"))


def stream_topic(spark: SparkSession, log: str) -> DataFrame:
    """Stored topics as a stream from the earliest offset, in the row shape of Kafka's source."""
    return _as_messages(spark.readStream.schema(spark.read.parquet(log).schema).parquet(log))


def log_lines(outcomes: DataFrame) -> DataFrame:
    """A line for each attempt, in the shape of the producer's own delivery log."""
    lines = outcomes.select("record_id", "topic", F.octet_length("value").alias("value_bytes"), F.inline("attempts"))
    return lines.select(
        F.xxhash64("record_id", "attempt", "sent_at").alias("attempt_id"), "record_id", "attempt", "topic", "partition", "offset",
        "acked_at", "value_bytes", "sent_at", "error")


def read_log(spark: SparkSession, log: str) -> DataFrame | None:
    """What all runs have written to the delivery log so far; None before the first."""
    try:
        return spark.read.parquet(log)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

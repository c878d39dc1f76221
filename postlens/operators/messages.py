"""Message-level transforms: decoding, quarantine, routing, encoding, delivery logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import codec
from postlens.functions.normalize import post_time, utc_text
from postlens.functions.text import strip_ws

# Routing keys a post's ``meta`` map may carry.
TOPIC_KEY = "kafka.topic"
KEY_KEY = "kafka.key"
PARTITION_KEY = "kafka.partition"
BROKERS_KEY = "kafka.brokers"


def decode_posts(messages: DataFrame, value_col: str = "value", with_status: bool = False) -> DataFrame:
    """Add the four wire fields decoded from each message's JSON value.

    Values that are NULL, empty, not JSON or JSON but not an object give four
    NULL fields.  With ``with_status`` the rows also carry ``status`` ('ok' or
    'rejected') and ``reason``; non-UTF-8 bytes are rejected too.
    """
    parsed = codec.parse_wire(F.col(value_col))
    out = messages.withColumn("_wire", parsed)
    ok = codec.is_json_object(F.col(value_col), F.col("_wire"))
    fields = {f: F.when(ok, F.col("_wire").getField(f)) for f in codec.WIRE_FIELDS}
    if not with_status:
        fields = {f: F.col("_wire").getField(f) for f in codec.WIRE_FIELDS}
        return out.withColumns(fields).drop("_wire")
    text = codec.value_text(F.col(value_col))
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null value"))
        .when(F.length(F.col(value_col)) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid UTF-8"))
        .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit("not a JSON object"))
        .when(~ok, F.lit("malformed JSON"))
    )
    return (
        out.withColumns(fields)
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")))
        .drop("_wire")
    )


def route_records(df: DataFrame, default_topic: str, meta_col: str = "meta") -> DataFrame:
    """Add topic, key, partition and brokers taken from each row's routing map.

    The topic falls back to ``default_topic``; a partition must be a base-10
    integer; brokers are the comma-separated list.  Keys match exactly.
    """
    meta = F.col(meta_col)

    def get(k: str) -> Column:
        return F.try_element_at(meta, F.lit(k))

    part = strip_ws(get(PARTITION_KEY))
    return df.withColumns(
        {
            "topic": F.coalesce(get(TOPIC_KEY), F.lit(default_topic)),
            "key": get(KEY_KEY).cast("binary"),
            "partition": F.when(part.rlike(r"^[+-]?\d+$"), part.try_cast("int")),
            "brokers": F.split(get(BROKERS_KEY), ","),
        }
    )


def wire_time_text(timestamp_col: str = "timestamp") -> Column:
    """Scraped time parsed and written as 'yyyy-MM-dd HH:mm:ss' UTC, or NULL."""
    return utc_text(post_time(timestamp_col))


def encode_record(fields: list[tuple[str, Column]]) -> Column:
    """JSON bytes of the named fields, in order, NULLs written as null."""
    return codec.to_json_bytes(*(c.alias(name) for name, c in fields))


def delivery_report(log: DataFrame, streaming: bool = False) -> DataFrame:
    """Per (topic, partition): attempts, deliveries, failures, delivered bytes, first and last send.

    Identical repeated log lines (same ``attempt_id``) count once.  In batch
    the log is first reduced to one row per (topic, partition, attempt_id) with
    fixed-width hash aggregation, spread by the attempt id, and then totalled
    per (topic, partition) with partial aggregation, so the few groups never
    concentrate the log on a few tasks.  A stream cannot chain two
    aggregations, so there repeated lines are dropped with state keyed by
    attempt id.  Unacknowledged attempts have a NULL partition and form their
    own group.
    """
    delivered = F.col("acked_at").isNotNull() & F.col("error").isNull()
    if streaming:
        per_attempt = log.dropDuplicates(["attempt_id"]).select(
            "topic", "partition", "sent_at", delivered.alias("_ok"), F.col("error").isNotNull().alias("_bad"),
            "value_bytes",
        )
    else:
        per_attempt = log.groupBy("topic", "partition", "attempt_id").agg(
            F.min("sent_at").alias("sent_at"),
            F.bool_or(delivered).alias("_ok"),
            F.bool_or(F.col("error").isNotNull()).alias("_bad"),
            F.max("value_bytes").alias("value_bytes"),
        )
    return per_attempt.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_ok").alias("delivered"),
        F.count_if("_bad").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("value_bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def retry_outcomes(log: DataFrame) -> DataFrame:
    """Final outcome per sent record: delivered, failed on every attempt, or pending.

    Repeated log lines do not change any of the figures (attempts are counted
    distinct), so no separate de-duplication pass is needed.
    """
    delivered = F.col("acked_at").isNotNull() & F.col("error").isNull()
    return (
        log.groupBy("record_id")
        .agg(
            F.count_distinct("attempt_id").alias("attempts"),
            F.bool_or(delivered).alias("_any"),
            F.bool_and(F.col("error").isNotNull()).alias("_all_failed"),
            F.max_by("error", F.struct("sent_at", "attempt_id")).alias("last_error"),
            F.min(F.when(delivered, F.col("acked_at"))).alias("delivered_at"),
        )
        .select(
            "record_id",
            "attempts",
            F.when(F.col("_any"), F.lit("delivered"))
            .when(F.col("_all_failed"), F.lit("failed"))
            .otherwise(F.lit("pending"))
            .alias("outcome"),
            "last_error",
            "delivered_at",
        )
    )


def lost_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Records that never arrived, with the ``reason``: 'unsent', or 'failed' when every attempt met an error."""
    outcome = retry_outcomes(log).select("record_id", "outcome")
    reason = F.when(F.col("outcome").isNull(), "unsent").when(F.col("outcome") == "failed", "failed")
    return records.join(outcome, "record_id", "left").withColumn("reason", reason).where("reason IS NOT NULL").drop("outcome")


def find_lost(log: DataFrame, messages: DataFrame) -> DataFrame:
    """What the topic holds at the place of each acknowledged send: its ``status``.

    'present': a message of the size that was sent; 'replaced': one of another size; 'expired', 'beyond' or 'gap': none, the
    offset lying before, after or among those the topic partition still has.
    """
    place = ["topic", "partition", "offset"]
    acked = log.filter("acked_at IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL AND error IS NULL")
    sends = acked.select("attempt_id", "record_id", *place, "value_bytes").dropDuplicates(["attempt_id"])
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    held = messages.select(*place, size.alias("held_bytes")).groupBy(*place).agg(F.max("held_bytes").alias("held_bytes"))
    range_ = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    status = (
        F.when(F.col("held_bytes") == F.col("value_bytes"), "present")
        .when(F.col("held_bytes").isNotNull(), "replaced")
        .when(F.col("offset") < F.col("first"), "expired")
        .when(F.col("first").isNull() | (F.col("offset") > F.col("last")), "beyond")
        .otherwise("gap")
    )
    return sends.join(held, place, "left").join(range_, ["topic", "partition"], "left").select(
        "attempt_id", "record_id", *place, status.alias("status"))

"""Topic and delivery jobs: decoding, quarantine, encoding, routing, publishing, delivery logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import bounded_broadcast, run_dir
from postlens.functions import codec
from postlens.functions.normalize import display_count, utc_date, wire_time
from postlens.functions.text import hashtags, mentions, strip_ws
from postlens.operators import messages as msg
from postlens.operators.posts import CONTENT_ONLY_FIELDS, drop_paths
from postlens.sources import delivery as dl
from postlens.sources import topic as tp
from postlens.sources.tables import read_table

TOPIC = "topic_messages"
POSTS = "crawled_posts"
DEFAULT_TOPIC = "posts"
ID = ("topic", "partition", "offset")


def read_topic_messages(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Raw messages of one topic from the earliest offset, re-deliveries included."""
    return tp.read_stored_topic(spark, tables_dir, TOPIC, topic=topic)


READ_TOPIC_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_messages WHERE topic = 'posts'
"""


def decode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four wire fields of each message; undecodable values give NULLs."""
    messages = read_table(spark, tables_dir, TOPIC).select(*ID, "value")
    return msg.decode_posts(messages).select(*ID, *codec.WIRE_FIELDS)


def _decoded_sql(extra: str = "") -> str:
    return f"""
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS t
           FROM topic_messages),
j AS (SELECT *, coalesce(CASE WHEN json_valid(t) THEN try(json_type(t)) = 'OBJECT' END, false) AS ok FROM m)
SELECT topic, partition, "offset"{extra},
  CASE WHEN ok THEN json_extract_string(t, '$.url') END AS url,
  CASE WHEN ok THEN json_extract_string(t, '$.author') END AS author,
  CASE WHEN ok THEN json_extract_string(t, '$.timestamp') END AS timestamp,
  CASE WHEN ok THEN json_extract_string(t, '$.content') END AS content
FROM j
"""


DECODE_POSTS_SQL = _decoded_sql()


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split messages into decoded posts and a quarantine keeping the raw bytes.

    Both sides are written as tables under ``output`` (``posts`` and
    ``quarantine``); the result is their union read back.
    """
    output = output or run_dir(spark, "quarantine")
    messages = read_table(spark, tables_dir, TOPIC).select(*ID, "value")
    decoded = msg.decode_posts(messages, with_status=True).select(
        *ID, "status", "reason", *codec.WIRE_FIELDS, "value"
    )
    # One pass over the input writes both sides.
    staged = decoded.checkpoint()
    staged.filter(F.col("status") == "ok").write.mode("overwrite").parquet(f"{output}/posts")
    staged.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/posts").unionByName(spark.read.parquet(f"{output}/quarantine"))


def encode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post as UTF-8 JSON bytes, time in whole seconds, lists kept, nulls written."""
    posts = read_table(spark, tables_dir, POSTS)
    fields = [
        ("url", F.col("url")),
        ("author", F.col("author")),
        ("timestamp", msg.wire_time_text("timestamp")),
        ("content", F.col("content")),
        ("likes", F.col("likes")),
        ("views", F.col("views")),
        ("reposts", F.col("reposts")),
        ("mentions", F.col("mentions")),
        ("language", F.col("language")),
        ("parent_url", F.col("parent_url")),
    ]
    return posts.select("record_id", msg.encode_record(fields).alias("value"))


def encode_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values made JSON-safe: UTF-8 text or base64, and always-base64."""
    messages = read_table(spark, tables_dir, TOPIC).select(*ID, "value")
    return messages.select(
        *ID, codec.json_safe_text("value").alias("value_text"), codec.base64_text("value").alias("value_b64")
    )


ENCODE_BINARY_SQL = """
SELECT topic, partition, "offset",
  CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value)
       ELSE to_base64(value) END AS value_text,
  to_base64(value) AS value_b64
FROM topic_messages
"""


def route_records(spark: SparkSession, tables_dir: str, default_topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each post's topic, key, partition and brokers from its routing map."""
    posts = read_table(spark, tables_dir, POSTS).select("record_id", "meta")
    return msg.route_records(posts, default_topic).select("record_id", "topic", "key", "partition", "brokers")


ROUTE_RECORDS_SQL = r"""
SELECT record_id, coalesce(meta['kafka.topic'], 'posts') AS topic,
  encode(meta['kafka.key']) AS key,
  CASE WHEN regexp_full_match(trim(meta['kafka.partition']), '[+-]?\d+')
       THEN try_cast(trim(meta['kafka.partition']) AS INTEGER) END AS partition,
  string_split(meta['kafka.brokers'], ',') AS brokers
FROM crawled_posts
"""


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's delivery totals per topic and partition."""
    return msg.delivery_report(read_table(spark, tables_dir, "send_attempts"))


DELIVERY_REPORT_SQL = """
SELECT topic, partition, count(*) AS attempts,
  count(*) FILTER (acked_at IS NOT NULL AND error IS NULL) AS delivered,
  count(*) FILTER (error IS NOT NULL) AS failed,
  coalesce(sum(value_bytes) FILTER (acked_at IS NOT NULL AND error IS NULL), 0)::BIGINT AS bytes,
  min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM (SELECT DISTINCT * FROM send_attempts) GROUP BY topic, partition
"""


def send_retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final delivery outcome of every sent record after retries."""
    return msg.retry_outcomes(read_table(spark, tables_dir, "send_attempts"))


SEND_RETRY_OUTCOMES_SQL = """
SELECT record_id, count(*) AS attempts,
  CASE WHEN bool_or(acked_at IS NOT NULL AND error IS NULL) THEN 'delivered'
       WHEN bool_and(error IS NOT NULL) THEN 'failed' ELSE 'pending' END AS outcome,
  arg_max_null(error, (sent_at, attempt_id)) AS last_error,
  min(acked_at) FILTER (acked_at IS NOT NULL AND error IS NULL) AS delivered_at
FROM (SELECT DISTINCT * FROM send_attempts) GROUP BY record_id
"""


def unsent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected records the producer never tried to send (an anti join on record id)."""
    posts = read_table(spark, tables_dir, POSTS).select("record_id", "crawl_id", "url", "crawled_at")
    sent = read_table(spark, tables_dir, "send_attempts").select("record_id")
    return posts.join(sent, "record_id", "left_anti")


UNSENT_POSTS_SQL = """
SELECT record_id, crawl_id, url, crawled_at FROM crawled_posts
WHERE record_id NOT IN (SELECT record_id FROM send_attempts WHERE record_id IS NOT NULL)
"""


def find_lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledged sends and whether the topic still holds them; a reader that tolerates lost offsets says nothing."""
    return msg.find_lost(read_table(spark, tables_dir, "send_attempts"), read_table(spark, tables_dir, "topic_messages"))


FIND_LOST_MESSAGES_SQL = """
WITH s AS (SELECT DISTINCT attempt_id, record_id, topic, partition, "offset", value_bytes FROM send_attempts
           WHERE acked_at IS NOT NULL AND partition IS NOT NULL AND "offset" IS NOT NULL AND error IS NULL),
m AS (SELECT DISTINCT topic, partition, "offset", coalesce(octet_length(value), 0) AS size FROM topic_messages),
r AS (SELECT topic, partition, min("offset") AS lo, max("offset") AS hi FROM m GROUP BY ALL)
SELECT attempt_id, record_id, s.topic, s.partition, s."offset",
  CASE WHEN size = value_bytes THEN 'present' WHEN size IS NOT NULL THEN 'replaced' WHEN s."offset" < lo THEN 'expired'
       WHEN lo IS NULL OR s."offset" > hi THEN 'beyond' ELSE 'gap' END AS status
FROM s LEFT JOIN m USING (topic, partition, "offset") LEFT JOIN r USING (topic, partition)
"""


def late_message_report(spark: SparkSession, tables_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per topic and arrival day: messages, those with a post time, late ones, worst lag."""
    messages = read_table(spark, tables_dir, TOPIC).select("topic", F.col("timestamp").alias("arrived"), "value")
    decoded = msg.decode_posts(messages)
    lag = (F.unix_micros("arrived") - F.unix_micros(wire_time("timestamp"))) / F.lit(1e6)
    timed = decoded.select("topic", utc_date("arrived").alias("day"), lag.alias("lag"))
    return timed.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag").alias("timed"),
        F.count_if(F.col("lag") > late_seconds).alias("late"),
        F.max("lag").alias("max_lag"),
    )


LATE_MESSAGE_REPORT_SQL = rf"""
WITH d AS ({_decoded_sql(', timestamp AS arrived')}),
e AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                     THEN try_cast(timestamp AS TIMESTAMP) END AS event FROM d),
l AS (SELECT topic, CAST(arrived AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(arrived) - epoch_us(event::TIMESTAMPTZ)) / 1e6 AS lag FROM e)
SELECT topic, day, count(*) AS messages, count(lag) AS timed, count(*) FILTER (lag > 3600) AS late,
  max(lag) AS max_lag
FROM l GROUP BY topic, day
"""


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct decoded authors per UTC day of message arrival (HyperLogLog++, 1% error)."""
    messages = read_table(spark, tables_dir, TOPIC).select(F.col("timestamp").alias("arrived"), "value")
    decoded = msg.decode_posts(messages)
    return decoded.groupBy(utc_date("arrived").alias("day")).agg(
        F.approx_count_distinct("author", 0.01).cast("double").alias("authors_est")
    )


def publish_messages(spark: SparkSession, tables_dir: str, connect: dl.Connect | None = None, log: str | None = None) -> DataFrame:
    """Copy every message's key and value, NULLs included, to topic 'posts-copy'; the copy read back."""
    messages = read_table(spark, tables_dir, TOPIC).select(
        F.lit("posts-copy").alias("topic"), "key", "value", F.lit(None).cast("int").alias("partition")
    )
    sent = dl.deliver(messages, connect or dl.stored_topics(), log or run_dir(spark, "publish_messages"))
    return dl.arrived(sent).select("key", "value")


def prepare_post_messages(
    posts: DataFrame,
    runs: DataFrame,
    default_topic: str = DEFAULT_TOPIC,
    with_meta: bool = False,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Normalise, route and encode collected posts, one message per row.

    The row's crawl run picks the record: content-only runs send url, author,
    time and content; the others add parsed counts, hashtags and mentions of
    the trimmed content, and the language.  ``with_meta`` adds the routing map.
    ``leave_out`` lists dotted paths of fields that are not sent.  A record that
    cannot be encoded has a NULL value and an ``error``.
    """
    modes = bounded_broadcast(runs.select("crawl_id", "content_only"))
    brief = F.coalesce(F.col("content_only"), F.lit(True))
    text = F.coalesce(F.col("content"), F.lit(""))
    trimmed = strip_ws(text)
    routing = ["record_id", "topic", "key", "partition", "brokers"]
    routed = msg.route_records(posts.join(modes, "crawl_id", "left"), default_topic)
    record = {
        "url": F.coalesce("url", F.lit("")),
        "author": F.coalesce("author", F.lit("")),
        "timestamp": msg.wire_time_text("timestamp"),
        "content": F.when(brief, text).otherwise(trimmed),
        "likes": display_count("likes"),
        "views": display_count("views"),
        "reposts": display_count("reposts"),
        "hashtags": hashtags(trimmed),
        "mentions": mentions(trimmed),
        "language": F.coalesce("language", F.lit("")),
    } | ({"meta": F.col("meta")} if with_meta else {})
    routing_columns = [F.col(c).alias(f"_{c}") for c in routing]
    fields = drop_paths(routed.select(*routing_columns, brief.alias("_brief"), *(c.alias(n) for n, c in record.items())), leave_out)
    sent = [c for c in fields.columns if c in record]
    few = [c for c in sent if c in (*CONTENT_ONLY_FIELDS, "meta")]
    value = F.when(F.col("_brief"), msg.encode_record([(c, F.col(c)) for c in few])).otherwise(
        msg.encode_record([(c, F.col(c)) for c in sent]))
    encoded = fields.select(*(F.col(f"_{c}").alias(c) for c in routing), value.alias("value"))
    return encoded.withColumn("error", F.when(F.col("value").isNull(), "the record could not be encoded"))


def publish_crawled_posts(
    spark: SparkSession, tables_dir: str, connect: dl.Connect | None = None, log: str | None = None
) -> DataFrame:
    """Publish one routed JSON message per collected row; the messages that arrived.

    All go to the default cluster.  Every send is logged with the partition and offset it got, or its error.
    """
    prepared = prepare_post_messages(read_table(spark, tables_dir, POSTS), read_table(spark, tables_dir, "crawl_runs"))
    sent = dl.deliver(prepared.drop("brokers"), connect or dl.stored_topics(), log or run_dir(spark, "publish_crawled_posts"))
    return dl.arrived(sent).select("record_id", "topic", "key", "partition", "value")


def publish_to_clusters(
    spark: SparkSession,
    tables_dir: str,
    connect: dl.Connect | None = None,
    log: str | None = None,
    leave_out: Sequence[str] = ("meta.kafka.brokers", "mentions", "filtered_field"),
) -> DataFrame:
    """Publish each post, with its routing map but without the fields left out, to the brokers that the map names."""
    prepared = prepare_post_messages(
        read_table(spark, tables_dir, POSTS), read_table(spark, tables_dir, "crawl_runs"), with_meta=True, leave_out=leave_out)
    sent = dl.deliver(prepared, connect or dl.stored_topics(), log or run_dir(spark, "publish_to_clusters"))
    return dl.arrived(sent).select("record_id", "brokers", "topic", "key", "partition", "value")


def republish_lost_posts(
    spark: SparkSession, tables_dir: str, connect: dl.Connect | None = None, log: str | None = None
) -> DataFrame:
    """Publish again the posts that were never sent or whose every send failed; the posts tried in this run.

    What earlier runs wrote to ``log`` counts as much as the table of send attempts, so a post that has since arrived is
    not sent again.
    """
    log = log or run_dir(spark, "republish_lost_posts")
    attempts, earlier = read_table(spark, tables_dir, "send_attempts"), dl.read_log(spark, log)
    first = 0
    if earlier is not None:
        lines = dl.log_lines(earlier)
        attempts = attempts.unionByName(lines.select(*(F.col(c).cast(attempts.schema[c].dataType) for c in attempts.columns)))
        first = (lines.agg(F.max("offset")).first()[0] or 0) + 1
    lost = msg.lost_records(read_table(spark, tables_dir, POSTS), attempts)
    prepared = prepare_post_messages(lost, read_table(spark, tables_dir, "crawl_runs")).drop("brokers")
    reasons = lost.select("record_id", "reason")
    sent = dl.deliver(prepared.join(reasons, "record_id"), connect or dl.stored_topics(first_offset=first), log)
    return sent.select("record_id", "reason", "topic", "key", "partition", "value")

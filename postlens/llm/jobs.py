"""Named corpus jobs over the stored tables.  Each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeated_bytes,
    repeated_phrases,
    sharding,
    source_audit,
    toxicity,
    warc,
)
from postlens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents for toxicity with a model that never saw the labels of one fold in four."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    model = toxicity.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives of one gzip member a record and report what reads back."""
    pages = _table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    read = warc.archive_pages(pages)
    return read.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url")


def interleaved_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of equal row counts that each match the mixture of sources."""
    dealt = sharding.interleave(_table(spark, tables_dir, "documents"), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document the class of near-duplicates it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 100 bytes that occur earlier in the corpus and digest what is left."""
    done = repeated_bytes.remove_repeats(_table(spark, tables_dir, "documents"))
    return done.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, allowing for one edit."""
    done = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "repeats.n_lines", "repeats.n_removed", "text")


def recurring_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words that recur anywhere in the corpus and digest what is left."""
    done = repeated_phrases.remove_recurring(_table(spark, tables_dir, "documents"))
    return done.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document repeats benchmark questions or answers."""
    found = decontamination.find_benchmark(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by line rules and repetition."""
    return quality.quality_report(_table(spark, tables_dir, "documents")).drop("clean_text")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the word use of all sources within each language."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents"))


SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_audit.sql").read_text(encoding="utf-8")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with an n-gram model that never saw one fold in seven."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", ~F.col("train")).drop("train")

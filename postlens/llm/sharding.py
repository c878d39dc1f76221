"""Proportional stratified interleaving: shards of equal row counts that all match the mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import stored
from postlens.llm.common import rank_within

# Slices that the interleaved order is counted and sorted in; each holds that fraction of the table.
SLICES = 4096


def _unit(hashed):
    """A 64-bit hash as a number from 0 to just under 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def interleave(docs: DataFrame, shards: int, seed: int = 17, slices: int = SLICES) -> DataFrame:
    """Deal all rows into ``shards`` of equal row counts (at most one apart), each with every source in proportion.

    Rows are shuffled by a seeded hash and ranked within their source.  A row's place in the corpus is its
    fractional rank, (rank + offset of the source) / rows of the source, which spreads every source evenly over the
    whole order; cutting that order into equal runs gives the shards.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``source``, ``shard`` and ``slot``, the place within the shard.  A NULL text has no bytes, a NULL
    source is a stratum of its own, and repeated rows each get a slot.  Only these thin columns are shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col("source"),
        stratum.alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("shuffle"),
    ).withColumn("slice", F.floor(_unit(F.col("shuffle")) * slices))
    ranked = rank_within(rows, ["stratum"], "slice", ["shuffle", "doc_id", "text_crc32"], "rank", "of_source")
    spread = (F.col("rank") + _unit(F.xxhash64(F.lit(seed), F.col("stratum")))) / F.col("of_source")
    placed = stored(
        ranked.select("doc_id", "size", "text_crc32", "source", "stratum", "shuffle", spread.alias("spread")), "interleave")
    placed = placed.withColumn("slice", F.floor(F.col("spread") * slices)).withColumn("all", F.lit(0))
    ordered = rank_within(placed, ["all"], "slice", ["spread", "stratum", "shuffle", "doc_id", "text_crc32"], "place", "rows")
    # Shard k takes the places from ceil(k * rows / shards) on.
    shard = F.expr(f"place * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards} - 1) div {shards}")
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("place") - first).cast("long"))
        .select("doc_id", "size", "text_crc32", "source", "shard", "slot")
    )

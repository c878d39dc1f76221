"""Size bounds and shared-folder helpers used across jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest model (terms) that is shipped to every task for in-row scoring.
# Bigger models are scored with a shuffle join instead.
MODEL_BROADCAST_MAX_TERMS = 1_000_000

# Largest dimension table (rows) that joins are allowed to broadcast.
BROADCAST_MAX_ROWS = 2_000_000

# Has Spark remove an execution's shuffle files when it ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, sinks and intermediate tables live here, never on an
    executor's local disk.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/postlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation of
    everything before, and later plans start from the table's real size.  Spark
    drops the shuffle files of the write as soon as the table is complete, so the
    disk holds those of one step at a time.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/table"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is a real bound on what every executor receives; past it the
    join falls back to a shuffle that the optimizer plans.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

"""Tables that jobs keep between their steps."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from postlens.config import stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[Path]:
        return {f for d in folders for f in Path(d).rglob("shuffle_*.data")}

    before = shuffled()
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "test")
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 100

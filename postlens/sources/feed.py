"""Feed files: UTF-8 JSON arrays of four-field post objects, one object per line.

A feed file may hold several arrays back to back (``][`` lines) and may end in
a truncated line.  Reading therefore goes line by line: a line, trimmed of
white space and one trailing comma, that is a JSON object is a post; bracket
lines and broken lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import codec
from postlens.functions.text import strip_ws


def _object_line(line: Column) -> Column:
    return F.regexp_replace(strip_ws(line), r",\z", "")


def parse_feed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the lines that are JSON post objects and decode their four fields."""
    text = _object_line(F.col(line_col))
    parsed = codec.parse_wire(text.cast("binary"))
    ok = codec.is_json_object(text.cast("binary"), parsed)
    return (
        lines.withColumn("_p", parsed)
        .filter(ok)
        .withColumns({f: F.col("_p").getField(f) for f in codec.WIRE_FIELDS})
        .drop("_p")
    )


def read_feed_lines(lines: DataFrame) -> DataFrame:
    """Posts of a table of feed lines ``(file_name, line_no, line)``; repeated lines count once."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    return parse_feed_lines(distinct).select("file_name", "line_no", *codec.WIRE_FIELDS)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Posts of the feed files under ``path``, with the file each came from."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return parse_feed_lines(lines).select("file_name", *codec.WIRE_FIELDS)


def write_feed(posts: DataFrame, path: str) -> None:
    """Write four-field post rows as UTF-8 JSON files, one object per line; NULLs are written as null."""
    posts.select(*codec.WIRE_FIELDS).write.mode("overwrite").option("ignoreNullFields", "false").json(path)

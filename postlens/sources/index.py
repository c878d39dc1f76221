"""The search index that labelled posts are delivered to.

In production this is an Elasticsearch index written through its Spark
connector.  For offline runs and tests an index is a folder of documents
stored as Parquet: documents without an id are appended; documents with an id carry a
version, and reading keeps the highest version of each id, which is what an
upsert by id leaves in a real index.  Replaying a write therefore never
duplicates identified documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID = "_id"
VERSION = "_version"


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index; ``options`` go to the connector (nodes, auth, ...)."""

    resource: str
    options: dict[str, str] = field(default_factory=dict)


def _es_options(index: SearchIndex, id_col: str | None = None, versioned: bool = False) -> dict[str, str]:
    opts = {"es.resource": index.resource, "es.index.auto.create": "true"} | dict(index.options)
    if id_col:
        opts |= {"es.mapping.id": id_col, "es.write.operation": "index"}
    if versioned:
        # The index itself refuses a document that is older than the one it has.
        opts |= {"es.mapping.version": VERSION, "es.mapping.version.type": "external_gte", "es.mapping.exclude": VERSION}
    return opts


def write_index(
    df: DataFrame, index: SearchIndex | str, fields: Sequence[str], id_col: str | None = None, version: Sequence[str] = ()
) -> None:
    """Append documents made of ``fields``, or keep one for each ``id_col`` when given.

    Rows whose id is NULL or empty are skipped in id mode.  Of competing writes of one id, the greatest ``version`` wins.
    Its first column is a time or a whole number and is all that a real index compares; a folder index compares all of
    them.
    """
    if id_col:
        df = df.filter(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
    if isinstance(index, SearchIndex):
        extra = []
        if version:
            timed = df.schema[version[0]].dataType.typeName() == "timestamp"
            number = F.unix_micros(version[0]) if timed else F.col(version[0]).cast("long")
            extra = [F.greatest(F.coalesce(number, F.lit(0)), F.lit(0)).alias(VERSION)]
        options = _es_options(index, id_col, bool(version))
        df.select(*fields, *extra).write.format("org.elasticsearch.spark.sql").options(**options).mode("append").save()
        return
    extra = [F.col(id_col).alias(ID), F.struct(*version).alias(VERSION)] if id_col else []
    df.select(*fields, *extra).write.mode("append").parquet(index)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder index, each id resolved to its highest version."""
    docs = spark.read.parquet(path)
    if ID not in docs.columns:
        return docs
    fields = [c for c in docs.columns if c not in (ID, VERSION)]
    latest = (
        docs.filter(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.max_by(F.struct(*fields), F.col(VERSION)).alias("_doc"))
        .select("_doc.*")
    )
    return docs.filter(F.col(ID).isNull()).select(*fields).unionByName(latest)

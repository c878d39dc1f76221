"""WARC archives: write records, turn whole-file gzip streams into one member per record, index them, read them back."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.config import run_dir

# Bytes of payload aimed at in one archive; an archive is held whole by one task.
ARCHIVE_BYTES = 16 << 20
READ_STEP = 1 << 16

EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
INDEX = "archive string, position long, length long"


def _member(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def read_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records out of inflated chunks, by each record's own Content-Length."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while len(held) >= need:
            head = held.find(b"\r\n\r\n")
            if head < 0:
                break
            lines = bytes(held[:head]).split(b"\r\n")
            length = next(int(x[15:]) for x in lines if x.lower().startswith(b"content-length:"))
            need = head + 4 + length + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflate(data: bytes) -> Iterator[bytes]:
    """Inflate a gzip file once, front to back, however many members it has."""
    for _, chunks in members(data):
        yield from chunks


def members(data: bytes | memoryview) -> Iterator[tuple[list[int], Iterator[bytes]]]:
    """The members of a gzip file: each one's bounds and inflated chunks.  The end is known once the chunks are read."""
    view, bounds = memoryview(data), [0, 0]

    def chunks() -> Iterator[bytes]:
        stream = zlib.decompressobj(31)
        while not stream.eof:
            part = view[bounds[1]:bounds[1] + READ_STEP]
            if not part:
                raise ValueError("the gzip stream is cut off")
            yield stream.decompress(part)
            bounds[1] += len(part) - len(stream.unused_data)

    while bounds[1] < len(view):
        bounds = [bounds[1], bounds[1]]
        yield bounds, chunks()


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per row of ``page_id``, ``url``, ``html`` into gzip files, each one stream over all its records.

    Rows whose payloads are equal become one response, that with the smallest ``page_id``, and revisits of it.
    A NULL html is an empty payload; rows that repeat the smallest id are all responses; a NULL id counts as the
    greatest.  First occurrences are found on digests alone.  Payloads are dealt to their files once, by page, and what
    a revisit refers to is joined to them there, so they are dealt out evenly however many pages share one.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha1"))
    # A page id may repeat with other payloads, so the digest stays part of the key.
    rows = rows.withColumn("deal", F.xxhash64("page_id", "sha1"))
    digests = rows.select("page_id", "sha1", "deal")
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = digests.join(firsts.where("copies > 1 and first is not null"), "sha1").where("not page_id <=> first")
    repeated = repeated.groupBy("deal").agg(F.first("first").alias("first"))
    total = rows.select(F.sum(F.octet_length("html") + 600)).first()[0] or 0
    files = max(1, -(-total // archive_bytes))
    joined = rows.repartition(files, "deal").join(repeated, "deal", "left")
    record = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("sha1"), F.col("first"))
    # The text writer ends each record with its last line feed, through one gzip stream a file.
    joined.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _record(page_id: Column, url: Column, html: Column, sha1: Column, first: Column) -> Column:
    """A WARC/1.1 record without its last line feed."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def uri(n: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(n.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    revisit = first.isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    # Line breaks in an address would end its header early.
    address = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", uri(page_id)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(sha1))),
        F.when(revisit, line("WARC-Refers-To", uri(first))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r"),
    )


def _base32(hexed: Column) -> Column:
    """Upper-case base32 of a 40-digit hex string: eight groups of 20 bits are 32 digits of 5."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    digits = []
    for group in range(8):
        bits = F.conv(F.substring(hexed, 5 * group + 1, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(letters), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*digits)


def normalise_archives(source: DataFrame, path: str, level: int = 6) -> DataFrame:
    """Rewrite gzip archives so that every record is a member of its own, and write an offset index beside them.

    ``source`` has a row per archive file as Spark's ``binaryFile`` reader gives it.  Each file is inflated once as a
    stream.  Writes ``path/archives/archive=NAME/`` with the new files and ``path/index`` with ``archive``,
    ``position`` and ``length`` of each record; returns the index.
    """
    schema = T.StructType.fromDDL("archive string, content binary, index array<struct<position:bigint,length:bigint>>")
    names = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path"), batch.column("content"), strict=True):
                out, index = bytearray(), []
                for record in read_records(inflate(data.as_py())):
                    member = _member(record, level)
                    index.append({"position": len(out), "length": len(member)})
                    out += member
                archive = hashlib.sha1(name.as_py().encode()).hexdigest()[:16]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, names.field(i).type) for i, x in enumerate(([archive], [bytes(out + EMPTY_MEMBER)], [index]))],
                    names=names.names)

    made = source.select("path", "content").mapInArrow(run, schema)
    spark = source.sparkSession
    made.write.parquet(f"{path}/work")
    work = spark.read.schema(schema).parquet(f"{path}/work")
    # An archive ends with an empty member, whose last byte is zero; the text writer adds that byte as the line's end.
    body = F.expr("cast(substring(content, 1, length(content) - 1) as string)")
    work.select(body.alias("value"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(f"{path}/archives")
    work.selectExpr("archive", "inline(index)").write.parquet(f"{path}/index")
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def read_member(archive: bytes | memoryview, position: int, length: int) -> dict:
    """One record of an archive, found by its entry in the offset index."""
    return _parse(zlib.decompress(archive[position:position + length], 31))


def read_archives(archives: DataFrame, index: DataFrame) -> DataFrame:
    """Read all records back, member by member, and keep those that lie where the index says.

    Returns ``page_id`` (as text), ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.
    Digest and length of a response come from its payload, those of a revisit from its headers.  Archives are read where
    they lie; only what was read of each record is compared with the index.
    """
    fields = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    schema = T.StructType.fromDDL(f"{INDEX}, {fields}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("archive"), batch.column("content"), strict=True):
                rows = []
                for bounds, chunks in members(data.as_buffer()):
                    record = b"".join(chunks)
                    if record:
                        rows.append({"archive": name.as_py(), "position": bounds[0], "length": bounds[1] - bounds[0], **_parse(record)})
                yield pa.RecordBatch.from_pylist(rows, arrow)

    named = archives.select(F.regexp_extract("path", "archive=([0-9a-f]+)", 1).alias("archive"), "content")
    return named.mapInArrow(run, schema).join(index, ["archive", "position", "length"]).drop("archive", "position", "length")


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "response":
        payload = payload[:-4]
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> str | None:
        return fields.get(name, "")[len("<urn:page:"):-1] or None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size,
        "payload_digest": digest, "record_type": kind, "refers_to": page("WARC-Refers-To"),
    }


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back through the index."""
    spark = pages.sparkSession
    path = run_dir(spark, "warc")
    write_archives(pages, f"{path}/streams")
    # One file a task: an archive is the unit that is held in memory.
    streams = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{path}/streams")
    index = normalise_archives(streams, path)
    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "part-*").load(f"{path}/archives")
    return read_archives(archives, index)

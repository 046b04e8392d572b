"""Write web pages to WARC archives and read archives of any size in parallel.

Tasks open files directly through PyArrow, so the directory must be accessible to both PyArrow and
Spark: a shared mount, HDFS, or an object store.
"""

import base64
import hashlib
import io
import os
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    sha1,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from abasto.llm.tables import deduplicate_by_key
from abasto.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from abasto.operators.skew import join_lookup
from abasto.session import checkpoint, get_shuffle_partitions
from abasto.sources import files

RECORD_SCHEMA = "path string, offset long, stored_bytes long, fields map<string, string>, payload binary"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "name string, length long"
_BATCH_BYTES = 8 * 1024**2
_BUFFER_BYTES = 1024**2

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ARCHIVE_INFO = b"software: abasto\r\nformat: WARC File Format 1.1\r\n"
_UNSAFE_FIELD_CHARS_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1024**3,
    compression_level: int = 6,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as ``.warc.gz`` files in a new directory.

    Each page is one record with a ``Page-ID`` field and its UTF-8 HTML as the payload. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    ``response`` and the others are ``revisit`` records that refer to it.

    Null HTML becomes an empty payload. A missing URL becomes ``urn:page:ID``; spaces and control
    characters in URLs are percent-encoded. Rows with a null id are dropped, ids are deduplicated,
    and empty input produces no WARC files.

    Each task attempt writes its own files, and a manifest committed by Spark lists only those from
    successful attempts. Orphaned files from a lost executor are therefore never read.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (
            encode_record(*_build_page_record(date, **row), compression_level)
            for row in rows
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            prefix = (
                encode_record(
                    _build_warcinfo_fields(date, name), _ARCHIVE_INFO, compression_level
                )
                + first_member
            )
            length = _write_file(output_dir, name, prefix, members, file_bytes)
            yield pa.record_batch({"name": [name], "length": [length]})

    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{output_dir}/{_MANIFEST}")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path``, using ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``, ignoring record boundaries. Each task scans
    its split for the gzip magic bytes, validates candidates by decoding them, and reads the records
    that start in the split, even if they end beyond it. Keys in ``fields`` are lowercased.

    A corrupt or truncated file fails the job with an error naming it. Empty files yield no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_split(split_bytes, **split):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + row["stored_bytes"]
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = (
        _list_archives(spark, path)
        .where("length > 0")
        .withColumn("start", explode(starts))
    )
    return splits.repartition(
        get_shuffle_partitions(spark), "path", "start"
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per archived page with its record location and resolved payload metadata.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to``, ``url``, ``path`` and ``offset``. Size and digest are computed from the bytes
    read; a revisit uses the payload of the response whose page id is ``refers_to``.
    """
    get_field = col("fields").getItem
    pages = checkpoint(
        records.where(get_field("warc-type").isin("response", "revisit")).select(
            get_field("page-id").try_cast("long").alias("page_id"),
            struct(
                F.length("payload").alias("bytes"), sha1("payload").alias("digest")
            ).alias("payload"),
            get_field("warc-type").alias("record_type"),
            get_field("warc-record-id").alias("record_id"),
            get_field("warc-refers-to").alias("original_id"),
            get_field("warc-target-uri").alias("url"),
            "path",
            "offset",
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = pages.where(~is_revisit).select("record_id", "page_id", "payload")
    originals = responses.toDF("original_id", "refers_to", "payload").join(
        pages.where(is_revisit).select("original_id").distinct(), "original_id", "semi"
    )
    revisits = pages.where(is_revisit).drop("payload")
    resolved = join_lookup(revisits, originals.distinct(), ["original_id"], "left")
    return resolved.unionByName(
        pages.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        col("payload.bytes").cast("long").alias("payload_bytes"),
        col("payload.digest").alias("payload_digest"),
        *("record_type", "refers_to", "url", "path", "offset"),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for duplicate payloads, the ``original`` page id."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    # Deduplicate on SHA-256: archives record SHA-1 digests, but SHA-1 has known collisions.
    content_hash = when(F.length("payload") >= min_revisit_bytes, sha2("payload", 256))
    pages = deduplicate_by_key(pages, "page_id", "url", payload).withColumn(
        "content", content_hash
    )
    duplicates = (
        pages.groupBy("content")
        .agg(F.max("page_id").alias("original"), count("content").alias("pages"))
        .where("pages > 1")
    )
    joined = join_lookup(pages, duplicates, ["content"], "left")
    return joined.select("page_id", "url", "payload", "original")


def _build_page_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: int | None
) -> tuple[dict[str, object], bytes]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target_uri = _UNSAFE_FIELD_CHARS_PATTERN.sub(
        lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original in (None, page_id):
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original, digest),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _build_warcinfo_fields(date: str, name: str) -> dict[str, str]:
    return {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_file(
    output_dir: str,
    name: str,
    prefix: bytes,
    members: Iterator[bytes],
    target_bytes: int,
) -> int:
    """Write gzip members until exhausted or the file reaches ``target_bytes``; return its size."""
    filesystem, location = _resolve_filesystem(output_dir)
    filesystem.create_dir(location)
    with filesystem.open_output_stream(
        f"{location}/{name}", None, _BUFFER_BYTES
    ) as file:
        length = file.write(prefix)
        while length < target_bytes and (member := next(members, None)):
            length += file.write(member)
    return length


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List each archive's ``path`` and ``length`` from the manifest, or else a recursive scan."""
    if files.exists(spark, f"{path}/{_MANIFEST}"):
        manifest = spark.read.parquet(f"{path}/{_MANIFEST}")
        return manifest.select(concat(lit(f"{path}/"), "name").alias("path"), "length")
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.format("binaryFile").load(path).select("path", "length")


def _read_split(split_bytes: int, path: str, length: int, start: int) -> Iterator[dict]:
    filesystem, location = _resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_file(location), _BUFFER_BYTES) as file:
        try:
            for record in read_records_in_range(
                file, start, start + split_bytes, length
            ):
                yield {
                    "path": path,
                    "offset": record.offset,
                    "stored_bytes": record.end - record.offset,
                    "fields": record.fields,
                    "payload": record.payload,
                }
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{error} of {path}") from None

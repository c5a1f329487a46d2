"""Write WARC files, convert them to a seekable format, and read records through an offset index.

A WARC file compressed as a single gzip stream, as written by Spark and many other tools, is not
splittable: one task must read it sequentially. `normalise_archives` decompresses such a file once,
rewrites each record as a separate gzip member and writes a sidecar offset index. This allows
random access to records and lets multiple tasks read the same file in parallel.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtime.llm.batches import MAX_BATCH_BYTES
from airtime.llm.columns import bind_once
from airtime.operators.joins import broadcast_if_small
from airtime.session import checkpoint, checkpoint_with_aggregate
from airtime.sources import files
from airtime.sources.task_files import resolve_filesystem, replacing

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_LINE_END = "\r\n"
_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)

_MANIFEST_SCHEMA = (
    "source string, archive string, records long, bytes long, error string"
)
_INDEX_SCHEMA = (
    "archive string, offset long, length long, type string, uri string, digest string"
)
_RECORDS_SCHEMA = """
    archive string, offset long, headers map<string, string>, http_headers map<string, string>,
    payload binary
"""
_MAX_HEADER_LINE_BYTES = 1 << 24
_READ_AHEAD_BYTES = 1 << 20


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    revisit_from: int = 0,
    date: datetime | None = None,
    broadcast_limit: int = 500_000,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to gzip files in a new `output_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `revisit_from`
    bytes are deduplicated: the lowest page ID is written as a response record, and the others as
    revisit records that reference it and omit the payload. Rows with a null ID are always
    responses, and exact duplicate rows are not removed. A null URL is written as `about:blank`.
    Other columns are ignored.

    Pages are shuffled only if more than `broadcast_limit` distinct payloads have duplicates.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_cols = [payload.alias("payload"), F.sha2(payload, 256).alias("sha")]
    hashed_df = pages_df.select("page_id", "url", *payload_cols)
    id_ranges_df = (
        hashed_df.where(F.length("payload") >= revisit_from)
        .groupBy("sha")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    )
    duplicates_df = id_ranges_df.where("first_id < last_id").drop("last_id")
    duplicates_df, count = checkpoint_with_aggregate(duplicates_df, F.count("*"))
    joined_df = hashed_df.join(
        broadcast_if_small(duplicates_df, count, broadcast_limit), "sha", "left"
    )
    records_df = joined_df.select(_format_record(date or datetime.now(UTC)))
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _RECORD_END,
    }
    records_df.write.options(**options).text(output_dir)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzipped WARC files at `source` as seekable, indexed archives in `target`.

    Records are preserved byte for byte. Returns a manifest with one row per file: the `source`
    path, the `archive` name, the `records` and `bytes` written, and an `error` if the file is
    corrupt, in which case the records before the corruption are kept. Output names are
    deterministic and writes are atomic, so task retries and reruns are idempotent. Each task holds
    one record in memory at a time.
    """
    output_dir = files.qualify_path(spark, target)
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_archive(path, output_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    paths_df = spark.read.format("binaryFile").load(source).select("path")
    files.ensure_dir(spark, output_dir)
    return checkpoint(paths_df.mapInArrow(normalise_partition, _MANIFEST_SCHEMA))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, `type`, `uri` and `digest` from the index."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(
    index_df: DataFrame, archive_dir: str, task_bytes: int = 8 << 20
) -> DataFrame:
    """Fetch the records for the given `read_index` rows, in byte ranges of about `task_bytes`.

    Returns `archive`, `offset`, `headers` and `http_headers` (both keyed by lowercase name), and
    `payload`, which is the record's content block without any HTTP headers.
    """
    base_dir = files.qualify_path(index_df.sparkSession, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in _fetch_records(
            (entry for batch in batches for entry in batch.to_pylist()), base_dir
        ):
            buffer.append(record)
            buffer_bytes += len(record["payload"]) + 1024
            if buffer_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # The index is far smaller than the data it references, so AQE must not coalesce its partitions.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries_df = index_df.select("archive", "offset", "length")
    partitioned_df = entries_df.repartition(
        num_partitions, "archive", F.floor(F.col("offset") / task_bytes)
    )
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_partition, _RECORDS_SCHEMA
    )


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 of a payload, as used after `sha1:` in WARC headers."""

    def to_base32(digest: Column) -> Column:
        groups = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return F.translate(
            F.concat(*(F.lpad(group, 8, "0") for group in groups)), *_BASE32_ALPHABETS
        )

    return bind_once(F.sha1(payload), to_base32)


def _format_record(date: datetime) -> Column:
    """Serialize a page as a WARC record, excluding the trailing record separator."""
    is_revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    media_type = F.lit("text/html; charset=utf-8")
    http_fields = {"Content-Type": media_type, "Content-Length": F.length("payload")}
    http_headers = _format_headers("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    uri = F.coalesce("url", F.lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        uri = F.replace(uri, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("first_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
    }
    return F.concat(_format_headers(_VERSION, warc_fields), http_headers, body)


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the start line, the non-null fields and a trailing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from a page ID and payload hash.

    The ID is deterministic, so a revisit record can derive the ID of the original record.
    """
    digest = F.md5(F.concat_ws(" ", page_id_col, "sha"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _normalise_archive(source: str, output_dir: str, level: int) -> dict:
    """Rewrite one file. The index is committed last, so it never references a missing archive."""
    source_fs, source_path = resolve_filesystem(source)
    target_fs, base_path = resolve_filesystem(output_dir)
    source_hash = hashlib.sha256(source.encode()).hexdigest()[:12]
    name = f"{posixpath.basename(source_path).partition('.')[0]}-{source_hash}"
    manifest_row = {
        "source": source,
        "archive": name + ARCHIVE_SUFFIX,
        "records": 0,
        "bytes": 0,
    }
    with (
        source_fs.open_input_stream(source_path, compression=None) as raw_stream,
        replacing(target_fs, f"{base_path}/{name}{INDEX_SUFFIX}") as index_file,
        replacing(target_fs, f"{base_path}/{name}{ARCHIVE_SUFFIX}") as archive_file,
    ):
        try:
            for headers, record in _iter_records(
                gzip.GzipFile(fileobj=raw_stream, mode="rb")
            ):
                member = gzip.compress(record, level, mtime=0)
                entry = {
                    "archive": manifest_row["archive"],
                    "offset": manifest_row["bytes"],
                    "length": len(member),
                    "type": headers.get("warc-type"),
                    "uri": headers.get("warc-target-uri"),
                    "digest": headers.get("warc-payload-digest"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                manifest_row["records"] += 1
                manifest_row["bytes"] += len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            manifest_row["error"] = str(exc)
    return manifest_row


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and raw bytes. Only Content-Length determines where it ends."""
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline(_MAX_HEADER_LINE_BYTES))
        raw_headers = b"".join(lines)
        headers = _parse_headers(raw_headers)
        length = int(headers.get("content-length", -1))
        block = bytearray()
        if length < 0:
            raise ValueError("a record has no length")
        # Read in chunks so a corrupt length cannot allocate more memory than the data requires.
        while chunk := stream.read(
            min(length + len(_RECORD_END) - len(block), _READ_AHEAD_BYTES)
        ):
            block += chunk
        if block[length:] != _RECORD_END.encode():
            raise ValueError("a record does not end where its length says")
        yield headers, raw_headers + block


def _fetch_records(entries: Iterator[dict], archive_dir: str) -> Iterator[dict]:
    file_system, base_path = resolve_filesystem(archive_dir)
    for name, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        with file_system.open_input_file(f"{base_path}/{name}") as raw_file:
            reader = io.BufferedReader(raw_file, _READ_AHEAD_BYTES)
            for entry in archive_entries:
                reader.seek(entry["offset"])
                record = gzip.decompress(reader.read(entry["length"]))
                headers, payload = _split_message(record[: -len(_RECORD_END)])
                http_headers = {}
                if headers.get("content-type", "").startswith("application/http"):
                    http_headers, payload = _split_message(payload)
                yield entry | {
                    "headers": headers,
                    "http_headers": http_headers,
                    "payload": payload,
                }


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    return _parse_headers(raw_headers), b"".join(body)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the start line, lowercasing names and joining folded lines."""
    lines = re.sub(
        r"\n[ \t]+", " ", raw_headers.decode(errors="replace").replace("\r", "")
    ).split("\n")
    parts = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}

"""Read and write WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract

from rentmill.llm.archives.files import (
    CorruptArchiveError,
    ddl_to_arrow_schema,
    deduplicate_files,
    iter_record_batches,
    open_archive,
)
from rentmill.llm.cluster import ship_library

RECORD_END = b"\r\n\r\n"
RECORD_COLUMNS = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "http_head string, payload_bytes bigint, payload_digest string"
)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files in the ``path`` column, returning one row per record.

    Each file is streamed by its own task. ``payload_digest`` is a hex SHA-1 and ``payload_bytes``
    is the size of the payload stored in the record. Revisit records have the digest of the
    referenced payload and a size of 0. A length or SHA-1 mismatch raises an error. An empty file or
    empty input yields no rows; null and duplicate paths are ignored.
    """
    ship_library(archives.sparkSession)
    schema_ddl = RECORD_COLUMNS + (", payload binary" if with_payload else "")
    arrow_schema = ddl_to_arrow_schema(schema_ddl)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_archive(path) as stream:
                records = (
                    (_record_to_row(path, *record), len(record[1]))
                    for record in iter_warc_records(stream)
                )
                yield from iter_record_batches(records, arrow_schema)

    files_df, num_files = deduplicate_files(archives)
    records_df = files_df.repartition(num_files).mapInArrow(read_files, schema_ddl)
    return records_df.withColumn("date", col("date").try_cast("timestamp"))


def http_header(head: Column, name: str) -> Column:
    """Extract a header value from an HTTP message head, or null if it is missing or empty."""
    return nullif(
        regexp_extract(head, rf"(?i)\n{re.escape(name)}:\h*([^\r\n]*)", 1), lit("")
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the trailing blank line, and its payload.

    The head is empty if the block is not an HTTP response.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def format_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def compress_record(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, adding block digest and length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_warc_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + RECORD_END, level, wbits=31
    )


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased."""
    while line := stream.readline():
        if not line.startswith(b"WARC/1."):
            raise CorruptArchiveError(f"Not the start of a WARC record: {line[:200]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = headers.get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptArchiveError(
                f"Wrong length in record {headers.get('warc-record-id')}"
            )
        yield headers, block


def _record_to_row(path: str, headers: dict[str, str], block: bytes) -> dict:
    record_type = headers.get("warc-type")
    head, payload = (
        split_http(block) if record_type in ("response", "revisit") else (b"", block)
    )
    digest = hashlib.sha1(payload).digest()
    expected_digest = _parse_sha1(headers.get("warc-payload-digest"))
    if record_type in ("revisit", "request"):
        digest = expected_digest
    expected_block_digest = _parse_sha1(headers.get("warc-block-digest"))
    if expected_digest not in (None, digest) or expected_block_digest not in (
        None,
        hashlib.sha1(block).digest(),
    ):
        raise CorruptArchiveError(
            f"Wrong digest in record {headers.get('warc-record-id')}"
        )
    return {
        "path": path,
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "http_head": head.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": digest and digest.hex(),
        "payload": payload,
    }


def _parse_sha1(header_value: str | None) -> bytes | None:
    """Decode a base32 or hex SHA-1 digest. Return None if it is missing or uses another algorithm."""
    algorithm, _, encoded = (header_value or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(encoded)
        if len(encoded) == 40
        else base64.b32decode(encoded, casefold=True)
    )

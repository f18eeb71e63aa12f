"""Convert ARC files to WARC files, deduplicating repeated payloads.

Files are streamed twice so that payloads are never shuffled. The first pass computes a digest per
capture, and an aggregation selects the original capture for each payload. The second pass rewrites
each file, writing duplicate captures as revisit records that refer to their originals.
"""

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    regexp_extract,
    struct,
    unix_seconds,
)

from rentmill.llm.archives.arc import ArcRecord, read_arc
from rentmill.llm.archives.files import (
    ddl_to_arrow_schema,
    create_archive,
    deduplicate_files,
    iter_record_batches,
    open_archive,
)
from rentmill.llm.archives.warc import compress_record, format_warc_digest, split_http
from rentmill.llm.cluster import ship_library
from rentmill.operators.joins import join_on
from rentmill.sources.filesystem import Folder
from rentmill.workspace import materialize_result, snapshot

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
UNKNOWN_VALUES = ("-", "0", "0.0.0.0", "no-type")

CAPTURE_COLUMNS = "name string, number bigint, url string, date string, http_head string, digest binary"


def convert_archives(
    archives_df: DataFrame,
    warc_dir: str,
    min_revisit_bytes: int = 1000,
    priority: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write a ``.warc.gz`` file to ``warc_dir`` for each ARC file in the ``path`` column.

    The version block becomes a ``warcinfo`` and a ``metadata`` record. HTTP captures become
    ``response`` records and other captures become ``resource`` records. Record IDs are derived from
    the file name and record index, so task retries and reruns produce identical bytes.

    HTTP captures with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    one with the highest ``priority`` remains a response and the rest become ``revisit`` records.
    ``priority`` is an expression over ``url``, ``date`` and ``http_head``, with nulls ranked
    lowest. The default prefers the earliest capture. Ties go to the last capture by file name and
    record index.

    Returns one row per output file, with its ``path``, ``source``, and ``captures`` and
    ``revisits`` counts. Null paths, duplicate paths and other columns are ignored. An empty ARC
    file produces a WARC file with no records. Raises if a file is corrupt or two share a name.
    """
    spark = archives_df.sparkSession
    ship_library(spark)
    output_dir = Folder(spark, warc_dir).path
    priority = (
        -unix_seconds(col("date").cast("timestamp")) if priority is None else priority
    )

    def rewrite_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            path = f"{output_dir}/{file['name']}.warc.gz"
            originals = {
                entry["number"]: entry["original"] for entry in file["revisits"] or ()
            }
            type_counts = _convert_file(
                file["path"], path, file["name"], originals, compression_level
            )
            captures = (
                type_counts["response"]
                + type_counts["resource"]
                + type_counts["revisit"]
            )
            counts = {"captures": [captures], "revisits": [type_counts["revisit"]]}
            yield pa.record_batch({"path": [path], "source": [file["path"]], **counts})

    def convert() -> DataFrame:
        files_df, num_partitions = deduplicate_files(archives_df)
        files_df = files_df.withColumn(
            "name", regexp_extract("path", r"([^/]*?)(\.arc)?(\.gz)?\z", 1)
        )
        if (
            duplicate := files_df.groupBy("name")
            .count()
            .where(col("count") > 1)
            .first()
        ):
            raise ValueError(f"Several ARC files are named {duplicate.name}.")
        revisits_df = _find_revisits(
            _index_large_captures(
                files_df.repartition(num_partitions), min_revisit_bytes
            ),
            priority,
        )
        return (
            files_df.join(revisits_df, "name", "left")
            .repartition(num_partitions)
            .mapInArrow(
                rewrite_files,
                "path string, source string, captures long, revisits long",
            )
        )

    return materialize_result(spark, convert)


def _index_large_captures(files_df: DataFrame, min_bytes: int) -> DataFrame:
    schema = ddl_to_arrow_schema(CAPTURE_COLUMNS)

    def iter_captures(file: dict) -> Iterator[tuple[dict, int]]:
        with open_archive(file["path"]) as stream:
            for index, record in enumerate(read_arc(stream)):
                head, payload = split_http(record.content)
                if head and len(payload) >= min_bytes:
                    meta = {"name": file["name"], "number": index, "date": record.date}
                    message = {"url": record.url, "http_head": head.decode("latin-1")}
                    yield meta | message | {
                        "digest": hashlib.sha256(payload).digest()
                    }, len(head)

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield from iter_record_batches(iter_captures(file), schema)

    return files_df.mapInArrow(index_files, CAPTURE_COLUMNS)


def _find_revisits(captures_df: DataFrame, priority: Column) -> DataFrame:
    """Collect the ``number`` and ``original`` of each revisit, grouped by file ``name``.

    Each collected list is bounded by the size of its file.
    """
    capture = struct(priority.alias("priority"), "name", "number", "url", "date")
    candidates_df = snapshot(captures_df.select("digest", capture.alias("capture")))
    originals_df = (
        candidates_df.groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        join_on(candidates_df, originals_df, ["digest"])
        .where(col("capture") != col("original"))
        .groupBy("capture.name")
        .agg(collect_list(struct("capture.number", "original")).alias("revisits"))
    )


def _convert_file(
    source_path: str,
    target_path: str,
    file_name: str,
    originals: dict[int, dict],
    level: int,
) -> Counter[str]:
    """Convert one file and return the record counts by WARC type."""
    type_counts = Counter()
    with open_archive(source_path) as arc, create_archive(target_path) as warc:
        for index, record in enumerate(read_arc(arc)):
            if index == 0:
                warc.write(compress_record(*_build_warcinfo(file_name, record), level))
            headers, block = _to_warc_record(
                record, file_name, index, originals.get(index)
            )
            warc.write(compress_record(headers, block, level))
            type_counts[headers["WARC-Type"]] += 1
    return type_counts


def _make_record_id(file_name: str, index: int, url: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name} {index} {url} {date}')}>"


def _build_warcinfo(
    file_name: str, version_block: ArcRecord
) -> tuple[dict[str, str], bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            file_name, -1, version_block.url, version_block.date
        ),
        "WARC-Date": version_block.date,
        "WARC-Filename": f"{file_name}.warc.gz",
        "Content-Type": "application/warc-fields",
    }
    description = f"Converted from ARC version {version_block.content[:1].decode()}"
    fields = f"software: rentmill\r\nformat: WARC File Format 1.1\r\ndescription: {description}\r\n"
    return headers, fields.encode()


def _to_warc_record(
    record: ArcRecord, file_name: str, index: int, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to the equivalent WARC headers and content block."""
    head, payload = split_http(record.content)
    media_type = None if record.content_type in UNKNOWN_VALUES else record.content_type
    headers = {
        "WARC-Type": "response" if head else "resource" if index else "metadata",
        "WARC-Record-ID": _make_record_id(file_name, index, record.url, record.date),
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in UNKNOWN_VALUES else record.ip,
        "WARC-Payload-Digest": format_warc_digest(payload) if index else None,
        "Content-Type": (
            HTTP_RESPONSE if head else media_type or "application/octet-stream"
        ),
    }
    if original is None:
        return headers, record.content
    original_id_parts = (original[key] for key in ("name", "number", "url", "date"))
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _make_record_id(*original_id_parts),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, head

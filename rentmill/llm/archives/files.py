"""Stream archive files within Spark tasks, so that no file has to fit in memory.

Tasks access files through pyarrow, on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentmill.workspace import snapshot_with_metrics

BATCH_BYTES = 8 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive's content is inconsistent with its headers."""


def list_archives(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file under ``root`` whose name matches a glob pattern."""
    files_df = spark.read.load(
        root, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path")


def deduplicate_files(archives_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null paths and the partition count needed for one task per file."""
    paths_df = archives_df.select("path").dropna().distinct()
    files_df, metrics = snapshot_with_metrics(paths_df, count=count("*"))
    return files_df, max(metrics["count"], 1)


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing all gzip members if its name ends in ``.gz``."""
    filesystem, fs_path = _resolve_filesystem(path)
    compression = "gzip" if path.endswith(".gz") else None
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression), 1 << 16
    ) as stream:
        try:
            yield stream
        except (CorruptArchiveError, OSError) as error:
            error.add_note(f"The archive is {path}")
            raise


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir, _, file_name = fs_path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Must be called on the driver, not in a task."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_record_batches(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, size_in_bytes)`` pairs into Arrow record batches of bounded size."""
    batch, batch_bytes = [], 0
    for row, row_bytes in rows:
        batch.append(row)
        batch_bytes += row_bytes + 1024
        if batch_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))

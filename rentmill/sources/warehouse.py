"""Versioned Parquet tables, organized in layers, with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, so a failed job can
lose data. Instead, every write goes to a new directory and then commits a small version file that
lists the table's directories and files. Readers never see a partial write. Stored data is never
deleted; ``Table.unused_files`` lists what a retention job may remove. Each table supports a single
writer at a time.
"""

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import count, groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from rentmill.operators.bounded import collect_bounded
from rentmill.sources.filesystem import Folder
from rentmill.workspace import new_scratch_path, write_with_metrics

DEFAULT_LAYER = "default"

# Maximum number of files that a single write may rewrite.
MAX_REWRITTEN_FILES = 1_000_000
# Number of small appends compacted into one at the next level, until the target size is reached.
COMPACTION_FAN_IN = 16
COMPACTION_TARGET_ROWS = 100_000_000

AuditCallback = Callable[[DataFrame, int], None] | None


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. Version 0 means the table does not exist yet.

    ``folders`` lists data directories, or individual files where a directory is only partly in use.
    ``batches`` holds the latest writer's last batch number, and ``levels`` holds the compaction
    level of each small append (the number of times it has been compacted).
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    levels: dict[str, int] = field(default_factory=dict)

    def successor(
        self,
        schema: StructType,
        folders: list[str],
        batch: Batch | None,
        level: int | None = None,
    ) -> "Version":
        """Build the next version. ``level`` is the last folder's compaction level, if eligible."""
        batches = {batch.writer: batch.number} if batch else self.batches
        levels = {
            folder: self.levels[folder] for folder in folders if folder in self.levels
        }
        levels |= {} if level is None else {folders[-1]: level}
        return Version(
            self.number + 1, schema.toNullable().jsonValue(), folders, batches, levels
        )


class Table:
    """A versioned Parquet table.

    Writes create the table if needed and return the number of rows written. A write whose ``batch``
    is already committed is a no-op and returns 0. The ``audit`` callback receives the staged table
    and the number of rows written, and can raise to abort the commit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = Folder(spark, f"{path}/_versions")
        self.path = self._versions.path.removesuffix("/_versions")
        self._last_seen = 0

    def version(self) -> Version:
        """Return the current version. Numbers are contiguous, so no directory listing is needed."""
        number, step = self._last_seen, 1
        while step:
            if self._versions.has(_format_version_filename(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        if not number:
            return Version()
        return Version(
            **json.loads(self._versions.read_text(_format_version_filename(number)))
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        if batch is None:
            return False
        last_batch = self.version().batches.get(batch.writer)
        if last_batch is None:
            last_batch = int(self._writer_marks(batch.writer).last_name("[0-9]*") or -1)
        return last_batch >= batch.number

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not change the returned DataFrame."""
        version = self.version()
        return self._scan(version, version.folders)

    def adopt(self, path: str, schema: StructType) -> None:
        """Register existing Parquet data as the table's contents, without copying it."""
        version = self.version()
        self._publish(
            version, version.successor(schema, [Folder(self.spark, path).path], None)
        )

    def replace(
        self, df: DataFrame, batch: Batch | None = None, audit: AuditCallback = None
    ) -> int:
        """Overwrite the table's rows and schema."""
        return (
            0
            if self.holds(batch)
            else self._write(self.version(), df, [], batch, audit)
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, audit: AuditCallback = None
    ) -> int:
        """Append rows by column name. Missing columns become null; unknown ones raise an error."""
        if self.holds(batch):
            return 0
        version = self.version()
        return self._write(
            version, self._fitted(df, version), version.folders, batch, audit, 0
        )

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame | None = None,
        batch: Batch | None = None,
        audit: AuditCallback = None,
    ) -> int:
        """Delete the rows that match ``keys`` on all of its columns, and insert ``df``.

        Only files with a matching row are rewritten, so cost scales with the change rather than the
        table size. Their remaining rows are shuffled at most once, for the anti join with ``keys``.
        Inserted rows go to separate files, clustered by key, so a repeat update touches only those.
        """
        if self.holds(batch):
            return 0
        version = self.version()
        matched_files = self._files_with(version, keys)
        parts = (
            []
            if df is None
            else [_repartition_by_hash(self._fitted(df, version), keys.columns)]
        )
        if matched_files:
            parts.append(
                self._scan(version, matched_files).join(keys, keys.columns, "left_anti")
            )
        if not parts:
            return 0
        output_df = reduce(
            DataFrame.union, (self._fitted(part, version) for part in parts)
        )
        return self._write(
            version, output_df, self._without(version, matched_files), batch, audit
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read a subset of the table's files."""
        return self._scan(self.version(), files)

    def exchange_files(
        self,
        files: Collection[str],
        write_fn: Callable[[str], None],
        audit: Callable[[DataFrame], None],
    ) -> None:
        """Replace ``files`` with the subdirectories that ``write_fn`` writes to a new directory.

        ``audit`` receives the new rows and can raise to abort the commit.
        """
        version = self.version()
        folder = self._new_folder(version)
        write_fn(folder)
        added_paths = [
            f"{folder}/{name}" for name in Folder(self.spark, folder).names("[!_.]*")
        ]
        audit(self._scan(version, added_paths))
        schema = StructType.fromJson(version.schema)
        retained_paths = self._without(version, files)
        self._publish(
            version, version.successor(schema, retained_paths + added_paths, None)
        )

    def merge_small_appends(
        self,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        width: int = COMPACTION_FAN_IN,
    ) -> None:
        """Run tiered compaction, merging every ``width`` appends at a level into one at the next.

        When called after each of n appends, this keeps both the directory count and the write
        amplification at O(log n). ``compact_fn`` may filter, repartition or sort the merged rows.
        """
        for level in count():
            version = self.version()
            candidates = [
                folder for folder, tier in version.levels.items() if tier == level
            ]
            if len(candidates) < width:
                return
            df = self._scan(version, candidates)
            df = compact_fn(df) if compact_fn else df.hint("rebalance")
            retained_paths = [
                folder for folder in version.folders if folder not in candidates
            ]
            self._write(version, df, retained_paths, None, level=level + 1)

    def unused_files(self) -> list[str]:
        """List unreferenced data files under the table path: replaced or never committed."""
        version = self.version()
        folders = [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("rows-*")
        ]
        return sorted(
            self._files(version, folders) - self._files(version, version.folders)
        )

    def _scan(self, version: Version, paths: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _files(self, version: Version, paths: Sequence[str]) -> set[str]:
        return set(map(file_path, self._scan(version, paths).inputFiles()))

    def _files_with(self, version: Version, keys: DataFrame) -> list[str]:
        if not version.folders:
            return []
        table_df = self._scan(version, version.folders).select(
            *keys.columns, "_metadata.file_path"
        )
        matches = (
            table_df.join(keys, keys.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        file_rows = collect_bounded(
            matches, MAX_REWRITTEN_FILES, "files to write again"
        )
        return sorted(file_path(uri) for (uri,) in file_rows)

    def _without(self, version: Version, files: Collection[str]) -> list[str]:
        """Return the version's paths minus ``files``, expanding affected directories into files."""
        ancestors = {
            file[: slash.start()] for file in files for slash in re.finditer("/", file)
        }
        affected_dirs = sorted(ancestors.intersection(version.folders))
        sibling_files = self._files(version, affected_dirs) if affected_dirs else set()
        return sorted({*version.folders, *sibling_files} - {*affected_dirs, *files})

    def _fitted(self, df: DataFrame, version: Version) -> DataFrame:
        if version.schema is None:
            return df
        schema = StructType.fromJson(version.schema)
        if unknown_columns := sorted(set(df.columns) - set(schema.names)):
            raise ValueError(
                f"The table at {self.path} has no columns {unknown_columns}."
            )
        return df.to(schema)

    def _write(
        self,
        version: Version,
        df: DataFrame,
        retained_paths: Sequence[str],
        batch: Batch | None,
        audit: AuditCallback = None,
        level: int | None = None,
    ) -> int:
        folder = self._new_folder(version)
        row_count = write_with_metrics(df, folder, rows=F.count("*"))["rows"]
        added_paths = [folder] if row_count or not retained_paths else []
        level = level if 0 < row_count < COMPACTION_TARGET_ROWS else None
        next_version = version.successor(
            df.schema, [*retained_paths, *added_paths], batch, level
        )
        if audit is not None:
            audit(self._scan(next_version, next_version.folders), row_count)
        self._publish(version, next_version)
        return row_count

    def _new_folder(self, version: Version) -> str:
        return f"{self.path}/rows-{version.number + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _publish(self, version: Version, next_version: Version) -> None:
        for writer in version.batches.keys() - next_version.batches.keys():
            marker_dir = self._writer_marks(writer)
            marker = f"{version.batches[writer]:020d}"
            if not marker_dir.has(marker):
                marker_dir.create_text(marker, writer)
        self._versions.create_text(
            _format_version_filename(next_version.number),
            json.dumps(asdict(next_version)),
        )

    def _writer_marks(self, writer: str) -> Folder:
        """Return the directory that records a writer's last batch after another one takes over."""
        writer_hash = hashlib.sha256(writer.encode()).hexdigest()
        return Folder(self.spark, f"{self.path}/_writers/{writer_hash}")


class Warehouse:
    """A collection of tables stored as ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """If ``root`` is omitted, use a new path in the cluster's shared directory."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, layer: str | None, name: str) -> Table:
        """Return the table ``name``. ``layer`` is trimmed and defaults to ``DEFAULT_LAYER``."""
        return Table(
            self.spark, f"{self.root}/{(layer or '').strip() or DEFAULT_LAYER}/{name}"
        )

    def scan(self, layer: str | None, name: str) -> DataFrame:
        """Read a stored table."""
        return self.table(layer, name).read()

    def materialize(self, df: DataFrame, layer: str | None, name: str) -> DataFrame:
        """Write ``df`` as a table, overwriting any existing one, and read it back."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def register(self, *layers: str) -> None:
        """Register the current tables as SQL views ``<layer>.<name>`` in the session catalog."""
        for layer in layers:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
            for name in Folder(self.spark, f"{self.root}/{layer}").names():
                version = self.table(layer, name).version()
                if version.schema is not None:
                    view = f"`{layer}`.`{name}`"
                    self.spark.sql(
                        f"CREATE OR REPLACE VIEW {view} AS {_build_select_sql(version)}"
                    )


def file_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a path that Spark's readers accept."""
    return unquote(re.sub(r"\A(\w+):///", r"\1:/", uri))


def _repartition_by_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by a hash of ``keys``, so a union won't merge these partitions with a join's."""
    hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
    return hashed_df.hint("rebalance", col("_key_hash")).drop("_key_hash")


def _format_version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _build_select_sql(version: Version) -> str:
    columns = ", ".join(
        f"`{name}`" for name in StructType.fromJson(version.schema).names
    )
    groups = groupby(version.folders, key=posixpath.dirname)
    globs = [
        f"{parent}/{{{','.join(map(posixpath.basename, paths))}}}"
        for parent, paths in groups
    ]
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{glob}`" for glob in globs
    )

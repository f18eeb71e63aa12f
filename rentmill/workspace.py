"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. That cuts lineage, survives the loss of any executor, lets later
steps prune columns, and gives the planner a measured size on which to decide about a broadcast.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rentmill.sources.filesystem import Folder

SnapshotWithMetrics = tuple[DataFrame, dict[str, Any]]

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SNAPSHOTS_TO_RELEASE: ContextVar[list[str] | None] = ContextVar(
    "snapshots_to_release", default=None
)


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a single-node session may leave ``spark.checkpoint.dir`` unset. It then falls back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="rentmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new directory and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    rows.observe(observation, *metric_exprs).write.parquet(path)
    return observation.get


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read the result back, to avoid recomputation."""
    path = _new_snapshot_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def snapshot_with_metrics(rows: DataFrame, /, **metrics: Column) -> SnapshotWithMetrics:
    """Return a snapshot of ``rows`` and the values of the aggregate ``metrics``."""
    return _write_snapshot(rows, _new_snapshot_path(rows.sparkSession), metrics)


@contextmanager
def releasing_snapshots(spark: SparkSession) -> Iterator[None]:
    """Delete the block's snapshots on exit. Use in jobs that write their result elsewhere."""
    paths: list[str] = []
    token = _SNAPSHOTS_TO_RELEASE.set(paths)
    try:
        yield
    finally:
        _SNAPSHOTS_TO_RELEASE.reset(token)
        for path in paths:
            Folder(spark, path).remove()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as that step has written its result.

    Peak disk usage for a multi-step job is then that of its largest step, not the sum of all steps.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def materialize_result(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Snapshot the result of ``compute_fn`` and delete the intermediate snapshots it creates."""
    path = _new_snapshot_path(spark)
    with releasing_snapshots(spark):
        rows = compute_fn()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationState:
    """Materialized state of an iterative job. Only the latest iteration is kept on disk."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def advance(self, rows: DataFrame, /, **metrics: Column) -> SnapshotWithMetrics:
        """Snapshot the next state, return it with its ``metrics`` and delete the previous one."""
        folder = Folder(rows.sparkSession, _new_snapshot_path(rows.sparkSession))
        result = _write_snapshot(rows, folder.path, metrics)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return result


def _new_snapshot_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "snapshot")
    if (paths := _SNAPSHOTS_TO_RELEASE.get()) is not None:
        paths.append(path)
    return path


def _write_snapshot(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> SnapshotWithMetrics:
    metric_values = write_with_metrics(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values

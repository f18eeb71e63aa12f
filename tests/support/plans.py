"""Helpers for inspecting Spark physical plans, including those of a job's intermediate writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter

_RECORDED_PLANS: ContextVar[list[str] | None] = ContextVar(
    "written_plans", default=None
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_output_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the largest output row count of any plan node. AQE must be off."""
    df.collect()
    max_rows = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max_rows


@contextmanager
def recording_written_plans() -> Iterator[list[str]]:
    """Record the plan of each Parquet write by this thread and its ``run_concurrently`` tasks."""
    _patch_parquet_writer()
    token = _RECORDED_PLANS.set([])
    try:
        yield _RECORDED_PLANS.get()
    finally:
        _RECORDED_PLANS.reset(token)


@cache
def _patch_parquet_writer() -> None:
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if (plans := _RECORDED_PLANS.get()) is not None:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    DataFrameWriter.parquet = record_and_write

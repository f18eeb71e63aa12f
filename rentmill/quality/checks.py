"""Table-level data quality checks.

A check returns the failing rows or a report with a ``status`` of ``pass``, ``warn`` or ``error``.
``enforce_checks`` logs single-row reports or raises an exception. The ``build_*_check`` functions
return a report as one aggregate expression, so several checks can run in a single scan.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide, when

from rentmill.concurrency import run_concurrently
from rentmill.functions.calendar import hours_between, duration_exceeds
from rentmill.operators.grouping import count_by_group
from rentmill.settings import DEFAULT_MIN_ROWS

log = logging.getLogger(__name__)

MAX_NULL_RATE = 0.2

# Freshness thresholds, measured from a source's latest load.
WARN_AFTER = timedelta(hours=25)
ERROR_AFTER = timedelta(hours=48)


class QualityError(Exception):
    """Raised when a failed data quality check must stop the job."""


def enforce_checks(reports: Mapping[str, DataFrame]) -> None:
    """Evaluate single-row reports keyed by label. Raise on ``error`` and log other statuses."""
    spark = next(iter(reports.values())).sparkSession
    results = run_concurrently(
        spark, [report_df.first for report_df in reports.values()]
    )
    enforce_check_results(dict(zip(reports, results, strict=True)))


def enforce_check_results(results: Mapping[str, Row]) -> None:
    """Log check results in order, raising ``QualityError`` on the first ``error``."""
    for label, result in results.items():
        if result.status == "error":
            raise QualityError(f"{label}: {result.asDict()}")
        level = logging.WARNING if result.status == "warn" else logging.INFO
        log.log(level, "%s: %s", label, result.asDict())


def build_row_count_check(threshold: int, action: str | None) -> Column:
    """Build the aggregate expression for the ``min_row_count`` report."""
    severity = "error" if action == "raise_error" else "warn"
    return struct(
        count("*").alias("rows_found"),
        lit(threshold).cast("bigint").alias("threshold"),
        when(count("*") < threshold, severity).otherwise("pass").alias("status"),
    )


def min_row_count(
    rows: DataFrame,
    threshold: int = DEFAULT_MIN_ROWS,
    action: str | None = "raise_error",
) -> DataFrame:
    """Check for at least ``threshold`` rows. Failure is an error only with ``raise_error``."""
    return _build_report(rows, build_row_count_check(threshold, action))


def null_rate_status(
    null_count: Column, row_count: Column, max_rate: float = MAX_NULL_RATE
) -> Column:
    """Return ``warn`` if the null rate is strictly above ``max_rate``, otherwise ``pass``."""
    return when(try_divide(null_count, row_count) > max_rate, "warn").otherwise("pass")


def build_null_rate_check(column: str, max_rate: float = MAX_NULL_RATE) -> Column:
    """Build the aggregate expression for the ``null_rate`` report."""
    null_count = count_if(col(column).isNull())
    return struct(
        null_count.alias("null_rows"),
        try_divide(null_count, count("*")).alias("null_rate"),
        null_rate_status(null_count, count("*"), max_rate).alias("status"),
    )


def null_rate(
    rows: DataFrame,
    column: str,
    max_rate: float = MAX_NULL_RATE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report a column's null count and null rate, for the whole table or per group."""
    return _build_report(rows, build_null_rate_check(column, max_rate), by)


def reconcile_row_count(
    stored_df: DataFrame, rows_written: int, rows_before: int = 0
) -> DataFrame:
    """Check that a table grew by ``rows_written``. A mismatch warns; an empty table is an error."""
    stored_rows = count("*")
    difference = stored_rows - rows_before - rows_written
    status = (
        when(stored_rows == 0, "error").when(difference != 0, "warn").otherwise("pass")
    )
    return stored_df.agg(
        lit(rows_written).cast("bigint").alias("rows_written"),
        stored_rows.alias("stored_rows"),
        difference.alias("difference"),
        status.alias("status"),
    )


def build_contract_check(
    columns: Iterable[str], required: Iterable[str], non_null: Sequence[str] = ()
) -> Column:
    """Build the ``check_contract`` aggregate expression for a table with the given ``columns``."""
    present = set(columns)
    missing = sorted({*required, *non_null} - present)
    null_counts = (count_if(col(name).isNull()) for name in non_null if name in present)
    total_nulls = sum(null_counts, lit(0).cast("bigint"))
    is_violated = (count("*") == 0) | (total_nulls > 0) | lit(bool(missing))
    return struct(
        count("*").alias("rows_found"),
        lit(",".join(missing)).alias("missing_columns"),
        total_nulls.alias("null_values"),
        when(is_violated, "error").otherwise("pass").alias("status"),
    )


def check_contract(
    rows: DataFrame, required: Iterable[str], non_null: Sequence[str] = ()
) -> DataFrame:
    """Check that stage output has rows, all ``required`` columns and no nulls in ``non_null``."""
    return _build_report(rows, build_contract_check(rows.columns, required, non_null))


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.where(col(column).isNull())


def check_unique(rows: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return each duplicated non-null value with its ``n_records`` count and ``extra_aggs``."""
    return (
        rows.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_records"), *extra_aggs)
        .where(col("n_records") > 1)
    )


def check_accepted_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return each distinct value not in ``values`` with its ``n_records`` count, ignoring nulls."""
    return count_by_group(rows.where(~col(column).isin(*values)), [column], "n_records")


def freshness_status(
    since: Column,
    until: Column,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> Column:
    """Return the freshness status at ``until`` of a source last loaded at ``since``.

    A null ``since`` means the source was never loaded and is an error.
    """
    return (
        when(since.isNull() | duration_exceeds(since, until, error_after), "error")
        .when(duration_exceeds(since, until, warn_after), "warn")
        .otherwise("pass")
    )


def freshness(
    rows: DataFrame,
    column: str,
    as_of: datetime,
    by: Sequence[str] = (),
    **thresholds: timedelta,
) -> DataFrame:
    """Report the age of the latest timestamp at ``as_of``, for the whole table or per group.

    ``thresholds`` may override ``warn_after`` and ``error_after``.
    """
    latest_timestamp = F.max(column)
    return rows.groupBy(*by).agg(
        latest_timestamp.alias("last_ingested_at"),
        hours_between(latest_timestamp, lit(as_of)).alias("age_hours"),
        freshness_status(latest_timestamp, lit(as_of), **thresholds).alias("status"),
    )


def _build_report(
    rows: DataFrame, check_expr: Column, by: Sequence[str] = ()
) -> DataFrame:
    return rows.groupBy(*by).agg(check_expr.alias("finding")).select(*by, "finding.*")

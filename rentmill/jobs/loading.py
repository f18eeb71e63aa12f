"""Load a Bronze batch into a table: validate it, apply the load strategy, reconcile row counts."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from rentmill.concurrency import run_concurrently
from rentmill.functions.text import is_filled
from rentmill.listing import AUDIT_COLUMNS, LISTING_COLUMNS
from rentmill.operators.columns import prevent_inlining, pad_missing_columns
from rentmill.operators.grouping import get_latest_rows
from rentmill.quality import checks
from rentmill.quality.rules import build_violation_flags
from rentmill.settings import DatasetSpec, QualityRule
from rentmill.sources.warehouse import Batch, Table
from rentmill.workspace import releasing_snapshots, snapshot

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("locality", "price_display_raw")
MERGE_KEY = "source_url"


def load_summary_aggregates(
    violations: Sequence[tuple[QualityRule, Column]],
) -> list[Column]:
    """Build the ``rows``, ``warned_rows`` and ``rule_counts`` aggregates over Bronze rows.

    ``rule_counts`` is a pipe-delimited list of ``<rule>=<rows>`` for each rule with violations.
    """
    rule_counts = (
        when(count_if(violated) > 0, concat(lit(f"{rule.name}="), count_if(violated)))
        for rule, violated in violations
    )
    return [
        count("*").alias("rows"),
        count_if(col("_dq_warnings") != "").alias("warned_rows"),
        concat_ws("|", *rule_counts).alias("rule_counts"),
    ]


def log_summary(label: str, rows: int, warned_rows: int, rule_counts: str) -> None:
    """Log the metrics computed by ``load_summary_aggregates``."""
    level = logging.WARNING if warned_rows else logging.INFO
    log.log(
        level,
        "%s: %d rows, %d with warnings [%s].",
        label,
        rows,
        warned_rows,
        rule_counts,
    )


def validate_batch(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Fail a batch with too few rows or missing columns or lineage; otherwise log its summary.

    The checks and summary run in a single pass. Returns the batch with any missing listing columns
    added as nulls.
    """
    check_exprs = {
        f"Rule {rule.name}": checks.build_row_count_check(rule.min_rows, rule.action)
        for rule in spec.row_count_rules
    }
    label = f"Batch of {spec.name}"
    check_exprs[label] = checks.build_contract_check(
        rows.columns, REQUIRED_COLUMNS, AUDIT_COLUMNS
    )
    if "locality" in rows.columns:
        check_exprs[f"Missing localities in {spec.name}"] = (
            checks.build_null_rate_check("locality")
        )
    summary = struct(
        *load_summary_aggregates(build_violation_flags(spec.rules, rows.columns))
    )
    *results, summary = rows.agg(*check_exprs.values(), summary).first()
    checks.enforce_check_results(dict(zip(check_exprs, results, strict=True)))
    log_summary(label, *summary)
    standard_cols = LISTING_COLUMNS + AUDIT_COLUMNS
    return pad_missing_columns(
        rows, [*(c for c in rows.columns if c not in standard_cols), *standard_cols]
    )


def load_full_refresh(rows: DataFrame, table: Table, batch: Batch | None = None) -> int:
    """Overwrite the table, refusing to empty a populated one. Returns the written row count."""
    return table.replace(rows, batch, partial(_reconcile_row_counts, table, 0))


def load_append(rows: DataFrame, table: Table, batch: Batch | None = None) -> int:
    """Append without deduplicating and reconcile row counts. Returns the written row count."""
    rows_before = table.read().count() if table.exists() else 0
    return table.append(rows, batch, partial(_reconcile_row_counts, table, rows_before))


def load_upsert(
    rows: DataFrame,
    table: Table,
    batch: Batch | None = None,
    newest_by: Sequence[str] | None = None,
    transient: Sequence[str] = (),
    confirm: bool = False,
) -> int:
    """Upsert the latest row for each source URL, replacing all existing rows with that URL.

    Rows without a merge key are quarantined in ``<table>_without_key``. ``newest_by`` orders the
    rows within a key and defaults to all columns. ``transient`` columns are used only for ordering
    and are not written. With ``confirm``, the merge is repeated and raises if any row changes.
    Returns the written row count, including existing rows that had to be rewritten.
    """
    rows = rows.withColumn(MERGE_KEY, prevent_inlining(col(MERGE_KEY)))
    has_key = is_filled(col(MERGE_KEY))
    keyed_df = rows.where(has_key)
    keyless_df = rows.where(~has_key).drop(*transient)
    latest_df = get_latest_rows(keyed_df, [MERGE_KEY], newest_by or rows.columns).drop(
        *transient
    )
    quarantine = partial(
        Table(table.spark, f"{table.path}_without_key").append, keyless_df, batch
    )
    with releasing_snapshots(table.spark):
        updates_df, _ = run_concurrently(
            table.spark, [partial(snapshot, latest_df), quarantine]
        )
        merge = partial(table.replace_keys, updates_df.select(MERGE_KEY), updates_df)
        rows_written = merge(batch)
        if confirm:
            merge(audit=partial(_check_merge_idempotent, table))
    return rows_written


def is_already_loaded(table: Table, batch: Batch | None) -> bool:
    """Return whether ``batch`` is already committed to the table, logging the skip if so."""
    if is_loaded := table.holds(batch):
        log.warning(
            "Skipped %s, which %s holds. A new batch needs a new run.",
            batch,
            table.path,
        )
    return is_loaded


def get_loader(strategy: str) -> Callable[..., int]:
    """Return the loader function for a load strategy."""
    loaders = {
        "truncate_and_insert": load_full_refresh,
        "append": load_append,
        "upsert": load_upsert,
    }
    if strategy not in loaders:
        raise ValueError(
            f"Unknown load strategy {strategy!r}. Choose from {list(loaders)}."
        )
    return loaders[strategy]


def load_batch(
    rows: DataFrame, spec: DatasetSpec, table: Table, run_id: str, **options
) -> int:
    """Validate and write a batch using its source's load strategy. Returns the written row count.

    Appends and upserts are idempotent per ``run_id``; a full refresh always runs.
    See ``load_upsert`` for ``options``.
    """
    loader = get_loader(spec.load_strategy)
    batch = None if loader is load_full_refresh else Batch(f"{spec.name}/{run_id}")
    if is_already_loaded(table, batch):
        return 0
    return loader(validate_batch(rows, spec), table, batch, **options)


def _reconcile_row_counts(
    table: Table, rows_before: int, stored: DataFrame, rows_written: int
) -> None:
    """Check the row count after a write. A table may start empty but must not lose all its rows."""
    if rows_written or (table.exists() and not table.read().isEmpty()):
        report = checks.reconcile_row_count(stored, rows_written, rows_before)
        checks.enforce_checks({f"Rows in {table.path}": report})


def _check_merge_idempotent(
    table: Table, stored: DataFrame, _rows_written: int
) -> None:
    def compute_checksum(rows: DataFrame) -> Row:
        row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
        return rows.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()

    tasks = [partial(compute_checksum, rows) for rows in (table.read(), stored)]
    before, after = run_concurrently(table.spark, tasks)
    if before != after:
        raise RuntimeError(f"Merging the same batch again would change {table.path}.")

"""Bronze layer: source records as strings, with standard column names, lineage and quality flags.

No rows are dropped, and each row is processed independently.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rentmill.listing import LISTING_COLUMNS
from rentmill.operators.columns import (
    add_audit_columns,
    map_columns,
    normalize_column_names,
    null_tokens,
    pad_missing_columns,
    strip_html,
    strip_whitespace,
)
from rentmill.quality.rules import apply_dataset_rules, apply_quality_rules
from rentmill.settings import DEFAULT_RUN, FEED_SPEC, DatasetSpec, Run
from rentmill.sources.deliveries import mapped_records


def clean_values(
    rows: DataFrame, columns: Iterable[str], strip_markup: bool = True
) -> DataFrame:
    """Replace missing-value tokens with null, optionally strip HTML tags, then trim whitespace.

    The order matters: a whitespace-padded ``N/A`` does not match a token and is kept as text.
    """
    columns = list(columns)
    strip_fn = strip_html if strip_markup else strip_whitespace
    return strip_fn(null_tokens(rows, columns=columns), columns)


def bronze_rows(
    raw_df: DataFrame,
    spec: DatasetSpec,
    source_file: Column | str,
    run_id: str,
    ingested_at: Column | datetime,
    passthrough_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Map and clean the records of one source, then add audit columns and quality flags.

    ``passthrough_cols`` maps additional output names to source columns that are copied unchanged.
    """
    column_mapping = {**(passthrough_cols or {}), **spec.headers}
    return (
        raw_df.transform(map_columns, column_mapping)
        .transform(pad_missing_columns, column_mapping)
        .transform(clean_values, spec.headers, spec.strip_markup)
        .transform(normalize_column_names)
        .transform(add_audit_columns, source_file, run_id, ingested_at)
        .transform(apply_quality_rules, spec.rules)
    )


def feed_to_bronze(
    feed_df: DataFrame,
    run: Run = DEFAULT_RUN,
    spec: DatasetSpec = FEED_SPEC,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert a feed snapshot to Bronze rows. ``keep`` lists feed columns to pass through."""
    passthrough_cols = {"row_id": "record_id", **{name: name for name in keep}}
    return bronze_rows(
        feed_df, spec, spec.source_file, run.run_id, run.ingested_at, passthrough_cols
    )


def deliveries_to_bronze(
    chunks_df: DataFrame,
    specs: Sequence[DatasetSpec],
    run: Run,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert file chunks to Bronze rows, applying the settings of each chunk's source."""
    return (
        mapped_records(chunks_df, LISTING_COLUMNS, keep)
        .transform(null_tokens, columns=LISTING_COLUMNS)
        .transform(strip_html, LISTING_COLUMNS, only_if="strip_markup")
        .transform(add_audit_columns, col("file_name"), run.run_id, run.ingested_at)
        .transform(
            apply_dataset_rules,
            {spec.name: spec.rules for spec in specs},
            LISTING_COLUMNS,
        )
        .drop("file_name", "strip_markup")
    )

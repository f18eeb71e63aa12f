"""Projections that standardise and clean a raw table without shuffling or dropping rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DecimalType, StringType

from rentmill.functions.text import NULL_TOKENS, delete_tags, null_if_token, strip_ends


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so the optimiser does not inline it into downstream filters."""
    return explode(array(expr))


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def map_columns(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using ``headers``, a mapping of target name to source header.

    Headers must match exactly, including case and whitespace. If a header is duplicated, its first
    occurrence is used. Targets whose source is missing are omitted.
    """
    source_columns = rows.columns
    positional_df = rows.toDF(
        *(f"_{position}" for position in range(len(source_columns)))
    )
    matched = {
        target: header for target, header in headers.items() if header in source_columns
    }
    return positional_df.selectExpr(
        *(f"_{source_columns.index(h)}" for h in matched.values())
    ).toDF(*matched)


def pad_missing_columns(rows: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Select the ``targets`` columns in order, adding missing ones as null string columns."""
    existing = set(rows.columns)
    null_string = lit(None).cast("string")
    return rows.select(
        *(named(n) if n in existing else null_string.alias(n) for n in targets)
    )


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, then lowercase and strip the names."""
    return rows.toDF(*(name.replace(" ", "_").lower().strip() for name in rows.columns))


def null_tokens(
    rows: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Replace missing-value placeholders with null, by default in all string columns."""
    target_columns = get_string_columns(rows) if columns is None else columns
    return _transform_columns(rows, target_columns, null_if_token, tuple(tokens))


def strip_html(
    rows: DataFrame, columns: Iterable[str] | None = None, only_if: str | None = None
) -> DataFrame:
    """Remove HTML tags, then trim whitespace, by default in all string columns.

    ``only_if`` names a boolean column; rows in which it is not true keep their tags.
    """
    target_columns = get_string_columns(rows) if columns is None else list(columns)
    return strip_whitespace(
        _transform_columns(rows, target_columns, _delete_tags_if, only_if),
        target_columns,
    )


def strip_whitespace(
    rows: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Trim whitespace, by default in string columns whose name has no leading underscore."""
    if columns is None:
        columns = [
            name for name in get_string_columns(rows) if not name.startswith("_")
        ]
    return _transform_columns(rows, columns, strip_ends)


def add_audit_columns(
    rows: DataFrame,
    source_file: Column | str,
    run_id: str,
    ingested_at: Column | datetime,
) -> DataFrame:
    """Add lineage columns: ingestion timestamp, source file and pipeline run ID."""
    return rows.withColumns(
        {
            "_ingested_at": lit(ingested_at).cast("timestamp"),
            "_source_file": lit(source_file).cast("string"),
            "_pipeline_run_id": lit(run_id).cast("string"),
        }
    )


def decimals_to_doubles(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that dashboards and notebooks expect."""
    decimals = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: named(name).cast("double") for name in decimals})


def _delete_tags_if(text: Column, flag: str | None) -> Column:
    return delete_tags(text, named(flag) if flag else None)


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], change: Callable, *options
) -> DataFrame:
    return rows.withColumns(
        {name: _get_cached_expression(name, change, *options) for name in columns}
    )


@lru_cache(maxsize=1024)
def _get_cached_expression(name: str, change: Callable, *options) -> Column:
    """Build and cache an expression, since each takes many JVM calls and every load reuses it."""
    return change(named(name), *options)

"""Schemas and reader for the input tables, each stored as ``<name>.parquet`` in one directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rentmill.listing import FEED_FIELDS, LISTING_COLUMNS


def _text(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "bronze_rentals": (
        f"row_id bigint, {_text(LISTING_COLUMNS)}, _ingested_at timestamp, _source_file string, "
        "_pipeline_run_id string, _dq_warnings string"
    ),
    "listing_feed": (
        "record_id bigint, dataset string, scraped_at timestamp, received_at timestamp, "
        f"{_text(FEED_FIELDS.values())}, headline string, street_address string, bond string"
    ),
    "listing_files": (
        "file_id bigint, dataset string, file_name string, received_at timestamp, file_bytes binary"
    ),
    "load_runs": (
        "run_id string, dataset string, started_at timestamp, finished_at timestamp, "
        "run_status string, rows_written bigint"
    ),
    "dataset_specs": (
        "dataset string, file_encoding string, field_delimiter string, strip_markup boolean"
    ),
    "column_mappings": "dataset string, target_name string, csv_name string",
    "quality_rules": (
        "rule_id bigint, dataset string, rule_name string, check_type string, target_name string, "
        "threshold bigint, fail_action string"
    ),
}


def resolve_input_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(resolve_input_path(data_dir, name))

"""Audits of incoming CSV files for data that ingestion would reject, ignore, pad or truncate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_values,
    posexplode,
    transform,
    when,
)

from rentmill.functions.text import normalized_name
from rentmill.settings import DatasetSpec, load_specs_from_tables
from rentmill.sources.deliveries import (
    GATE_COLUMNS,
    SplitFiles,
    fields_of,
    header_names,
    open_deliveries,
)
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Warehouse
from rentmill.workspace import materialize_result


def file_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, before any write, that each incoming file is readable and has enough rows."""
    files_df = read_input(spark, data_dir, "listing_files")
    return open_deliveries(files_df, load_specs_from_tables(spark, data_dir)).select(
        *GATE_COLUMNS
    )


def detect_header_drift(files_df: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Return one row per readable file and column name in its header or source mapping.

    ``near_match`` flags an extra and a missing name that differ only in case or whitespace. This
    usually means the source renamed a column and its values are now silently dropped.
    """
    header_name = col("header_name")
    expected_headers = map_values("settings.headers")
    mapping_status = (
        when(array_contains("extra", header_name), "extra")
        .when(array_contains("missing", header_name), "missing")
        .otherwise("mapped")
    )
    near_matches = array_intersect(
        transform("extra", normalized_name), transform("missing", normalized_name)
    )
    return (
        _open_readable_files(files_df, specs)
        .select(
            "file_id", header_names().alias("found"), expected_headers.alias("wanted")
        )
        .withColumn("extra", array_except("found", "wanted"))
        .withColumn("missing", array_except("wanted", "found"))
        .withColumn("confusable", near_matches)
        .withColumn("header_name", explode(array_union("found", "wanted")))
        .withColumns(
            {"normalized_name": normalized_name(header_name), "finding": mapping_status}
        )
        .select(
            "file_id",
            "header_name",
            "normalized_name",
            "finding",
            array_size(F.filter("found", lambda x: x == header_name))
            .cast("bigint")
            .alias("occurrences"),
            (
                (col("finding") != "mapped")
                & array_contains("confusable", col("normalized_name"))
            ).alias("near_match"),
        )
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with its mapping and report mapped, extra and missing columns."""
    files_df = read_input(spark, data_dir, "listing_files")
    return detect_header_drift(files_df, load_specs_from_tables(spark, data_dir))


def ragged_records(split_files: SplitFiles) -> DataFrame:
    """Return records whose field count differs from the header's, with 1-based file positions."""
    return (
        split_files.chunks.withColumn("header_fields", array_size(header_names()))
        .select("*", posexplode("data_records").alias("place", "record"))
        .select(
            "file_id",
            "header_fields",
            (col("skipped") + col("place") + 1).alias("record_number"),
            array_size(fields_of(col("record"))).alias("record_fields"),
            "record",
        )
        .where(col("record_fields") != col("header_fields"))
    )


def audit_field_counts(
    files_df: DataFrame, specs: Sequence[DatasetSpec], warehouse: Warehouse
) -> DataFrame:
    """Write ``ragged_records`` and count well-formed, short and long records per readable file."""
    split_files = SplitFiles.of(files_df, specs)
    ragged_df = warehouse.materialize(
        ragged_records(split_files), "quality", "ragged_records"
    )
    is_short = col("record_fields") < col("header_fields")
    counts_df = ragged_df.groupBy("file_id").agg(
        count_if(is_short).alias("short_records"),
        count_if(~is_short).alias("long_records"),
    )
    n_short, n_long = (
        coalesce(name, lit(0)) for name in ("short_records", "long_records")
    )
    return (
        split_files.files.where(isnotnull("data_rows"))
        .join(counts_df, "file_id", "left")
        .select(
            "file_id",
            array_size(header_names()).cast("bigint").alias("header_fields"),
            (col("data_rows") - n_short - n_long).alias("whole_records"),
            n_short.alias("short_records"),
            n_long.alias("long_records"),
        )
    )


def csv_shape_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the records that ingestion would pad or truncate, and count them per file."""
    files_df = read_input(spark, data_dir, "listing_files")
    specs = load_specs_from_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return materialize_result(
        spark, lambda: audit_field_counts(files_df, specs, warehouse)
    )


def _open_readable_files(
    files_df: DataFrame, specs: Sequence[DatasetSpec]
) -> DataFrame:
    return open_deliveries(files_df, specs).where(col("data_rows").isNotNull())

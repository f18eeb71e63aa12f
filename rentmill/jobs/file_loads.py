"""Load CSV files into Bronze, from one source's files on disk or from all sources' deliveries."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from rentmill.concurrency import run_concurrently
from rentmill.jobs import loading
from rentmill.listing import LISTING_COLUMNS
from rentmill.operators.bounded import collect_bounded
from rentmill.plans.bronze import bronze_rows, deliveries_to_bronze
from rentmill.quality.rules import build_dataset_violation_flags
from rentmill.settings import (
    MAX_SETTINGS_ROWS,
    DatasetSpec,
    Run,
    resolve_run,
    load_specs_from_tables,
)
from rentmill.sources.csv_files import open_csv
from rentmill.sources.database import Database, jdbc_export
from rentmill.sources.deliveries import GATE_COLUMNS, SplitFiles, missing_headers
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Batch, Table, Warehouse
from rentmill.workspace import releasing_snapshots

log = logging.getLogger(__name__)


def bronze_ingest(
    spark: SparkSession,
    spec: DatasetSpec,
    path: str,
    target: Warehouse | Database,
    run: Run,
) -> None:
    """Load a source's CSV file, or directory of files, into its configured table.

    Each file is mapped by its own header, and missing configured columns are logged. A malformed
    file fails the load before anything is written.
    """
    with releasing_snapshots(spark):
        files = open_csv(spark, path, spec.encoding, spec.delimiter, spec.strict)
        for header, file_name in files.headers.items():
            if missing := sorted(set(spec.headers.values()) - set(header)):
                log.warning(
                    "Files like %s lack the configured columns %s.", file_name, missing
                )
        raw_df = files.rows(col("file_name").alias("_file"))
        passthrough = {"_file": "_file"}
        df = bronze_rows(
            raw_df, spec, col("_file"), run.run_id, run.ingested_at, passthrough
        )
        df = df.drop("_file")
        if isinstance(target, Database):
            table_name = f"{spec.bronze_schema}.{spec.bronze_table}"
            jdbc_export(
                loading.validate_batch(df, spec), target, table_name, spec.load_strategy
            )
        else:
            loading.load_batch(df, spec, get_common_target(target, [spec]), run.run_id)


def get_common_target(warehouse: Warehouse, specs: Sequence[DatasetSpec]) -> Table:
    """Return the Bronze target table shared by all sources."""
    return warehouse.table(
        _get_common_setting(specs, "bronze_schema"),
        _get_common_setting(specs, "bronze_table"),
    )


def store_deliveries(
    split: SplitFiles,
    specs: Sequence[DatasetSpec],
    run: Run,
    write_fn: Callable[[DataFrame], int],
) -> None:
    """Write the files' Bronze rows with ``write_fn``; log missing columns and a load summary."""
    missing_df = (
        split.files.select(
            "dataset", "file_name", explode(missing_headers()).alias("header")
        )
        .groupBy("dataset", "header")
        .agg(count("*"), F.min("file_name"))
    )
    violations = build_dataset_violation_flags(
        {spec.name: spec.rules for spec in specs}, LISTING_COLUMNS
    )
    summary = Observation()
    df = deliveries_to_bronze(split.chunks, specs, run)
    missing_columns, rows_written = run_concurrently(
        df.sparkSession,
        [
            partial(
                collect_bounded, missing_df, MAX_SETTINGS_ROWS, "configured columns"
            ),
            partial(
                write_fn,
                df.observe(summary, *loading.load_summary_aggregates(violations)),
            ),
        ],
    )
    for row in sorted(missing_columns):
        log.warning("%s lacks the configured column %r in %d files, such as %s.", *row)
    counts = summary.get.values() if rows_written else (0, 0, "")
    loading.log_summary(f"Files of run {run.run_id}", *counts)


def ingest_deliveries(
    files_df: DataFrame, specs: Sequence[DatasetSpec], warehouse: Warehouse, run: Run
) -> Table:
    """Ingest all loadable files once per run and record the rest in ``rejected_files``.

    All sources must share the same Bronze table and load strategy.
    """
    table = get_common_target(warehouse, specs)
    batch = Batch(run.run_id)
    loader = loading.get_loader(_get_common_setting(specs, "load_strategy"))
    if loading.is_already_loaded(table, batch):
        return table
    with releasing_snapshots(warehouse.spark):
        split = SplitFiles.of(files_df, specs)
        rejected_df = split.files.where(~col("loadable")).select(*GATE_COLUMNS)
        if num_rejected := warehouse.table("quality", "rejected_files").replace(
            rejected_df
        ):
            log.warning("Rejected %d files. See quality.rejected_files.", num_rejected)
        loadable_files = SplitFiles(split.chunks.where("loadable"))
        store_deliveries(
            loadable_files, specs, run, partial(loader, table=table, batch=batch)
        )
    return table


def bronze_ingest_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Parse each source's delivered files using its spec and load the records into Bronze."""
    files_df = read_input(spark, data_dir, "listing_files")
    specs = load_specs_from_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return ingest_deliveries(
        files_df, specs, warehouse, resolve_run(warehouse_dir, run)
    ).read()


def _get_common_setting(specs: Sequence[DatasetSpec], setting: str) -> str:
    values = {getattr(spec, setting) for spec in specs} or {
        getattr(DatasetSpec, setting)
    }
    if len(values) > 1:
        raise ValueError(
            f"Sources that load together need one {setting}, not {sorted(values)}."
        )
    return values.pop()

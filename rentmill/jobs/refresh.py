"""End-to-end daily pipeline: delivered files to Bronze, Silver, Gold and the data test report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmill.jobs.build import (
    build_warehouse,
    read_formatted_model,
    read_stored_models,
)
from rentmill.jobs.file_loads import ingest_deliveries
from rentmill.jobs.loading import REQUIRED_COLUMNS
from rentmill.listing import AUDIT_COLUMNS
from rentmill.operators.bounded import collect_bounded
from rentmill.plans.layout import GOLD_MODELS, SILVER_MODEL, SUBURB_MODEL
from rentmill.quality.checks import check_contract, enforce_checks
from rentmill.quality.suite import DECLARED_TESTS, DataTest, run_data_tests
from rentmill.settings import DatasetSpec, Run, resolve_run, load_specs_from_tables
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_warehouse(
    warehouse: Warehouse, tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Run the data tests on the warehouse tables, save the report and log any failures."""
    results_df = run_data_tests(read_stored_models(warehouse), tests)
    report_df = warehouse.materialize(results_df, "quality", "test_results")
    for failure in collect_bounded(
        report_df.where(col("status") == "fail"), len(tests), "tests"
    ):
        log.warning("Data test failed: %s", failure.asDict())
    return report_df


def refresh(
    files_df: DataFrame, specs: Sequence[DatasetSpec], warehouse: Warehouse, run: Run
) -> DataFrame:
    """Ingest delivered files using their load strategy, rebuild Silver and Gold, and test them.

    Test failures do not remove any data. Raises if a stage's output is empty or missing columns.
    Restarting with the same run ID skips completed stages.
    """
    bronze = ingest_deliveries(files_df, specs, warehouse, run)
    enforce_checks(
        {"Bronze": check_contract(bronze.read(), REQUIRED_COLUMNS, AUDIT_COLUMNS)}
    )
    build_warehouse(bronze, warehouse, run.run_id)
    model_dfs = read_stored_models(warehouse)
    models = (SILVER_MODEL, *GOLD_MODELS)
    enforce_checks(
        {m.name: check_contract(model_dfs[m.name], m.required_columns) for m in models}
    )
    return audit_warehouse(warehouse)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Run the full pipeline and data tests on the delivered files, and return the suburb table."""
    run = resolve_run(warehouse_dir, run)
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = read_input(spark, data_dir, "listing_files")
    refresh(files_df, load_specs_from_tables(spark, data_dir), warehouse, run)
    return read_formatted_model(SUBURB_MODEL, warehouse)

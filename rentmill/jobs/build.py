"""Jobs that rebuild the Silver and Gold tables, individually or together."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from rentmill.concurrency import run_concurrently
from rentmill.jobs.loading import is_already_loaded
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.ranking import sort_rows
from rentmill.plans.layout import (
    GOLD_MODELS,
    PROPERTY_TYPE_MODEL,
    SILVER_MODEL,
    STATE_MODEL,
    SUBURB_MODEL,
    Model,
)
from rentmill.plans.silver import read_silver
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Batch, Table, Warehouse


def build_model(
    model: Model, source: Table, warehouse: Warehouse, run_id: str
) -> Table:
    """Overwrite a model's table, unless this run already built it from the same source version."""
    table = model.table(warehouse)
    batch = Batch(run_id, source.version().number)
    if not is_already_loaded(table, batch):
        model.rebuild(source.read(), warehouse, batch)
    return table


def build_warehouse(
    bronze: Table,
    warehouse: Warehouse,
    run_id: str,
    gold_models: Sequence[Model] = GOLD_MODELS,
) -> None:
    """Build Silver, then build the Gold tables concurrently from the stored Silver table.

    A model that fails keeps its previous table and does not stop the others; its error is raised
    at the end. Rerunning with the same ``run_id`` builds only the remaining tables.
    """
    silver = build_model(SILVER_MODEL, bronze, warehouse, run_id)
    builds = [
        partial(build_model, model, silver, warehouse, run_id) for model in gold_models
    ]
    run_concurrently(warehouse.spark, builds)


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the stored Silver and Gold tables, keyed by name."""
    return {
        model.name: model.table(warehouse).read()
        for model in (SILVER_MODEL, *GOLD_MODELS)
    }


def build_report(warehouse: Warehouse) -> DataFrame:
    """Report the row count, listing count and latest ingestion time of each stored table."""

    def summarize_model(model: Model) -> DataFrame:
        is_silver = model is SILVER_MODEL
        listing_count = (
            count("*") if is_silver else coalesce(F.sum("total_listings"), lit(0))
        )
        df = model.table(warehouse).read()
        return df.agg(
            lit(model.layer).alias("layer"),
            lit(model.name).alias("table_name"),
            count("*").alias("stored_rows"),
            listing_count.alias("listings"),
            F.max("_ingested_at" if is_silver else "last_ingested_at").alias(
                "last_ingested_at"
            ),
        )

    return reduce(DataFrame.union, map(summarize_model, (SILVER_MODEL, *GOLD_MODELS)))


def read_formatted_model(model: Model, warehouse: Warehouse) -> DataFrame:
    """Read a model's table in presentation order, with decimals cast to doubles."""
    df = decimals_to_doubles(model.table(warehouse).read())
    return sort_rows(df, *model.presentation_order) if model.presentation_order else df


def silver_rentals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver: rent, tier, canonical names, room counts, date and validity flags."""
    return _rebuild(
        SILVER_MODEL, read_input(spark, data_dir, "bronze_rentals"), warehouse_dir
    )


def gold_suburb_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the suburb table: rents, property mix, tier shares, market signal and rank."""
    return _rebuild(SUBURB_MODEL, read_silver(spark, data_dir), warehouse_dir)


def gold_property_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of rent, size, market share and rank by property type and state."""
    return _rebuild(PROPERTY_TYPE_MODEL, read_silver(spark, data_dir), warehouse_dir)


def gold_state_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the national overview: supply, rents, affordability, rank and share by state."""
    return _rebuild(STATE_MODEL, read_silver(spark, data_dir), warehouse_dir)


def _rebuild(model: Model, source: DataFrame, warehouse_dir: str | None) -> DataFrame:
    warehouse = Warehouse(source.sparkSession, warehouse_dir)
    model.rebuild(source, warehouse)
    return read_formatted_model(model, warehouse)

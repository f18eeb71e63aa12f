"""Streaming rent analytics: live suburb signals, price changes and outlier alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from rentmill.functions.aggregates import min_max
from rentmill.functions.labels import MODERATE_DEMAND_LISTINGS
from rentmill.listing import SUBURB
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.filters import filter_filled, filter_not_null
from rentmill.operators.grouping import get_latest_rows
from rentmill.operators.joins import join_on
from rentmill.operators.sequences import with_previous
from rentmill.plans.gold import aggregate_market_signal, build_headline_aggregates
from rentmill.plans.layout import SUBURB_MODEL
from rentmill.plans.silver import filter_priced, read_silver
from rentmill.sources.warehouse import Batch, Table, Warehouse
from rentmill.streaming.feed import arrivals_to_silver, replay
from rentmill.streaming.sinks import KeyedTable, write_batches

OBSERVATION_COLUMNS = ("record_id", "source_url", "scraped_at", "new_rent")


def suburb_signal_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of running aggregates and market signals per suburb."""
    return KeyedTable(warehouse.table("gold", "live_suburb_signals"), SUBURB)


def track_suburb_signals(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the suburbs updated by each micro-batch. State is a few aggregates per suburb."""
    signals = suburb_signal_table(warehouse)
    aggregates_df = (
        filter_priced(arrivals_to_silver(feed))
        .groupBy(*SUBURB)
        .agg(
            *build_headline_aggregates(),
            *min_max("weekly_rent"),
            aggregate_market_signal(),
            F.max("_ingested_at").alias("last_received_at"),
        )
    )
    return write_batches(aggregates_df, signals.table, signals.upsert, "update")


def stream_suburb_signals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep each suburb's listing count, rents and market signal up to date as records arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, track_suburb_signals, warehouse)
    return decimals_to_doubles(suburb_signal_table(warehouse).read())


def observation_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of rent observations, each with the listing's previous rent."""
    table = warehouse.table("silver", "rent_observations")
    return KeyedTable(table, ["record_id"], bucket_by="source_url")


def track_rents(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert rents into each listing's history in event-time order, however late they arrive.

    Each micro-batch writes its new records and their immediate successors, which corrects earlier
    results after a late arrival. History is kept in the table rather than in streaming state, where
    the value for a placeholder URL would grow without bound.
    """
    observations = observation_table(warehouse)
    incoming_df = (
        filter_priced(arrivals_to_silver(feed))
        .transform(filter_filled, "source_url")
        .transform(filter_not_null, "scraped_at")
        .withColumnRenamed("weekly_rent", "new_rent")
        .select(*OBSERVATION_COLUMNS)
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        combined_df = batch_df.withColumn("is_new", lit(True))
        if observations.table.exists():
            history_df = _get_adjacent_history(
                observations.offered_near(batch_df), batch_df
            )
            combined_df = combined_df.union(
                history_df.select(*OBSERVATION_COLUMNS, lit(False))
            )
        deduplicated_df = combined_df.groupBy(*OBSERVATION_COLUMNS).agg(
            bool_and("is_new").alias("is_new")
        )
        updates_df = with_previous(
            deduplicated_df,
            "source_url",
            "scraped_at",
            "record_id",
            ["new_rent", "is_new"],
        ).where(col("is_new") | col("previous.is_new"))
        old_rent = col("previous.new_rent").alias("old_rent")
        observations.upsert(updates_df.select(*OBSERVATION_COLUMNS, old_rent), batch)

    return write_batches(incoming_df, observations.table, upsert_batch)


def _get_adjacent_history(history_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored records that may be adjacent in event time to a record in ``batch``.

    Of the records before a URL's earliest new record, only the latest matters. A hot key's long
    history is therefore reduced to one row per task instead of being sorted again.
    """
    earliest_df = batch.groupBy("source_url").agg(F.min("scraped_at").alias("since"))
    recent_id = when(col("scraped_at") >= col("since"), col("record_id")).alias(
        "recent_id"
    )
    matched_df = join_on(history_df, earliest_df, ["source_url"]).select(
        *OBSERVATION_COLUMNS, recent_id
    )
    return get_latest_rows(
        matched_df, ["source_url", "recent_id"], ["scraped_at", "record_id"]
    )


def filter_price_changes(observations_df: DataFrame) -> DataFrame:
    """Return the observations whose rent changed, labeled ``rise`` or ``cut``."""
    old_rent = col("old_rent")
    new_rent = col("new_rent")
    direction = when(new_rent > old_rent, "rise").otherwise("cut").alias("direction")
    changes_df = observations_df.where(new_rent != old_rent)
    return changes_df.select(
        "record_id", "source_url", "scraped_at", old_rent, new_rent, direction
    )


def stream_price_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect changes in each listing's asking rent, handling out-of-order records."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, track_rents, warehouse)
    return decimals_to_doubles(
        filter_price_changes(observation_table(warehouse).read())
    )


def alert_table(warehouse: Warehouse) -> Table:
    """Return the table of records whose rent is an outlier for their suburb."""
    return warehouse.table("quality", "rent_alerts")


def raise_rent_alerts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append one alert per record whose rent is below half or above twice its suburb's median.

    Only suburbs with at least moderate demand serve as benchmarks. Deduplication runs after the
    filter, so the state holds only the IDs of alerts rather than those of the whole feed.
    """
    suburbs_df = SUBURB_MODEL.table(warehouse).read()
    alerts = alert_table(warehouse)
    rent = col("weekly_rent")
    median = col("median_weekly_rent")
    benchmarks_df = suburbs_df.where(col("total_listings") >= MODERATE_DEMAND_LISTINGS)
    direction = when(rent * 2 < median, "low").when(rent > median * 2, "high")
    outliers_df = (
        filter_priced(arrivals_to_silver(feed))
        .join(benchmarks_df.select(*SUBURB, median), list(SUBURB))
        .select("record_id", *SUBURB, rent, median, direction.alias("direction"))
        .transform(filter_not_null, "direction")
        .dropDuplicates(["record_id"])
    )
    return write_batches(outliers_df, alerts)


def stream_rent_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Alert on incoming rents that are far from the median in the stored suburb table."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not SUBURB_MODEL.table(warehouse).exists():
        SUBURB_MODEL.rebuild(read_silver(spark, data_dir), warehouse)
    replay(data_dir, raise_rent_alerts, warehouse)
    return decimals_to_doubles(alert_table(warehouse).read())

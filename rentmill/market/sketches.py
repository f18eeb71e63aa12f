"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from rentmill.functions.calendar import utc_month
from rentmill.operators.filters import filter_filled
from rentmill.operators.grouping import count_by_group
from rentmill.plans.silver import read_priced, read_silver
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Warehouse

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog with 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

FREQUENCY_BUCKETS = 4096
PROFILED_COLUMNS = ("source_url", "description_raw", "locality", "agency_name")


def compute_approx_quantiles(priced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute approximate rent percentiles per group. Each result is an observed rent."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    rents = percentile_approx(
        col("weekly_rent").cast("double"), fractions, QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "rents")
    return (
        priced_df.groupBy(*keys)
        .agg(count("*").alias("listings"), rents.alias("rents"))
        .select(
            *keys,
            "listings",
            explode(percentile_map).alias("percent_point", "approx_rent")
        )
        .select(*keys, "percent_point", "listings", "approx_rent")
    )


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rent quantiles per state and property type in a single aggregation."""
    return compute_approx_quantiles(
        read_priced(spark, data_dir), ["state", "property_type"]
    )


def listing_sketches(silver_df: DataFrame) -> DataFrame:
    """Count rows and build a mergeable HyperLogLog sketch of listing URLs per state and month."""
    return (
        filter_filled(silver_df, "source_url")
        .groupBy("state", utc_month(col("_ingested_at")).alias("load_month"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("source_url", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct listing counts without rescanning the listings."""
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("state").orderBy("load_month")
    )
    return sketches.select(
        "state",
        "load_month",
        "sightings",
        hll_sketch_estimate("sketch").alias("approx_listings"),
        hll_sketch_estimate(cumulative).alias("approx_listings_to_date"),
    )


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct listings per state from materialized sketches."""
    sketches = listing_sketches(read_silver(spark, data_dir))
    materialized = Warehouse(spark, warehouse_dir).materialize(
        sketches, "gold", "listing_sketches"
    )
    return estimate_distinct_listings(materialized)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 250
) -> DataFrame:
    """Count each column's non-empty values that occur in at least ``1 / inverse_support`` of rows.

    The first pass counts hash buckets instead of values. A frequent value always hashes to a
    frequent bucket, and a column has at most ``inverse_support`` such buckets, so the second pass
    counts only the few values in those buckets. There are no false negatives.
    """
    values = df.unpivot([], list(columns), "column_name", "frequent_value").withColumn(
        "bucket", pmod(xxhash64("frequent_value"), lit(FREQUENCY_BUCKETS))
    )
    is_frequent = col("approx_rows") * inverse_support >= col("all_rows")
    frequent_buckets = (
        count_by_group(values, ["column_name", "bucket"], "approx_rows")
        .withColumn(
            "all_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
        .where(is_frequent)
        .drop("approx_rows")
    )
    candidates = filter_filled(values, "frequent_value").join(
        broadcast(frequent_buckets), ["column_name", "bucket"]
    )
    counts = count_by_group(
        candidates, ["column_name", "frequent_value", "all_rows"], "approx_rows"
    )
    return counts.where(is_frequent).drop("all_rows")


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder URLs, boilerplate descriptions and dominant suburbs or agencies."""
    return find_heavy_hitters(
        read_input(spark, data_dir, "bronze_rentals"), PROFILED_COLUMNS
    )

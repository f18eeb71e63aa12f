"""Suburb market segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    stddev_pop,
)

from rentmill.functions.labels import LOW_DEMAND_LISTINGS
from rentmill.listing import SUBURB
from rentmill.operators.bounded import collect_bounded, create_small_dataframe
from rentmill.operators.columns import decimals_to_doubles
from rentmill.plans.gold import compute_suburb_measures
from rentmill.plans.silver import read_silver
from rentmill.sources.warehouse import Warehouse
from rentmill.workspace import snapshot_with_metrics

NUM_SEGMENTS = 6
SEEDS = range(7, 27)
_OUTPUT_COLUMNS = (*SUBURB, "total_listings", "median_weekly_rent")


def build_market_features() -> dict[str, Column]:
    """Return the clustering features: price level, market size, and budget and luxury shares."""
    return {
        "price_level": log1p("median_weekly_rent"),
        "market_size": log("total_listings"),
        "budget_share": col("pct_budget"),
        "luxury_share": col("pct_luxury"),
    }


def segment_suburbs(
    suburbs: DataFrame, warehouse: Warehouse, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each suburb with enough listings to a segment, numbered by price (1 is cheapest).

    Features are standardised first. Cluster centres are written to ``gold/segment_centres``.
    """
    features = build_market_features()
    eligible_suburbs = decimals_to_doubles(
        suburbs.where(col("total_listings") >= LOW_DEMAND_LISTINGS)
    )
    features_df, metrics = snapshot_with_metrics(
        eligible_suburbs.withColumns(features).select(*_OUTPUT_COLUMNS, *features),
        suburbs=count("*"),
        **{f"{name}_mean": avg(name) for name in features},
        **{f"{name}_spread": stddev_pop(name) for name in features},
    )
    if not metrics["suburbs"]:
        return features_df.select(
            *_OUTPUT_COLUMNS, lit(None).cast("int").alias("segment")
        )

    def standardise(name: str) -> Column:
        stddev = metrics[f"{name}_spread"]
        return (
            (col(name) - metrics[f"{name}_mean"]) / stddev
            if stddev > 1e-12
            else lit(0.0)
        )

    features_df = features_df.withColumn(
        "features", array_to_vector(array(*map(standardise, features)))
    )
    model, centres = _fit_kmeans(features_df, num_segments)
    clusters_by_price = sorted(centres, key=centres.get)
    centres_df = create_small_dataframe(
        suburbs.sparkSession,
        (
            (segment_id, *centres[cluster])
            for segment_id, cluster in enumerate(clusters_by_price, 1)
        ),
        ", ".join(["segment int", *(f"{name} double" for name in features)]),
    )
    warehouse.table("gold", "segment_centres").replace(centres_df)
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *_OUTPUT_COLUMNS, segment.alias("segment")
    )


def suburb_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster suburbs into six market segments, complementing the threshold-based market signal."""
    suburbs = compute_suburb_measures(read_silver(spark, data_dir))
    return segment_suburbs(suburbs, Warehouse(spark, warehouse_dir))


def _fit_kmeans(
    features_df: DataFrame, num_segments: int
) -> tuple[KMeansModel, dict[int, list[float]]]:
    """Fit k-means and return the model and each cluster's mean feature vector.

    Retries with the next seed if a cluster is empty and there are distinct points left to fill it.
    """
    for seed in SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=4, maxIter=300, tol=1e-3
        ).fit(features_df)
        means = (
            model.transform(features_df)
            .groupBy("prediction")
            .agg(Summarizer.mean(features_df.features))
        )
        centres = collect_bounded(means, num_segments, "centres")
        if (
            len(centres) == num_segments
            or len(centres) == features_df.select("features").distinct().count()
        ):
            break
    return model, {cluster: mean.toArray().tolist() for cluster, mean in centres}

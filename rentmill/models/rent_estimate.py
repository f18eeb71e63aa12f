"""Fair weekly rent estimates from location, size, amenities and description text.

Fits a ridge regression on log rent. Every attribute, amenity and word is hashed into a fixed number
of features, so the model size is independent of the data volume and no token is dropped.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    stddev_pop,
    upper,
    when,
)

from rentmill.history.current import read_current_priced
from rentmill.models import training
from rentmill.sources.warehouse import Warehouse
from rentmill.workspace import snapshot_with_metrics, releasing_snapshots

ATTRIBUTES = (
    "state",
    "locality",
    "property_type",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
)
NUM_HASH_FEATURES = 1 << 17

# Ridge penalty: shrinks a word's coefficient towards 0 as if this many extra listings showed no
# effect. Attribute tokens are repeated, which divides their penalty by the squared repeat count, so
# a few listings are enough to estimate an agency's effect.
TOKEN_PENALTY = 60.0
ATTRIBUTE_REPEATS = 3

# Training stops when the relative decrease in loss is below the tolerance. Reaching the iteration
# limit raises an error.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

# Clip log rents at this many standard deviations from the mean to limit the effect of sale prices.
LABEL_SIGMAS = 3


def estimate_rents(
    listings: DataFrame, cutoff: datetime, warehouse: Warehouse
) -> DataFrame:
    """Train on listings last seen before ``cutoff`` and estimate the rent of the rest.

    The model, estimates and error metrics are written to ``warehouse``.
    """
    attribute_tokens = [
        training.build_attribute_tokens(*ATTRIBUTES, "agency")
    ] * ATTRIBUTE_REPEATS
    tokenised = listings.withColumn("agency", upper("agency_name")).select(
        "source_url",
        col("weekly_rent").cast("double"),
        when(training.ingested_before(cutoff), log("weekly_rent")).alias("label"),
        concat(
            *attribute_tokens,
            training.build_amenity_tokens(),
            training.build_word_tokens(),
        ).alias("tokens"),
    )
    with releasing_snapshots(warehouse.spark):
        examples, label_stats = snapshot_with_metrics(
            tokenised,
            rows=count("label"),
            mean=avg("label"),
            spread=stddev_pop("label"),
        )
        inference_df = examples.where(isnull("label"))
        if label_stats["rows"]:
            model = _fit(examples.where(isnotnull("label")), **label_stats)
            training.save_model(model, warehouse, "rent_estimate")
            scored = score_rents(inference_df, warehouse)
        else:
            scored = inference_df.withColumn("estimated_rent", lit(None).cast("double"))
        estimates = warehouse.materialize(
            scored.select("source_url", "weekly_rent", "estimated_rent"),
            "gold",
            "rent_estimates",
        )
    training.report_model_metrics(
        _compute_error_metrics(estimates, label_stats["mean"]),
        warehouse,
        "rent_estimate",
    )
    return estimates


def score_rents(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``estimated_rent`` by applying the saved model to the ``tokens`` column."""
    scored = training.load_model(warehouse, "rent_estimate").transform(examples)
    return scored.withColumn("estimated_rent", exp("prediction")).drop(
        "features", "prediction"
    )


def rent_estimate_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on earlier listings and estimate a fair weekly rent for later ones."""
    columns = (*ATTRIBUTES, "agency_name", "amenities", "description")
    listings = read_current_priced(spark, data_dir, *columns)
    return estimate_rents(listings, cutoff, Warehouse(spark, warehouse_dir))


def _fit(examples: DataFrame, rows: int, mean: float, spread: float) -> PipelineModel:
    low, high = (lit(mean + sign * LABEL_SIGMAS * spread) for sign in (-1, 1))
    clipped = examples.withColumn("label", least(greatest("label", low), high))
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    # Spark averages the loss over rows and divides the penalty by the label standard deviation.
    regression = LinearRegression(
        regParam=TOKEN_PENALTY * spread / rows,
        standardization=False,
        solver="l-bfgs",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(hashing_tf.transform(clipped))
    if regression.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The rent model has not converged after {MAX_ITERATIONS} steps."
        )
    return PipelineModel([hashing_tf, regression])


def _compute_error_metrics(
    estimates: DataFrame, mean_log_rent: float | None
) -> DataFrame:
    actual = log("weekly_rent")
    errors = {
        "median_log_error": log("estimated_rent") - actual,
        "median_log_error_of_constant": lit(mean_log_rent) - actual,
    }
    return estimates.agg(
        count("*").alias("listings"),
        *(
            percentile_approx(F.abs(error), 0.5).alias(name)
            for name, error in errors.items()
        ),
    )

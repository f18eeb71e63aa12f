"""Naive Bayes classifiers that impute a missing price tier or property type, trained in one pass.

A model is a table with one row per observed token, and it covers every label, however rare. Counts
are sparse: a row only holds the labels that its token occurred with. Dense per-label scores are
computed in the stage that aggregates them, so they are never stored or shuffled.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    log,
    map_from_entries,
    struct,
    when,
    zip_with,
)

from rentmill.functions.text import is_filled
from rentmill.history.current import read_current
from rentmill.models import training
from rentmill.operators.bounded import collect_bounded
from rentmill.operators.filters import filter_filled, filter_not_null
from rentmill.operators.grouping import count_by_group
from rentmill.sources.warehouse import Warehouse
from rentmill.workspace import snapshot_with_metrics, releasing_snapshots, snapshot

ROOM_COLUMNS = ("bedrooms", "bathrooms", "parking_spaces")

# Exceeding this many labels raises an error: such a column is free text, not categorical.
MAX_CLASSES = 10_000

# Class-neutral pseudo-count added to each token. It shrinks the effect of rare tokens, such as a
# street name seen twice, so no minimum frequency filter is needed.
TOKEN_SMOOTHING = 30.0
# Pseudo-count added to each class, following the overall token distribution. It keeps a rare class
# from being ruled out by common words that its few listings happen to lack.
CLASS_SMOOTHING = 1000.0

# Appended to every listing. Its model row also stores the class priors and metadata.
BIAS_TOKEN = "@listing"

# Scores of the most frequent tokens are broadcast, up to these limits. The rest use a regular join.
MAX_BROADCAST_TOKENS = 50_000
MAX_BROADCAST_VALUES = 1_000_000
# Number of classes aggregated per batch, with one column per class.
CLASS_BATCH_SIZE = 32


@dataclass(frozen=True)
class Classifier:
    """Predicts ``actual`` from ``tokens``. If ``balanced``, class priors are uniform."""

    name: str
    actual: Column
    tokens: Column
    balanced: bool = False

    def run(
        self, listings: DataFrame, cutoff: datetime, warehouse: Warehouse
    ) -> DataFrame:
        """Train on labelled listings last seen before ``cutoff`` and predict the rest.

        The model, predictions and accuracy metrics are written to ``warehouse``.
        """
        is_training_row = self.actual.isNotNull() & training.ingested_before(cutoff)
        tokenised = listings.select(
            "source_url",
            self.actual.alias("actual"),
            is_training_row.alias("teaches"),
            array_append(self.tokens, BIAS_TOKEN).alias("tokens"),
        )
        with releasing_snapshots(warehouse.spark):
            examples, metrics = snapshot_with_metrics(
                tokenised, rows=count_if("teaches")
            )
            inference_df = examples.where(~col("teaches")).drop("teaches")
            if metrics["rows"]:
                model = self._fit(examples.where("teaches"))
                scored = classify(
                    inference_df, warehouse.materialize(model, "models", self.name)
                )
            else:
                scored = inference_df.drop("tokens").withColumn(
                    "predicted", lit(None).cast("string")
                )
            predictions = warehouse.materialize(scored, "gold", self.name)
        training.report_model_metrics(accuracy(predictions), warehouse, self.name)
        return predictions

    def _fit(self, examples: DataFrame) -> DataFrame:
        """Count each token overall (``uses``) and ``by_class``, with class totals (``volumes``)."""
        is_prior = col("token") == BIAS_TOKEN
        exploded_tokens = examples.select("actual", explode("tokens").alias("token"))
        counts = snapshot(count_by_group(exploded_tokens, ["token", "actual"], "uses"))
        class_totals = counts.groupBy("actual").agg(F.sum("uses"))
        class_totals = dict(
            sorted(collect_bounded(class_totals, MAX_CLASSES, "classes"))
        )
        counts_by_class = map_from_entries(collect_list(struct("actual", "uses")))
        return counts.groupBy("token").agg(
            counts_by_class.alias("by_class"),
            F.sum("uses").alias("uses"),
            when(is_prior, lit(list(class_totals))).alias("classes"),
            when(is_prior, lit(list(class_totals.values()))).alias("volumes"),
            when(is_prior, self.balanced).alias("balanced"),
        )


def classify(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``predicted``. Rows must be distinct and include ``BIAS_TOKEN``."""
    keys = examples.drop("tokens").columns
    is_prior = col("token") == BIAS_TOKEN
    prior = model.where(is_prior).first()
    classes = lit(prior.classes)
    log_ratios = _compute_log_ratios(prior.classes, prior.volumes)
    log_priors = [
        math.log(1 if prior.balanced else prior.by_class[c]) for c in prior.classes
    ]

    broadcast_limit = min(
        MAX_BROADCAST_TOKENS, MAX_BROADCAST_VALUES // len(prior.classes)
    )
    frequent_tokens = model.orderBy(~is_prior, desc("uses"), "token").limit(
        broadcast_limit
    )
    class_scores = when(is_prior, lit(log_priors)).otherwise(log_ratios)
    frequent_tokens = broadcast(
        snapshot(frequent_tokens.select("token", class_scores.alias("common")))
    )
    rare_tokens = (
        examples.select(*keys, explode("tokens").alias("token"))
        .join(frequent_tokens, "token", "left_anti")
        .join(model, "token")
        .select(*keys, "uses", "by_class")
    )
    token_scores = (
        examples.unionByName(rare_tokens, allowMissingColumns=True)
        .repartition(*keys)
        .withColumn("rare", when(isnotnull("uses"), log_ratios))
        .select(*keys, "rare", explode_outer("tokens").alias("token"))
        .join(frequent_tokens, "token", "left")
        .select(*keys, coalesce("common", "rare").alias("evidence"))
    )
    best_classes = _select_best_class(token_scores, keys, len(prior.classes))
    return best_classes.select(*keys, get(classes, col("best")).alias("predicted"))


def _compute_log_ratios(classes: list[str], class_totals: list[int]) -> Column:
    """Return a token's smoothed log ratio of observed to expected count for each class."""
    total = sum(class_totals)

    def log_ratio(label: Column, class_share: Column) -> Column:
        observed = coalesce(col("by_class")[label], lit(0))
        smoothing = (
            TOKEN_SMOOTHING * class_share + CLASS_SMOOTHING * col("uses") / total
        )
        return log((observed + smoothing) / (col("uses") * class_share + smoothing))

    return zip_with(
        lit(classes), lit([count / total for count in class_totals]), log_ratio
    )


def _select_best_class(
    token_scores: DataFrame, keys: list[str], num_classes: int
) -> DataFrame:
    """Return the argmax of each group's summed ``evidence`` as ``best``; ties go to the first."""
    offsets = range(min(num_classes, CLASS_BATCH_SIZE))
    batch_start = col("first")
    batch_scores = array(
        *(F.sum(get("evidence", batch_start + offset)) for offset in offsets)
    )
    class_index = (
        batch_start + array_position("odds", array_max("odds")).cast("int") - 1
    )
    sort_key = struct((-array_max("odds")).alias("lead"), class_index.alias("position"))
    return (
        token_scores.withColumn(
            "first", explode(lit(list(range(0, num_classes, len(offsets)))))
        )
        .groupBy(*keys, "first")
        .agg(batch_scores.alias("odds"))
        .groupBy(*keys)
        .agg(F.min(sort_key)["position"].alias("best"))
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute overall accuracy, balanced accuracy and the majority-class baseline."""
    listings = col("listings")
    correct = col("correct")
    return (
        filter_not_null(predictions, "actual")
        .groupBy("actual")
        .agg(
            F.count("*").alias("listings"),
            count_if(col("predicted") == col("actual")).alias("correct"),
        )
        .agg(
            F.sum(listings).alias("checked_listings"),
            (F.sum(correct) / F.sum(listings)).alias("accuracy"),
            avg(correct / listings).alias("balanced_accuracy"),
            (F.max(listings) / F.sum(listings)).alias("accuracy_of_constant"),
        )
    )


def predict_tiers(
    listings: DataFrame, cutoff: datetime, warehouse: Warehouse
) -> DataFrame:
    """Predict the price tier of holdout and unpriced listings from their descriptions."""
    tier = when(col("has_valid_price"), col("price_tier"))
    classifier = Classifier(
        "tier_from_description", tier, training.build_word_tokens(), balanced=True
    )
    predictions = classifier.run(
        filter_filled(listings, "description"), cutoff, warehouse
    )
    return predictions.toDF("source_url", "actual_tier", "predicted_tier")


def tier_from_description(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a price tier classifier on descriptions only and impute tiers for unpriced listings."""
    listings = read_current(
        spark, data_dir, "description", "price_tier", "has_valid_price"
    )
    return predict_tiers(listings, cutoff, Warehouse(spark, warehouse_dir))


def predict_types(
    listings: DataFrame, cutoff: datetime, warehouse: Warehouse
) -> DataFrame:
    """Predict property type for holdout and unlabelled listings from rooms, amenities and text."""
    property_type = when(is_filled(col("property_type")), col("property_type"))
    room_tokens = training.build_attribute_tokens(*ROOM_COLUMNS)
    tokens = concat(
        room_tokens, training.build_amenity_tokens(), training.build_word_tokens()
    )
    predictions = Classifier("property_type", property_type, tokens).run(
        listings, cutoff, warehouse
    )
    return predictions.toDF("source_url", "actual_type", "predicted_type")


def property_type_imputation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Impute missing property types, and score labelled holdout listings for evaluation."""
    columns = ("property_type", *ROOM_COLUMNS, "amenities", "description")
    listings = read_current(spark, data_dir, *columns)
    return predict_types(listings, cutoff, Warehouse(spark, warehouse_dir))

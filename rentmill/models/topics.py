"""Topic modelling of listing descriptions, with a topic distribution per suburb.

Individual descriptions are too short to capture term co-occurrence: one says "foreshore", the next
"boat ramp". Pooling them by suburb solves this. A topic is therefore a group of terms that are
jointly overrepresented in suburbs, found by non-negative matrix factorisation (NMF). Individual
descriptions are included with a small weight, so they determine the topics when suburbs do not
differ or there is only one.

Terms are feature-hashed into a fixed number of buckets, so even rare terms are included.
"""

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    struct,
    when,
)

from rentmill.history.current import read_current
from rentmill.listing import SUBURB
from rentmill.models import training
from rentmill.operators.bounded import create_small_dataframe
from rentmill.operators.factorisation import fit_nmf
from rentmill.operators.filters import filter_filled
from rentmill.operators.grouping import count_by_group
from rentmill.operators.joins import join_on
from rentmill.operators.ranking import top_n_per_group
from rentmill.sources.warehouse import Warehouse
from rentmill.workspace import snapshot_with_metrics, releasing_snapshots, snapshot

NUM_TOPICS = 10
NUM_HASH_FEATURES = 1 << 15
NUM_TOP_TERMS = 8

# Clip term residuals at this many standard errors, so that the street names of one very large
# suburb do not become a topic.
MAX_RESIDUAL = 3.0
DESCRIPTION_WEIGHT = 0.05


def suburb_topics(
    listings: DataFrame, warehouse: Warehouse, topics: int = NUM_TOPICS
) -> DataFrame:
    """Compute each topic's ``share`` per suburb and its ``lift`` over the national share.

    The result is materialized as ``gold/suburb_topics``, and the per-topic term weights as
    ``gold/topic_terms``. Suburbs that use no terms from any topic are omitted.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    with releasing_snapshots(warehouse.spark):
        documents, metrics = snapshot_with_metrics(
            filter_filled(listings, "description").select(
                *SUBURB,
                monotonically_increasing_id().alias("text"),
                array_except(training.build_word_tokens(), lit(stop_words)).alias(
                    "terms"
                ),
            ),
            texts=count("*"),
        )
        doc_terms = documents.select(
            *SUBURB, "text", explode("terms").alias("term")
        ).withColumn("slot", pmod(F.hash("term"), lit(NUM_HASH_FEATURES)))
        term_counts = count_by_group(doc_terms, [*SUBURB, "term", "slot"], "uses")
        term_counts = snapshot(
            join_on(term_counts, count_by_group(documents, SUBURB), SUBURB)
        )
        residuals = _build_residual_matrix(term_counts, doc_terms, metrics["texts"])
        factors = fit_nmf(residuals, NUM_HASH_FEATURES, topics)
        weights = warehouse.materialize(
            _compute_term_weights(term_counts, factors), "gold", "topic_terms"
        )
        return warehouse.materialize(
            _compute_topic_distributions(term_counts, weights), "gold", "suburb_topics"
        )


def description_topics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract topics from listing descriptions and return each suburb's topic distribution."""
    listings = read_current(spark, data_dir, *SUBURB, "description")
    return suburb_topics(listings, Warehouse(spark, warehouse_dir))


def _build_residual_matrix(
    term_counts: DataFrame, doc_terms: DataFrame, num_documents: int
) -> DataFrame:
    """Build a sparse matrix of positive standardized residuals of the counts per hash bucket.

    Each row is a suburb or an individual description. Suburb counts are reduced by one to discount
    chance occurrences, since a single description says nothing about its suburb.
    """
    base_rates = term_counts.groupBy("slot").agg(
        (F.sum("uses") / (num_documents + 1)).alias("share")
    )
    suburb_counts = term_counts.groupBy(*SUBURB, "listings", "slot").agg(
        (F.sum("uses") - 1).alias("uses")
    )
    doc_counts = count_by_group(doc_terms, ["text", "slot"], "uses").withColumn(
        "listings", lit(1)
    )
    expected = col("listings") * col("share")
    residual = least((col("uses") - expected) / sqrt(expected + 1), lit(MAX_RESIDUAL))
    weighted_residual = residual * when(isnull("text"), 1.0).otherwise(
        DESCRIPTION_WEIGHT
    )
    entries = array_sort(collect_list(struct("slot", weighted_residual.alias("value"))))
    return (
        join_on(
            suburb_counts.unionByName(doc_counts, allowMissingColumns=True),
            base_rates,
            ["slot"],
        )
        .where(residual > 0)
        .groupBy(*SUBURB, "text")
        .agg(entries["slot"].alias("slots"), entries["value"].alias("values"))
        .select("slots", "values")
    )


def _compute_term_weights(term_counts: DataFrame, factors: np.ndarray) -> DataFrame:
    """Split each hash bucket's topic ``weight`` among its terms in proportion to their ``uses``."""
    topic_ids, bucket_ids = np.nonzero(factors)
    entries = zip(
        (topic_ids + 1).tolist(),
        bucket_ids.tolist(),
        factors[topic_ids, bucket_ids].tolist(),
    )
    bucket_weights = create_small_dataframe(
        term_counts.sparkSession, entries, "topic int, slot int, weight double"
    )
    term_share = col("uses") / F.sum("uses").over(Window.partitionBy("slot"))
    terms = (
        term_counts.groupBy("term", "slot")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("part", term_share)
    )
    weight = (col("weight") * col("part")).alias("weight")
    return terms.join(bucket_weights, "slot").select("topic", "term", "uses", weight)


def _compute_topic_distributions(
    term_counts: DataFrame, weights: DataFrame
) -> DataFrame:
    topic_score = F.sum(col("uses") * col("weight"))
    ranked_terms = array_sort(collect_list(struct("place", "term")))["term"]
    topic_labels = top_n_per_group(
        weights, ["topic"], ["-weight", "term"], NUM_TOP_TERMS
    ).groupBy("topic")
    topic_labels = topic_labels.agg(array_join(ranked_terms, ", ").alias("top_terms"))
    national_shares = weights.groupBy("topic").agg(
        (topic_score / F.sum(topic_score).over(Window.partitionBy())).alias(
            "national_share"
        )
    )
    return (
        term_counts.join(weights.drop("uses"), "term")
        .groupBy(*SUBURB, "listings", "topic")
        .agg(
            (topic_score / F.sum(topic_score).over(Window.partitionBy(*SUBURB))).alias(
                "share"
            )
        )
        .join(topic_labels.join(national_shares, "topic"), "topic")
        .withColumn("lift", col("share") / col("national_share"))
        .select(*SUBURB, "topic", "top_terms", "listings", "share", "lift")
    )

"""Impute missing states and correct misspelled localities using value frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from rentmill.listing import STATES
from rentmill.operators.filters import filter_filled
from rentmill.operators.grouping import count_by_group, summarise_value_counts
from rentmill.operators.joins import join_on
from rentmill.plans.silver import read_silver


def infer_states(silver_df: DataFrame) -> DataFrame:
    """Impute missing or invalid states as the most frequent valid state by postcode or locality."""
    is_valid = coalesce(col("state").isin(*STATES), lit(False))
    valid_df = silver_df.where(is_valid)
    invalid_df = silver_df.where(~is_valid)
    for join_key in ("postcode", "locality"):
        state_mode = struct(
            col("top_value").alias("filled_state"),
            lit(join_key).alias("basis"),
            col("top_rows").alias("votes"),
        )
        counts_df = summarise_value_counts(
            filter_filled(valid_df, join_key), [join_key], "state"
        )
        modes_df = counts_df.select(join_key, state_mode.alias(f"by_{join_key}"))
        invalid_df = join_on(invalid_df, modes_df, [join_key], "left")
    return (
        invalid_df.withColumn("choice", coalesce("by_postcode", "by_locality"))
        .select("row_id", "state", "choice.*")
        .fillna({"basis": "none", "votes": 0})
    )


def state_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacements for missing or invalid states by postcode, falling back to locality."""
    return infer_states(read_silver(spark, data_dir))


def suggest_spelling_corrections(silver_df: DataFrame) -> DataFrame:
    """Suggest the most frequent locality at edit distance 1 within the same state and postcode.

    A suggestion must be more frequent than the original. To avoid pairwise comparison, names are
    blocked by wildcard patterns, built by replacing one character with a wildcard or inserting one.
    Two distinct names share a pattern if and only if they are one edit apart, so each name only
    needs to be compared with the top candidate for each of its patterns.
    """
    area_keys = ("state", "postcode")
    name, offset = col("locality"), col("cut")
    patterns_df = (
        count_by_group(filter_filled(silver_df, *area_keys), [*area_keys, "locality"])
        .withColumn("cut", explode(sequence(lit(0), length(name))))
        .withColumn("rest_from", explode(array(offset + 1, offset + 2)))
        .withColumn(
            "pattern", xxhash64(offset, left(name, offset), substr(name, "rest_from"))
        )
    )
    sort_key = struct((-col("listings")).alias("lead"), name)
    candidates_df = patterns_df.groupBy(*area_keys, "pattern").agg(
        F.min(sort_key).alias("leader")
    )
    return (
        join_on(patterns_df, candidates_df, [*area_keys, "pattern"])
        .where(-col("leader.lead") > col("listings"))
        .where(levenshtein(name, "leader.locality", 1) == 1)
        .groupBy(*area_keys, "locality", "listings")
        .agg(F.min("leader").alias("best"))
        .select(
            *area_keys,
            "locality",
            col("best.locality").alias("repaired_locality"),
            "listings",
            (-col("best.lead")).alias("repaired_listings"),
        )
    )


def locality_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled localities, which split a suburb across Gold rows."""
    return suggest_spelling_corrections(read_silver(spark, data_dir))

"""Amenities as a clean list, whether a source wrote ``Pool, Gym`` or ``["Pool", "Gym"]``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    split,
    transform,
)

from rentmill.functions.text import NULL_TOKENS, WHITE_SPACE
from rentmill.plans.silver import read_silver

_TRIM_CHARS = WHITE_SPACE + "[]'\""


def amenity_list(text: Column) -> Column:
    """Return distinct lowercase amenities in first-seen order, or an empty array for null."""
    tokens = split(coalesce(text, lit("")), ",")
    trimmed_tokens = transform(tokens, lambda token: btrim(token, lit(_TRIM_CHARS)))
    valid_tokens = array_except(trimmed_tokens, lit(list(NULL_TOKENS)))
    return array_distinct(transform(valid_tokens, lambda token: lower(token)))


def amenity_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each Silver row's amenities into one row per distinct amenity."""
    exploded = posexplode(amenity_list(col("amenities"))).alias("index", "amenity")
    return (
        read_silver(spark, data_dir)
        .select("row_id", exploded)
        .select("row_id", "amenity", (col("index") + 1).alias("list_position"))
    )

"""Days on market and daily active listing counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from rentmill.functions.calendar import utc_day
from rentmill.listing import SUBURB
from rentmill.operators.filters import filter_filled
from rentmill.plans.silver import read_silver

MAX_GAP_DAYS = 28


def build_market_spells(
    silver_df: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize observations into one row per URL and spell (continuous period on the market).

    A gap longer than ``max_gap_days`` starts a new spell. Observations are aggregated by day first,
    so each window partition has at most one row per day, even for a placeholder URL. A spell's
    suburb comes from its first observation.
    """
    day = col("day")
    window = Window.partitionBy("source_url").orderBy(day)
    is_same_spell = datediff(day, lag(day).over(window)) <= max_gap_days
    return (
        filter_filled(silver_df, "source_url")
        .groupBy("source_url", utc_day(col("_ingested_at")).alias("day"))
        .agg(
            count("*").alias("sightings"),
            F.min(struct("_ingested_at", "row_id", *SUBURB)).alias("earliest"),
        )
        .withColumn("opens", when(is_same_spell, None).otherwise(day))
        .withColumn("first_day", F.max("opens").over(window))
        .groupBy("source_url", "first_day")
        .agg(
            F.max(day).alias("last_day"),
            (datediff(F.max(day), "first_day") + 1).cast("bigint").alias("days_listed"),
            F.sum("sightings").alias("sightings"),
            *(F.min("earliest")[name].alias(name) for name in SUBURB),
        )
    )


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days on market for each listing, treating relistings as separate periods."""
    return build_market_spells(read_silver(spark, data_dir))


def compute_daily_stock(spells_df: DataFrame) -> DataFrame:
    """Count active, started and ended spells for each state and day with an active spell.

    To avoid exploding every spell into days, starts and ends are counted per day and a running sum
    gives the active count. That count is then forward-filled over days with no starts or ends.
    """
    day = col("day")
    started = col("started")
    ended = col("ended")
    window = Window.partitionBy("state").orderBy(day)
    daily_events_df = (
        spells_df.select(
            "state", posexplode(array("first_day", "last_day")).alias("side", "day")
        )
        .groupBy("state", day)
        .agg(
            count_if(col("side") == 0).alias("started"),
            count_if(col("side") == 1).alias("ended"),
        )
        .withColumn("remaining", F.sum(started - ended).over(window))
        .withColumn("quiet_until", date_sub(lead(day).over(window), 1))
    )
    fill_end = when(col("remaining") > 0, col("quiet_until")).otherwise(day)
    is_event_day = (col("market_day") == day).cast("int")
    return daily_events_df.withColumn(
        "market_day", explode(sequence(day, fill_end))
    ).select(
        "state",
        "market_day",
        (col("remaining") + ended * is_event_day).alias("active_listings"),
        (started * is_event_day).alias("started"),
        (ended * is_event_day).alias("ended"),
    )


def active_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listings per state and day, with inflow and outflow."""
    return compute_daily_stock(days_on_market(spark, data_dir))

"""Hedonic models of month and agency effects on the rent of comparable dwellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from rentmill.functions.calendar import utc_month
from rentmill.history.current import read_current_priced
from rentmill.listing import SEGMENT
from rentmill.market.rankings import with_agency
from rentmill.operators.effects import fit_period_effects, fit_ridge_effects
from rentmill.plans.silver import read_priced

# Ridge penalty: shrinks an agency's effect as if it had this many extra listings at market rent.
AGENCY_PENALTY = 10.0


def rent_index(priced_listings: DataFrame) -> DataFrame:
    """Compute a monthly index (earliest month = 100) from within-segment rent changes only."""
    df = priced_listings.withColumns(
        {"load_month": utc_month(col("_ingested_at")), "log_rent": log("weekly_rent")}
    )
    return fit_period_effects(df, SEGMENT, "load_month", "log_rent").select(
        "load_month",
        col("rows").alias("listings"),
        (100 * exp("effect")).alias("rent_index"),
    )


def mix_adjusted_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly rent index that controls for changes in the mix of listed dwellings."""
    return rent_index(read_priced(spark, data_dir))


def estimate_agency_factors(
    listings: DataFrame, penalty: float = AGENCY_PENALTY
) -> DataFrame:
    """Estimate each agency's rent multiplier relative to other agencies in the same segment."""
    df = with_agency(listings).withColumn("log_rent", log("weekly_rent"))
    return fit_ridge_effects(df, SEGMENT, "agency", "log_rent", penalty).select(
        "agency", col("rows").alias("listings"), exp("effect").alias("rent_factor")
    )


def agency_rent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's premium or discount on comparable dwellings in the same suburb."""
    return estimate_agency_factors(
        read_current_priced(spark, data_dir, *SEGMENT, "agency_name")
    )

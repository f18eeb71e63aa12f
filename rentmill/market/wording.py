"""Distinctive terms in listing descriptions, by price tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from rentmill.functions.labels import PRICE_TIERS
from rentmill.functions.text import words
from rentmill.history.current import read_current_priced
from rentmill.operators.ranking import top_n_per_group
from rentmill.workspace import snapshot_with_metrics


def find_distinctive_terms(
    listings: DataFrame, n: int = 20, min_listings: int = 20
) -> DataFrame:
    """Return each tier's top ``n`` terms by lift, among terms in ``min_listings`` or more listings.

    An empty sentinel term is added to every listing, so its counts equal the tier sizes.
    """
    term = col("term")
    overall_count = col("overall")
    terms = array_append(array_distinct(words(col("description"))), "")
    term_counts, totals = snapshot_with_metrics(
        listings.select("price_tier", explode(terms).alias("term"))
        .groupBy(term)
        .agg(
            count("*").alias("overall"),
            *(count_if(col("price_tier") == tier).alias(tier) for tier in PRICE_TIERS),
        )
        .where(overall_count >= min_listings),
        **{name: coalesce(F.max(name), lit(0)) for name in ("overall", *PRICE_TIERS)},
    )
    tier_size = map_from_arrays(
        lit(list(PRICE_TIERS)), lit([totals[t] for t in PRICE_TIERS])
    )
    count_in_tier = col("listings")
    # Within a tier, lift increases with this share. 24 decimal places prevent ties from rounding.
    share = count_in_tier.cast("decimal(38,24)") / overall_count
    candidates = (
        term_counts.where(term != "")
        .unpivot([term, overall_count], list(PRICE_TIERS), "price_tier", "listings")
        .where(count_in_tier > 0)
        .withColumn("share", share)
    )
    lift = (count_in_tier / tier_size[col("price_tier")]) / (
        overall_count / totals["overall"]
    )
    top_terms = top_n_per_group(
        candidates, ["price_tier"], ["-share", "-listings", "term"], n
    )
    return top_terms.select(
        "price_tier", "place", term, count_in_tier, lift.alias("lift")
    )


def description_terms_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty most distinctive description terms for each price tier."""
    return find_distinctive_terms(
        read_current_priced(spark, data_dir, "price_tier", "description")
    )

"""Amenity rent premiums and frequent amenity itemsets."""

from functools import reduce
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    col,
    concat_ws,
    exp,
    explode,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from rentmill.history.current import read_current, read_current_priced
from rentmill.market.benchmarks import with_relative_rent
from rentmill.operators.bounded import collect_bounded
from rentmill.operators.grouping import count_by_group
from rentmill.repair.amenities import amenity_list
from rentmill.workspace import snapshot_with_metrics, snapshot

PEER_GROUP_KEYS = ("state", "property_type", "bedrooms")

# At 1% support, listings would need to average 1,000 amenities to exceed this limit.
MAX_COMMON_AMENITIES = 100_000


def compute_amenity_premiums(listings: DataFrame) -> DataFrame:
    """Compare the geometric mean relative rent of listings with and without each amenity.

    Listings without an amenity are never enumerated. Their sums are derived by subtracting the
    amenity's sums from the grand totals, which are stored under the null amenity.
    """
    amenity = col("amenity")
    count = col("listings")
    log_sum = col("log_sum")
    amenity_keys = array_append(
        amenity_list(col("amenities")), lit(None).cast("string")
    )
    projected = listings.select(*PEER_GROUP_KEYS, "weekly_rent", "amenities")
    sums, totals = snapshot_with_metrics(
        with_relative_rent(projected, PEER_GROUP_KEYS)
        .select(
            log("relative_rent").alias("log_ratio"),
            explode(amenity_keys).alias("amenity"),
        )
        .groupBy(amenity)
        .agg(F.count("*").alias("listings"), F.sum("log_ratio").alias("log_sum")),
        listings=F.max(when(amenity.isNull(), count)),
        log_sum=F.max(when(amenity.isNull(), log_sum)),
    )
    mean_with = exp(log_sum / count)
    mean_without = exp(
        try_divide(totals["log_sum"] - log_sum, totals["listings"] - count)
    )
    return sums.where(amenity.isNotNull()).select(
        amenity,
        count,
        mean_with.alias("relative_with"),
        mean_without.alias("relative_without"),
        (mean_with / mean_without).alias("premium"),
    )


def amenity_rent_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's rent premium relative to comparable listings without it."""
    return compute_amenity_premiums(
        read_current_priced(spark, data_dir, *PEER_GROUP_KEYS, "amenities")
    )


def find_frequent_itemsets(
    listings: DataFrame, min_support_pct: int = 1, max_size: int = 4
) -> DataFrame:
    """Find amenity itemsets in at least ``min_support_pct`` percent of listings with amenities.

    Listings with identical amenities are aggregated into one weighted basket. As in Apriori,
    itemsets grow one item at a time and only frequent itemsets are extended.
    """
    amenity_sets = listings.select(
        sort_array(amenity_list(col("amenities"))).alias("rest")
    )
    weight = col("listings")
    baskets, metrics = snapshot_with_metrics(
        count_by_group(amenity_sets, ["rest"]),
        listings=F.sum(when(array_size("rest") > 0, weight)),
    )
    total = metrics["listings"] or 1

    def count_frequent(df: DataFrame, item_cols: list[str]) -> DataFrame:
        counts = df.groupBy(*item_cols).agg(F.sum(weight).alias("listings"))
        return counts.where(weight * 100 >= total * min_support_pct)

    frequent_items = count_frequent(_extend_itemsets(baskets, "member_1"), ["member_1"])
    item_counts = dict(
        collect_bounded(frequent_items, MAX_COMMON_AMENITIES, "common amenities")
    )
    items = lit(list(item_counts)).cast("array<string>")
    support = map_from_arrays(
        items, lit([count / total for count in item_counts.values()])
    )

    item_cols, levels = ["member_1"], []
    candidates = _extend_itemsets(
        baskets.withColumn("rest", array_intersect("rest", items)), "member_1"
    )
    for size in range(2, max_size + 1):
        item_cols = [*item_cols, f"member_{size}"]
        candidates = _extend_itemsets(candidates, item_cols[-1])
        frequent_itemsets = count_frequent(candidates, item_cols)
        if size < max_size:
            frequent_itemsets = snapshot(frequent_itemsets)
            candidates = candidates.join(frequent_itemsets, item_cols, "left_semi")
        expected_support = prod(
            (support[col(name)] for name in item_cols), start=lit(1.0)
        )
        levels.append(
            frequent_itemsets.select(
                concat_ws(",", *item_cols).alias("bundle"),
                lit(size).alias("bundle_size"),
                weight,
                (weight / total / expected_support).alias("lift"),
            )
        )
    return reduce(DataFrame.union, levels)


def _extend_itemsets(itemsets: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping only the subsequent items in ``rest``."""
    remaining_items = F.slice("rest", col("index") + 2, array_size("rest"))
    extended = itemsets.select("*", posexplode("rest").alias("index", item_col))
    return extended.withColumn("rest", remaining_items).drop("index")


def amenity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four amenities and compute their lift."""
    return find_frequent_itemsets(read_current(spark, data_dir, "amenities"))

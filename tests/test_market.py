"""Boundary tests for listing history and market analyses."""

from datetime import date, timedelta

from rentmill.history.spells import compute_daily_stock, build_market_spells
from rentmill.market.amenities import compute_amenity_premiums, find_frequent_itemsets
from rentmill.market.benchmarks import estimate_rent_from_comparables
from rentmill.market.outliers import find_iqr_outliers
from rentmill.operators.bounded import create_small_dataframe
from rentmill.plans.silver import silver_rows
from tests.support.compare import assert_same_rows
from tests.support.inputs import at, make_bronze_row, frame


def make_silver_df(spark, *row_overrides: dict):
    rows = [
        make_bronze_row(row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides)
    ]
    return silver_rows(frame(spark, "bronze_rentals", rows))


def day(offset: int) -> date:
    return at(1).date() + timedelta(offset)


def test_gap_over_28_days_starts_new_spell(spark):
    observations = [
        {"source_url": "one", "_ingested_at": at(1, 24 * n)} for n in (0, 28, 28, 57)
    ]
    spells_df = build_market_spells(make_silver_df(spark, *observations))
    assert_same_rows(
        spells_df.select("first_day", "days_listed", "sightings"),
        [(day(0), 29, 3), (day(57), 1, 1)],
    )
    expected = [
        ("NSW", day(n), 1, int(n in (0, 57)), int(n >= 28)) for n in (*range(29), 57)
    ]
    assert_same_rows(compute_daily_stock(spells_df), expected)


def test_comparables_use_latest_five_listings_from_prior_1_to_180_days(spark):
    rent_history = [(0, 100 * n) for n in range(1, 8)] + [(180, 50), (181, 900)]
    listings_df = make_silver_df(
        spark,
        *(
            {"listed_date_raw": str(day(n)), "price_display_raw": str(r)}
            for n, r in rent_history
        )
    )
    expected = [(100.0 * n, 0, None, None) for n in range(1, 8)] + [
        (50.0, 5, 500.0, "https://test.example/6"),
        (900.0, 1, 50.0, "https://test.example/7"),
    ]
    assert_same_rows(
        estimate_rent_from_comparables(listings_df).drop("source_url"), expected
    )


def test_iqr_outliers_exclude_boundary_values_and_small_groups(spark):
    rents = ["249.99", "400", "400", "400", "450", "450", "500", "500", "500", "650"]
    eligible_group = [
        {"price_display_raw": rent, "bedrooms_raw": None} for rent in rents
    ]
    small_group = [{"price_display_raw": rent} for rent in ["500"] * 8 + ["90000"]]
    outliers_df = find_iqr_outliers(
        make_silver_df(spark, *eligible_group, *small_group)
    )
    assert_same_rows(outliers_df, [(0, 249.99, 10, 250.0, 650.0, "low")])


def test_premium_is_null_when_all_listings_have_amenity(spark):
    amenities_by_rent = {"400": "Lift", "500": "Lift", "1000": "lift, Pool"}
    listings_df = make_silver_df(
        spark,
        *(
            {"price_display_raw": r, "amenities_raw": a}
            for r, a in amenities_by_rent.items()
        )
    )
    expected = [
        ("lift", 3, 1.6 ** (1 / 3), None, None),
        ("pool", 1, 2.0, 0.8**0.5, 2 / 0.8**0.5),
    ]
    assert_same_rows(compute_amenity_premiums(listings_df), expected)


def test_itemset_min_support_is_one_percent_of_listings_with_amenities(spark):
    amenities = ["Gym, Pool", "pool,gym,shed", *["Shed"] * 198, *[None, "N/A"] * 50]
    itemsets_df = find_frequent_itemsets(
        create_small_dataframe(spark, zip(amenities), "amenities string")
    )
    assert_same_rows(itemsets_df, [("gym,pool", 2, 2, 100.0)])

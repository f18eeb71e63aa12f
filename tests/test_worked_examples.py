"""Tests for reports on small synthetic datasets, using hand-computed expected results."""

from datetime import date

import pytest

from rentmill.history.current import snapshot_diff
from rentmill.market import benchmarks, distributions, rankings, trends, wording
from rentmill.quality import runs, values
from tests.support.compare import assert_same_rows
from tests.support.inputs import at, make_bronze_row, feed_record, write_inputs


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on the given tables. Bronze rows are specified as overrides of the defaults."""

    def run(job, listings=(), **tables):
        rows = [
            make_bronze_row(row_id, **overrides)
            for row_id, overrides in enumerate(listings)
        ]
        return job(spark, write_inputs(tmp_path, bronze_rentals=rows, **tables))

    return run


def make_price_rows(*rents: float | str, **overrides) -> list[dict]:
    return [{"price_display_raw": str(rent), **overrides} for rent in rents]


def test_cube_distinguishes_null_state_from_subtotal(report):
    listings = make_price_rows(100, 200, 400, 0) + make_price_rows(
        800, state=None, locality="Kew"
    )
    cube_df = report(distributions.market_cube, listings).where(
        "NOT by_type AND NOT by_bedrooms"
    )
    assert_same_rows(
        cube_df.drop("by_type", "by_bedrooms", "property_type", "bedrooms"),
        [
            (False, None, 4, 2, 375.0, 175.0, 300.0, 500.0),
            (True, None, 1, 1, 800.0, 800.0, 800.0, 800.0),
            (True, "NSW", 3, 1, 700 / 3, 150.0, 200.0, 300.0),
        ],
    )


def test_tied_rents_share_higher_percentile(report):
    listings = (
        make_price_rows(100, 100, 300)
        + make_price_rows(200, locality="Kew")
        + make_price_rows(50, "x", state="")
    )
    assert_same_rows(
        report(distributions.listing_rent_percentile, listings).drop("row_id"),
        [(100.0, 2 / 3, 0.5, 0.6)] * 2
        + [(300.0, 1.0, 1.0, 1.0), (200.0, 1.0, 0.75, 0.8), (50.0, 1.0, 1.0, 0.2)],
    )


def test_drift_is_max_cdf_difference_and_null_for_empty_sample(report):
    feed_values = [("300", "NSW"), ("500", "NSW"), ("700", "N/A")]
    feed = [
        feed_record(n, price_display=p, state=s) for n, (p, s) in enumerate(feed_values)
    ]
    listings = make_price_rows(100, 200, 300, 400) + make_price_rows(900, state="")
    assert_same_rows(
        report(distributions.rent_distribution_drift, listings, listing_feed=feed),
        [("NSW", 4, 2, 250.0, 400.0, 0.5), ("", 1, 0, 900.0, None, None)]
        + [(None, 0, 1, None, 700.0, None)],
    )


def test_snapshot_diff_uses_latest_record_and_prefers_repriced_over_edited(report):
    unchanged_fields = {"property_type": "House", "bedrooms": "2"}
    feed = [
        feed_record(0, price_display="500.00", **unchanged_fields),
        feed_record(
            9, url="https://test.example/0", scraped_at=None, price_display="1"
        ),
        feed_record(1, price_display="ask"),
        feed_record(2, description="<br>", **unchanged_fields),
        feed_record(4),
    ]
    assert_same_rows(
        report(snapshot_diff, [{}] * 4, listing_feed=feed).drop("source_url"),
        [("same", 500.0, 500.0), ("repriced", 500.0, None), ("edited", 500.0, 500.0)]
        + [("gone", 500.0, None), ("new", None, 500.0)],
    )


def test_month_over_month_ratio_requires_consecutive_months(report):
    listings = make_price_rows(400, 600, listed_date_raw="2024-12-31")
    listings += make_price_rows(550, listed_date_raw="2025-01-01") + make_price_rows(
        9, listed_date_raw="2025-03-15"
    )
    assert_same_rows(
        report(trends.monthly_rent_trend, [*listings, {}]).drop(
            "state", "property_type"
        ),
        [(date(2024, 12, 1), 2, 500.0, None), (date(2025, 1, 1), 1, 550.0, 1.1)]
        + [(date(2025, 3, 1), 1, 9.0, None)],
    )


def test_signal_transitions_compare_consecutive_utc_quarters(report):
    listings = make_price_rows(*[500] * 5, _ingested_at=at(31, 23.99, month=3))
    listings += make_price_rows(400, _ingested_at=at(1, month=4)) + make_price_rows(
        450, _ingested_at=at(1, month=10)
    )
    listings += make_price_rows(900, locality="Kew", _ingested_at=at(1, month=5))
    assert_same_rows(
        report(trends.market_signal_transitions, listings).drop("state"),
        [
            ("Ryde", date(2026, 1, 1), 5, 500.0, "Low Demand", None, 1, None),
            ("Ryde", date(2026, 4, 1), 1, 400.0, "Sparse Market", "Low Demand", 2, 1),
            ("Kew", date(2026, 4, 1), 1, 900.0, "Sparse Market", None, 1, None),
            ("Ryde", date(2026, 10, 1), 1, 450.0, "Sparse Market", None, 1, None),
        ],
    )


def test_top_suburbs_break_rounded_rent_ties_by_listing_count_and_name(report):
    suburbs = {"Z": [500.004] * 6, "Tiny": [9] * 4} | {
        name: [500] * 5 for name in "ABCDEFGHI"
    }
    suburbs["Dear"] = [900] * 5
    listings = [
        row
        for name, rents in suburbs.items()
        for row in make_price_rows(*rents, locality=name)
    ]
    rows = (
        report(rankings.top_suburbs_by_state, listings)
        .orderBy("list_name", "place")
        .collect()
    )
    assert [row.locality for row in rows] == [*"ZABCDEFGHI", "Dear", *"ZABCDEFGH"]


def test_affordability_uses_strict_thresholds_and_compares_by_bedroom_count(report):
    listings = (
        make_price_rows(400, 500)
        + make_price_rows(1000, locality="Kew")
        + make_price_rows(50, bedrooms_raw=None)
    )
    assert_same_rows(
        report(benchmarks.suburb_affordability, listings),
        [("Ryde", "NSW", 3, 2 / 3, 1 / 3, 1.0), ("Kew", "NSW", 1, 0.0, 0.0, 2.0)],
    )


def test_agencies_are_grouped_case_insensitively_and_ties_share_rank(report):
    names = ["Ace", "ACE", "Bell", "bell", "Cox", "", None]
    listings = [{"agency_name": name, "price_display_raw": None} for name in names]
    assert_same_rows(
        report(rankings.agency_market_share, listings).drop("locality", "state"),
        [("ACE", 2, 0.4, 1, 0.36), ("BELL", 2, 0.4, 1, 0.36), ("COX", 1, 0.2, 3, 0.36)],
    )


def test_terms_require_twenty_listings_and_count_once_per_listing(report):
    listings = make_price_rows(*[1200] * 19, description_raw="Pool, pool & spa")
    listings += make_price_rows(399, description_raw="2pool") + make_price_rows(
        *[399] * 20
    )
    assert_same_rows(
        report(wording.description_terms_by_tier, listings),
        [("Luxury", 1, "pool", 19, 2.0), ("Budget", 1, "pool", 1, 2 / 21)],
    )


def test_column_profile_does_not_normalize_values(report):
    listings = [{"state": state} for state in ("b", "b", "B", "B", "", None, "🏡🏡")]
    profile_df = report(values.column_profile, listings)
    assert_same_rows(
        profile_df.where("column_name IN ('state', 'agency_name')"),
        [("state", 1, 1, 4, 2, "B", 2), ("agency_name", 7, 0, 0, None, None, 0)],
    )


def test_lineage_funnel_counts_rows_after_each_filter(report):
    listings = [
        {"locality": " ", "_dq_warnings": "WARN"},
        *make_price_rows(0),
        {"property_type": None},
    ]
    listings += [{"state": ""}, {"state": None, "property_type": ""}]
    assert_same_rows(
        report(runs.lineage_funnel, listings),
        [("test.csv", date(2025, 1, 1), 5, 1, 4, 3, 2, 1)],
    )


def test_null_token_counts_distinguish_nullified_from_retained_tokens(report):
    tokens = ["N/A", "N/A", " N/A ", "<br>", "n/A", None]
    feed = [feed_record(n, bedrooms=token) for n, token in enumerate(tokens)]
    assert_same_rows(
        report(values.null_token_census, listing_feed=feed),
        [("bedrooms", "N/A", 2, 1), ("bedrooms", "", 0, 1)],
    )


def test_row_count_reconciliation_reports_each_status(report):
    logged_counts = {"a": 2, "b": 3, "c": None, "d": None}
    run_log = [
        {"run_id": run, "run_status": "failed", "rows_written": n}
        for run, n in logged_counts.items()
    ]
    listings = [{"_pipeline_run_id": run} for run in "aabcA"]
    assert_same_rows(
        report(runs.reconcile_row_counts, listings, load_runs=run_log).drop(
            "run_status"
        ),
        [
            ("a", 2, 2, 0, "match"),
            ("b", 3, 1, -2, "mismatch"),
            ("c", None, 1, None, "unreported"),
        ]
        + [("d", None, 0, None, "empty"), ("A", None, 1, None, "unlogged")],
    )


def test_quarantines_rows_only_for_defined_reasons(report):
    listings = [
        {"locality": " ", "price_display_raw": " "},
        {
            "price_display_raw": "0.0",
            "bedrooms_raw": "2147483648",
            "parking_raw": "2147483647",
        },
        {"price_display_raw": "$5", "listed_date_raw": "2025-02-30"},
        {"locality": "\t", "listed_date_raw": "soon", "bathrooms_raw": "x99999999999"},
    ]
    assert_same_rows(
        report(values.silver_quarantine, listings).select(
            "row_id", "reason", "raw_value"
        ),
        [(0, "no_locality", " "), (0, "no_price", " "), (1, "zero_price", "0.0")]
        + [
            (1, "overflow", "2147483648"),
            (2, "bad_price", "$5"),
            (2, "bad_date", "2025-02-30"),
        ],
    )


def test_row_violating_two_rules_counts_once_in_any_total(report):
    checks = [
        ("not_null", "state"),
        ("not_empty_string", "state"),
        ("not_null", "bond"),
    ]
    base_rule = {"dataset": "main_rentals", "rule_name": "rule"}
    rules = [
        base_rule | {"rule_id": rule_id, "check_type": check, "target_name": target}
        for rule_id, (check, target) in enumerate(checks)
    ]
    feed = [feed_record(n, state=state) for n, state in enumerate(["-", " ", "NSW"])]
    feed.append(feed_record(3, dataset="other", state=None))
    assert_same_rows(
        report(values.warning_counts, listing_feed=feed, quality_rules=rules),
        [("main_rentals", 0, "rule", 3, 1), ("main_rentals", 1, "rule", 3, 2)]
        + [("main_rentals", None, "any", 3, 2), ("other", None, "any", 1, 0)],
    )

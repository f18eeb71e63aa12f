"""Tests for data cleaning functions, using hand-computed expected values."""

from datetime import date

from rentmill.operators.bounded import create_small_dataframe
from rentmill.repair.dates import recover_dates
from rentmill.repair.places import suggest_spelling_corrections, infer_states
from rentmill.repair.prices import recover_prices
from rentmill.repair.rooms import repair_room_counts
from tests.support.compare import assert_same_rows
from tests.support.inputs import make_bronze_row, frame


def test_recover_prices(spark):
    expected = [
        ("$1,300 Per\tWeek", "weekly", 1300.0, False),
        ("$600 - $700.50", "weekly", 650.25, True),
        ("$2,600 / MONTH", "monthly", 600.0, False),
        ("0", "weekly", 0.0, False),
        (" $, ", "missing", None, False),
        (None, "missing", None, False),
        *(
            (text, "unparsed", None, False)
            for text in ("-5", "1-2-3", "9" * 13, "650 ono")
        ),
    ]
    raw_df = create_small_dataframe(spark, (row[:1] for row in expected), "raw string")
    assert_same_rows(recover_prices(raw_df, "raw"), expected)


def test_recover_dates(spark):
    third_of_april = date(2025, 4, 3)
    expected = [
        ("2025-4-3T23:59-12:00\nand more", "iso", third_of_april),
        (" 03/4/2025\t", "slash", third_of_april),
        ("20250403", "compact", third_of_april),
        ("3 APR 2025", "day_month", third_of_april),
        ("april 03, 2025", "month_day", third_of_april),
        *(
            (text, "impossible", None)
            for text in ("29/2/2025", "4/13/2025", "0000-1-1")
        ),
        *(
            (text, "unparsed", None)
            for text in ("3  Apr 2025", "3 Apri 2025", "3/4/25")
        ),
        ("\n", "missing", None),
    ]
    raw_df = create_small_dataframe(spark, (row[:1] for row in expected), "raw string")
    assert_same_rows(
        recover_dates(raw_df, "raw").select("raw", "date_form", "listed_date"), expected
    )


def test_repair_room_counts(spark):
    expected = [
        ("3+", 3, False),
        ("1.5", 1, True),
        (" Studio", 0, True),
        ("two", None, False),
    ]
    rows = [
        make_bronze_row(n, bedrooms_raw=raw) for n, (raw, _, _) in enumerate(expected)
    ]
    repaired_df = repair_room_counts(frame(spark, "bronze_rentals", rows))
    assert_same_rows(
        repaired_df.select("bedrooms_raw", "bedrooms", "differs"), expected
    )


def test_infer_states_prefers_postcode_over_locality(spark):
    valid_rows = [
        (0, "VIC", "3000", "Kew"),
        (0, "ACT", "3000", "Other"),
        (0, "VIC", "", "Kew"),
    ]
    invalid_rows = [
        (1, None, "3000", "Kew"),
        (2, "V.I.C.", "", "Kew"),
        (3, "", None, "Lost"),
    ]
    schema = "row_id bigint, state string, postcode string, locality string"
    inferred_df = infer_states(
        create_small_dataframe(spark, valid_rows + invalid_rows, schema)
    ).drop("state")
    expected = [
        (1, "ACT", "postcode", 1),
        (2, "VIC", "locality", 2),
        (3, None, "none", 0),
    ]
    assert_same_rows(inferred_df, expected)


def test_spelling_corrections_use_edit_distance_one_and_are_not_transitive(spark):
    counts = {"Ryde": 9, "Rydé": 3, "Rydéé": 1, "Rde": 2, "Rdye": 2, "Kew": 4, "Kow": 4}
    rows = [
        ("NSW", "2112", name) for name, count in counts.items() for _ in range(count)
    ]
    schema = "state string, postcode string, locality string"
    corrections_df = suggest_spelling_corrections(
        create_small_dataframe(spark, [*rows, ("NSW", "2113", "Ride")], schema)
    )
    expected = [("Rydé", "Ryde", 3, 9), ("Rydéé", "Rydé", 1, 3), ("Rde", "Ryde", 2, 9)]
    assert_same_rows(corrections_df.drop("state", "postcode"), expected)

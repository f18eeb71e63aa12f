"""Edge-case tests for the column functions."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from rentmill.functions import aggregates, calendar, parsing, text
from rentmill.functions.labels import MARKET_SIGNALS, market_signal, price_tier
from rentmill.functions.rounding import round_half_up, rounded_ratio
from rentmill.operators.bounded import create_small_dataframe
from rentmill.plans.gold import suburb_summary
from rentmill.plans.silver import silver_rows
from rentmill.repair.amenities import amenity_list
from tests.support.inputs import apply, at, make_bronze_row, frame

CASES = {
    text.null_if_token: {
        "-": None,
        "NA": None,
        "": None,
        "none": "none",
        " N/A ": " N/A ",
    },
    text.delete_tags: {
        "<p>a</p><p>b</p>": "ab",
        "<br>": "",
        "1<2 and 3>2": "12",
        "a < b &amp; c": "a < b &amp; c",
        "<a\nhref>x": "x",
        "<<b>>": ">",
        "<b>$1" + "<" * 300_000: "$1" + "<" * 300_000,
        None: None,
    },
    text.strip_ends: {
        "\u00a0\t a b\u2003\x1f\n": "a b",
        "a\u3000": "a",
        "\x85é": "é",
        "\u200ba": "\u200ba",
        " \t": "",
        "": "",
        None: None,
    },
    text.trim_text: {" \ta\n ": "\ta\n"},
    text.lower_text: {" CAFÉ ": "café"},
    text.upper_text: {" nsw\t": "NSW\t"},
    text.title_case: {
        "o'connor": "O'Connor",
        "BRIGHTON-LE-SANDS": "Brighton-Le-Sands",
        "3RD ave": "3rd Ave",
        "McKinnon": "Mckinnon",
        " st.  kilda- ": "St.  Kilda-",
        "île d’yeu": "Île D’Yeu",
        "Bondi Beach": "Bondi Beach",
        "a🏡b": "A🏡B",
    },
    text.normalized_name: {"Agency Name": "agency_name", " State\t": "_state"},
    text.words: {"Café, 2x ÉTÉ!": ["café", "x", "été"], None: []},
    parsing.parse_decimal: {
        " 0400 ": 400,
        "399.99": Decimal("399.99"),
        "0.0000005": Decimal("0.000001"),
        "999999999999.9999994": Decimal("999999999999.999999"),
        "0" * 50 + "7." + "0" * 50: 7,
        **dict.fromkeys(
            ["999999999999.9999995", "$650", "1,200", "-5", ".5", "5.", "1e3"]
        ),
        **dict.fromkeys(["450\n", "６５０", "", None]),
    },
    parsing.parse_count: {
        "3+": 3,
        "1.5": 15,
        "2-3": 23,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "Studio", "-1", " 2", ":", "/", "", None]),
    },
    parsing.parse_leading_count: {"1.5": 1, "12+": 12, "x1": None, "99999999999": None},
    parsing.parse_iso_date: {
        "2026-03-01T23:30:00-10:00": date(2026, 3, 1),
        "2024-02-29 about": date(2024, 2, 29),
        **dict.fromkeys(
            ["03/01/2026", "2026-3-1", "2026-02-30", "2026-03-011", "0000-01-01"]
        ),
    },
    amenity_list: {
        **dict.fromkeys(
            ["Pool, Gym", "pool,gym,POOL,", '["Pool", "Gym"]'], ["pool", "gym"]
        ),
        "N/A, None, NONE": ["none"],
        None: [],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    assert apply(spark, function, CASES[function]) == CASES[function]


@pytest.mark.parametrize(
    ("parse", "unfit", "impossible"),
    [
        (parsing.parse_count, "Studio", "99999999999"),
        (parsing.parse_iso_date, "soon", "2026-02-30"),
    ],
)
def test_strict_parsing_raises_only_on_out_of_range_values(
    spark, parse, unfit, impossible
):
    assert apply(spark, lambda value: parse(value, strict=True), [unfit]) == {
        unfit: None
    }
    with pytest.raises(SparkRuntimeException, match=impossible):
        apply(spark, lambda value: parse(value, strict=True), [impossible])


def test_price_tier_lower_bounds_are_inclusive(spark):
    expected = {
        0: "Budget",
        399.99: "Budget",
        400: "Mid-Range",
        700: "Premium",
        1200: "Luxury",
    }
    assert apply(spark, price_tier, [*expected, None], "double") == expected | {
        None: "Unknown"
    }


def test_market_signal_thresholds(spark):
    markets = [(50, 600), (50, 599.996), (20, 600), (49, 599), (19, 900), (4, 900)]
    df = create_small_dataframe(spark, markets, "listings int, mean double")
    signals = df.select(market_signal(df.listings, df.mean)).collect()
    assert tuple(signal for (signal,) in signals) == MARKET_SIGNALS


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    expected = {
        400.03499999999997: "400.04",
        2.675: "2.68",
        -0.005: "-0.01",
        1.00499: "1.00",
    }
    rounded = apply(spark, lambda value: round_half_up(value, 2), expected, "double")
    assert {value: str(result) for value, result in rounded.items()} == expected


def test_rounded_ratio_avoids_double_rounding_with_large_denominator(spark):
    denominator = 2 * 10**17
    pairs = [
        (denominator // 200, denominator),
        (denominator // 200 - 1, denominator),
        (-1, 200),
        (2, 3),
        (1, 0),
        (None, 1),
    ]
    df = create_small_dataframe(spark, pairs, "top bigint, bottom bigint")
    ratios = df.select(rounded_ratio(df.top, df.bottom, 2).cast("string")).collect()
    assert [ratio for (ratio,) in ratios] == [
        "0.01",
        "0.00",
        "-0.01",
        "0.67",
        None,
        None,
    ]


def test_calendar_functions_truncate_in_utc(spark):
    timestamp = lit(at(1) - timedelta(microseconds=1))
    trunc_funcs = (
        calendar.utc_day,
        calendar.utc_month,
        calendar.utc_quarter,
        calendar.utc_hour,
    )
    *dates, hour = (
        spark.range(1).select(*(trunc(timestamp) for trunc in trunc_funcs)).first()
    )
    assert dates == [date(2025, 12, 31), date(2025, 12, 1), date(2025, 10, 1)]
    assert hour.timestamp() == at(1, -1).timestamp()


def test_sample_stddev_is_rounded_exactly(spark):
    cases = {
        ("10000000", "10000000.005", "10000000.01"): "0.01",
        ("10000000", "10000000.005", "10000000.009999"): "0.00",
        ("1", "400000000001.005", "800000000001.01"): "400000000000.01",
        ("400", "700"): "212.13",
        ("999999999999",) * 300: "0.00",
        ("500",): None,
    }
    rows = [
        (group_id, Decimal(rent))
        for group_id, rents in enumerate(cases)
        for rent in rents
    ]
    df = create_small_dataframe(spark, rows, "number int, rent decimal(18,6)")
    result_df = (
        df.groupBy("number")
        .agg(aggregates.sample_stddev(col("rent")))
        .orderBy("number")
    )
    expected = [stddev and Decimal(stddev) for stddev in cases.values()]
    assert [row[1] for row in result_df.collect()] == expected

    listings = [
        make_bronze_row(0, locality=str(n), price_display_raw=str(rent))
        for n, rent in rows
    ]
    suburbs_df = suburb_summary(silver_rows(frame(spark, "bronze_rentals", listings)))
    assert [
        row.stddev_weekly_rent for row in suburbs_df.orderBy("locality").collect()
    ] == expected

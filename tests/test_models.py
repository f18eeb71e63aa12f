"""Tests for the ML models, with predictions evaluated on held-out listings."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from rentmill.catalog import sql_definition
from rentmill.models import classifiers, training
from rentmill.models.classifiers import property_type_imputation, tier_from_description
from rentmill.models.forecast import state_rent_forecast
from rentmill.models.rent_estimate import rent_estimate_model
from rentmill.models.segments import segment_suburbs, suburb_segments
from rentmill.models.topics import description_topics, suburb_topics
from rentmill.operators.bounded import create_small_dataframe
from tests.support.compare import assert_same_rows, query
from tests.support.inputs import at, make_bronze_row, write_inputs

EARLY_INGEST_FILTER = "_ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'"
LATER_TIMESTAMP = at(1, month=10, year=2025)
SUBURB_SCHEMA = (
    "locality string, state string, total_listings bigint, median_weekly_rent double, "
    "pct_budget double, pct_luxury double"
)


def listings(data_dir: str, columns: str, condition: str) -> list[tuple]:
    current_sql = sql_definition("current_listings")
    return query(data_dir, f"SELECT {columns} FROM ({current_sql}) WHERE {condition}")


def assert_stored(warehouse, model_name: str) -> None:
    assert list(Path(warehouse.root, "models", model_name).iterdir())
    assert warehouse.scan("quality", model_name).count() == 1


def test_rent_estimates_beat_median_baseline(spark, medium_dir, warehouse):
    estimates = rent_estimate_model(spark, medium_dir, warehouse.root).collect()
    holdout_rows = listings(
        medium_dir,
        "source_url, weekly_rent",
        f"has_valid_price AND NOT {EARLY_INGEST_FILTER}",
    )
    assert_same_rows([row[:2] for row in estimates], holdout_rows)

    ((median,),) = listings(
        medium_dir, "median(weekly_rent)", f"has_valid_price AND {EARLY_INGEST_FILTER}"
    )
    error = statistics.median(
        abs(math.log(predicted / rent)) for _, rent, predicted in estimates
    )
    assert error <= 0.75 * statistics.median(
        abs(math.log(median / rent)) for _, rent in holdout_rows
    )
    assert_stored(warehouse, "rent_estimate")


def test_tier_classifier_meets_min_balanced_accuracy(spark, medium_dir, warehouse):
    predictions = tier_from_description(spark, medium_dir, warehouse.root).collect()
    columns = "source_url, if(has_valid_price, price_tier, NULL)"
    train_filter = f"(has_valid_price AND {EARLY_INGEST_FILTER})"
    holdout_rows = listings(
        medium_dir, columns, f"description <> '' AND NOT {train_filter}"
    )
    assert_same_rows([row[:2] for row in predictions], holdout_rows)

    correct_by_tier = defaultdict(list)
    for _, actual, predicted in predictions:
        correct_by_tier[actual].append(actual == predicted)
    assert (
        statistics.mean(
            statistics.mean(correct_by_tier[tier]) for tier in correct_by_tier if tier
        )
        >= 0.40
    )
    assert_stored(warehouse, "tier_from_description")


def test_property_type_imputation_beats_majority_class_baseline(
    spark, medium_dir, warehouse
):
    predictions = property_type_imputation(spark, medium_dir, warehouse.root).collect()
    train_filter = f"(property_type <> '' AND {EARLY_INGEST_FILTER})"
    holdout_rows = listings(
        medium_dir,
        "source_url, nullif(property_type, '')",
        f"{train_filter} IS NOT TRUE",
    )
    assert_same_rows([row[:2] for row in predictions], holdout_rows)

    class_counts = Counter(
        label for (label,) in listings(medium_dir, "property_type", train_filter)
    )
    ((majority_class, _),) = class_counts.most_common(1)
    assert {row.predicted_type for row in predictions} <= class_counts.keys()
    gains = [
        (label == predicted) - (label == majority_class)
        for _, label, predicted in predictions
        if label
    ]
    assert statistics.mean(gains) >= 0.20
    assert_stored(warehouse, "property_type")


@pytest.mark.parametrize(
    ("job", "only_answer"),
    [
        (rent_estimate_model, 500.0),
        (tier_from_description, "Mid-Range"),
        (property_type_imputation, "house"),
    ],
)
def test_models_train_on_single_listing_without_holdout_leakage(
    spark, tmp_path, job, only_answer
):
    unseen_values = {"state": None, "bedrooms_raw": "99999", "property_type": "castle"}
    holdout_rows = [
        make_bronze_row(
            n,
            _ingested_at=LATER_TIMESTAMP,
            price_display_raw="9000",
            description_raw="🏡",
            **unseen_values,
        )
        for n in range(1, 4)
    ]
    for train_rows, expected in (
        ([], None),
        ([make_bronze_row(0, description_raw="Neat")], only_answer),
    ):
        data_dir = write_inputs(
            tmp_path / str(len(train_rows)), bronze_rentals=train_rows + holdout_rows
        )
        predictions = [row[2:] for row in job(spark, data_dir).collect()]
        assert_same_rows(predictions, [(expected,)] * 3, tolerance=1e-5)


def test_models_learn_rare_class_and_rare_agency_effect(spark, tmp_path):
    rng = random.Random(4)
    common_words = [
        "".join(letters)
        for letters in itertools.product("bdklm", "aeiou", "nstx", "aeiou")
    ]

    def make_listing(row_id: int, is_rare: bool, **overrides) -> dict:
        description = " ".join(
            rng.sample(common_words, 8) + ["moored", "jetty", "hull"] * is_rare
        )
        return make_bronze_row(
            row_id,
            property_type="houseboat" if is_rare else rng.choice(["house", "unit"]),
            agency_name="Rare Realty" if is_rare else f"Agency {row_id % 600}",
            price_display_raw=str(900 if is_rare else rng.randrange(300, 700)),
            **{"description_raw": description} | overrides,
        )

    rows = [make_listing(row_id, row_id < 4) for row_id in range(4000)]
    rows += [
        make_listing(4000 + n, n == 0, _ingested_at=LATER_TIMESTAMP) for n in range(40)
    ]
    rows += [
        make_listing(5000 + n, n == 0, _ingested_at=LATER_TIMESTAMP, description_raw="")
        for n in range(2)
    ]
    data_dir = write_inputs(tmp_path, bronze_rentals=rows)
    type_predictions = property_type_imputation(spark, data_dir).collect()
    assert [
        row.source_url[-4:]
        for row in type_predictions
        if row.predicted_type == "houseboat"
    ] == ["4000"]
    rent_estimates = {
        url[-4:]: predicted
        for url, _, predicted in rent_estimate_model(spark, data_dir).collect()
    }
    assert rent_estimates["5000"] > 1.1 * rent_estimates["5001"]


def test_sparse_multiclass_model_matches_dense_reference(spark, warehouse, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_BROADCAST_TOKENS", 20)
    rng = random.Random(8)
    train_timestamp = at(1, month=1, year=2025)
    rows = [
        (
            str(n),
            f"kind{n % 70:02d}",
            rng.sample(range(300), 12),
            LATER_TIMESTAMP if n >= 700 else train_timestamp,
        )
        for n in range(800)
    ]
    schema = "source_url string, kind string, words array<int>, _ingested_at timestamp"
    classifier = classifiers.Classifier(
        "kind", col("kind"), col("words").cast("array<string>")
    )
    result_df = classifier.run(
        spark.createDataFrame(rows, schema), training.DEFAULT_CUTOFF, warehouse
    )

    counts = np.zeros((300, 70))
    for row_index, (_, _, words, _) in enumerate(rows[:700]):
        counts[words, row_index % 70] += 1
    token_totals = counts.sum(1, keepdims=True)
    smoothing = (
        classifiers.TOKEN_SMOOTHING / 70
        + classifiers.CLASS_SMOOTHING * token_totals / (700 * 13)
    )
    log_ratios = np.log((counts + smoothing) / (token_totals / 70 + smoothing))
    predicted = {row.source_url: int(row.predicted[4:]) for row in result_df.collect()}
    for url, _, words, _ in rows[700:]:
        scores = log_ratios[words].sum(0)
        assert scores[predicted[url]] == pytest.approx(scores.max())
    model_df = warehouse.scan("models", "kind")
    assert (
        model_df.agg(F.sum(size("by_class"))).first()[0]
        == np.count_nonzero(counts) + 70
    )


def test_forecast_error_is_within_tolerance_for_large_states(
    spark, medium_dir, warehouse
):
    forecasts = state_rent_forecast(spark, medium_dir, warehouse.root).collect()
    priced_sql = (
        f"(SELECT * FROM ({sql_definition('priced_history')}) WHERE state <> '')"
    )
    expected = query(
        medium_dir,
        f"""
        SELECT s.state, first_day, count(rent), median(rent)
        FROM (
            SELECT DISTINCT state, make_date(2025, unnest([10, 11, 12]), 1) AS first_day
            FROM {priced_sql} WHERE {EARLY_INGEST_FILTER}
        ) AS s
        LEFT JOIN {priced_sql} AS p ON p.state = s.state AND date_trunc('month', load_day) = first_day
        GROUP BY ALL
        """,
    )
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(0 < row.forecast_median < math.inf for row in forecasts)
    relative_errors = [
        abs(r.forecast_median / r.actual_median - 1)
        for r in forecasts
        if r.listings >= 150
    ]
    assert statistics.mean(relative_errors) <= 0.08
    assert warehouse.scan("quality", "rent_forecast").count() == 1


def test_forecast_extrapolates_trend_without_holdout_leakage(spark, tmp_path):
    rents = {month: round(500 * 1.02**month, 2) for month in range(1, 10)} | {
        10: 90_000
    }
    rows = [
        make_bronze_row(
            n, _ingested_at=at(5, 0, month, 2025), price_display_raw=str(rents[month])
        )
        for n, month in enumerate(list(rents) * 4000)
    ]
    data_dir = write_inputs(tmp_path, bronze_rentals=rows)
    forecasts = sorted(state_rent_forecast(spark, data_dir).collect())
    expected = [500 * 1.02**month for month in (10, 11, 12)]
    assert [row.forecast_median for row in forecasts] == pytest.approx(
        expected, rel=0.03
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_segments_are_compact_stable_and_ordered_by_price(
    spark, request, warehouse, folder
):
    data_dir = request.getfixturevalue(folder)
    segments_df = suburb_segments(spark, data_dir, warehouse.root)
    segment_by_suburb = {row[:4]: row.segment for row in segments_df.collect()}
    columns = ", ".join(field.split()[0] for field in SUBURB_SCHEMA.split(","))
    gold_sql = sql_definition("gold_suburb_summary")
    suburbs = query(
        data_dir, f"SELECT {columns} FROM ({gold_sql}) WHERE total_listings >= 5"
    )
    assert len(suburbs) == len(segment_by_suburb)

    features = np.array(
        [(math.log1p(m), math.log(n), b, x) for _, _, n, m, b, x in suburbs]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([segment_by_suburb[row[:4]] - 1 for row in suburbs])
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.40 * (features**2).sum()
    )
    stored_centroids = sorted(warehouse.scan("gold", "segment_centres").collect())
    assert np.allclose(np.array(stored_centroids)[:, 1:], centroids, atol=0.05)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, warehouse, distinct
):
    rents = (
        [400.0] * 50
        + [400.0 + n for n in range(distinct - 1)]
        + [9000.0] * (distinct > 1)
    )
    rows = [(f"Suburb {n}", None, 5, rent, 0.0, 0.1) for n, rent in enumerate(rents)]
    segments_df = segment_suburbs(
        create_small_dataframe(spark, rows, SUBURB_SCHEMA), warehouse
    )
    result_df = segments_df.select("segment", "median_weekly_rent").distinct()
    assert_same_rows(result_df, enumerate(sorted(set(rents)), 1))


def test_topic_model_recovers_synthetic_topics(spark, warehouse):
    rng = random.Random(10)
    terms_by_suburb = {
        suburb: [
            suburb.lower() + "".join(suffix)
            for suffix in itertools.product("abc", "wxyz")
        ]
        for suburb in ("Beach", "Campus", "Farm", "Tower")
    }
    rows = [
        (suburb, "NSW", " ".join(["<p>The home", *rng.sample(terms, 6)]))
        for suburb, terms in list(terms_by_suburb.items()) * 150
    ]
    schema = "locality string, state string, description string"
    df = create_small_dataframe(spark, [*rows, ("Mute", None, None)], schema)
    topic_shares = suburb_topics(df, warehouse, topics=4).collect()
    dominant_topics = {
        row.locality: row for row in sorted(topic_shares, key=lambda row: row.share)
    }
    assert dominant_topics.keys() == terms_by_suburb.keys()
    for suburb, row in dominant_topics.items():
        assert row.share > 0.8 and set(row.top_terms.split(", ")) <= set(
            terms_by_suburb[suburb]
        )


def test_topic_model_finds_common_and_rare_topics_in_single_suburb(spark, warehouse):
    texts = ["surf sand dunes", "campus lecture library"] * 200 + [
        "vineyard cellar barrels"
    ]
    schema = "locality string, state string, description string"
    df = create_small_dataframe(spark, [("Ryde", None, text) for text in texts], schema)
    topics_df = suburb_topics(df, warehouse)
    shares = {
        frozenset(row.top_terms.split(", ")[:3]): row.share
        for row in topics_df.collect()
    }
    assert shares == pytest.approx(
        {frozenset(t.split()): texts.count(t) / 401 for t in texts}
    )


def test_topic_shares_sum_to_one_per_suburb(spark, awkward_dir):
    totals = Counter()
    for row in description_topics(spark, awkward_dir).collect():
        totals[row.locality, row.state] += row.share
    assert totals and list(totals.values()) == pytest.approx([1] * len(totals))

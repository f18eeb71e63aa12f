"""Compare the iterative operators and the jobs that use them with reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from rentmill.catalog import sql_definition
from rentmill.market.outliers import clipped_suburb_rent
from rentmill.models.hedonic import agency_rent_effects, mix_adjusted_rent_index
from rentmill.operators.bounded import create_small_dataframe
from rentmill.operators.clipping import sigma_clip
from rentmill.operators.components import label_components, build_shared_key_edges
from rentmill.operators.effects import fit_period_effects, fit_ridge_effects
from tests.support.compare import assert_same_rows, query

SEGMENT_KEY = "(locality, state, property_type, bedrooms)::VARCHAR"


def reference_clip(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(Fraction(value))
    results = []
    for key, values in groups.items():
        inliers, previous = values, None
        while len(inliers) > 1 and inliers != previous:
            mean, variance = statistics.mean(inliers), statistics.variance(inliers)
            previous, inliers = inliers, [
                x for x in inliers if (x - mean) ** 2 <= 9 * variance
            ]
        summary = map(float, (statistics.mean(inliers), min(inliers), max(inliers)))
        results.append((*key, len(values), len(inliers), *summary))
    return results


def fit_least_squares(rows: list[tuple], penalty: float) -> dict:
    """Fit level effects to (segment, level, response) rows using the full design matrix."""
    segments = {name: i for i, name in enumerate(dict.fromkeys(row[0] for row in rows))}
    levels = {
        name: len(segments) + i
        for i, name in enumerate(sorted({row[1] for row in rows}))
    }
    design = np.zeros((len(rows) + len(levels), len(segments) + len(levels)))
    for row_index, (segment, level, _) in enumerate(rows):
        design[row_index, [segments[segment], levels[level]]] = 1
    design[len(rows) :, len(segments) :] = math.sqrt(penalty) * np.eye(len(levels))
    responses = [row[2] for row in rows] + [0] * len(levels)
    coefficients = np.linalg.lstsq(design, responses, rcond=None)[0]
    return {
        level: float(coefficients[col_index]) for level, col_index in levels.items()
    }


@pytest.mark.parametrize("tail_values", [1000, 6], ids=["whole groups", "short tails"])
def test_sigma_clip_matches_exact_reference(spark, tail_values):
    rng = random.Random(5)
    groups = {
        "heavy tail": [round(500 * rng.paretovariate(3), 2) for _ in range(400)],
        "both ends": [
            *(rng.randrange(4900, 5100) for _ in range(200)),
            *range(1, 9),
            9000,
        ],
        "exactly on the limit": [500.1] * 17 + [500, 500.2],
        "largest amounts": ["999999999999.999999"] * 300 + [1],
        "all equal": [650] * 30,
        None: [420],
    }
    rows = [
        (key, Decimal(str(value))) for key, values in groups.items() for value in values
    ]
    df = create_small_dataframe(spark, rows, "key string, value decimal(18,6)")
    assert_same_rows(
        sigma_clip(df, ["key"], "value", 3, tail_values), reference_clip(rows)
    )


def test_clipped_suburb_rent(spark, awkward_dir):
    priced_sql = sql_definition("priced_history")
    rows = query(
        awkward_dir, f"SELECT locality, state, weekly_rent FROM ({priced_sql})"
    )
    assert_same_rows(clipped_suburb_rent(spark, awkward_dir), reference_clip(rows))


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(200, 400), 200)
    chains = [range(200), shuffled]
    key_groups = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        range(400, 900)
    ]
    key_groups += [
        rng.sample(range(900, 1200), rng.choice([1, 2, 3])) for _ in range(120)
    ]

    component_by_node = {node: {node} for node in range(1200)}
    for members in key_groups:
        merged = set().union(*(component_by_node[node] for node in members))
        component_by_node.update(dict.fromkeys(merged, merged))

    memberships = [
        (node, key) for key, members in enumerate(key_groups) for node in members
    ]
    edges_df = build_shared_key_edges(
        create_small_dataframe(spark, memberships, "id bigint, key int"), "id", "key"
    )
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
    assert_same_rows(label_components(spark.range(1200), edges_df, "id"), expected)


def test_period_effect_is_null_when_disconnected_from_base_period(spark):
    connected_rows = [("a", 1, 1.0), ("a", 3, 1.5), (None, 3, 7.0), (None, 2, 6.0)]
    rows = [*connected_rows, ("c", 4, 2.0), ("c", 5, 3.0)]
    df = create_small_dataframe(
        spark, rows, "segment string, period int, response double"
    )
    expected = [(1, 1, 0.0), (2, 1, -0.5), (3, 2, 0.5), (4, 1, None), (5, 1, None)]
    assert_same_rows(
        fit_period_effects(df, ["segment"], "period", "response"), expected
    )


def test_rent_index_matches_least_squares(spark, awkward_dir):
    columns = f"{SEGMENT_KEY}, date_trunc('month', load_day)::DATE, ln(rent)"
    rows = query(
        awkward_dir, f"SELECT {columns} FROM ({sql_definition('priced_history')})"
    )
    effects = fit_least_squares(rows, penalty=0)
    base_effect = effects[min(effects)]
    expected = [
        (
            month,
            sum(row[1] == month for row in rows),
            100 * math.exp(effect - base_effect),
        )
        for month, effect in effects.items()
    ]
    assert_same_rows(mix_adjusted_rent_index(spark, awkward_dir), expected)


def test_ridge_effects_handle_skewed_keys_and_isolated_level(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([None, rng.randrange(60)]), level, rng.gauss(level / 20, 0.3))
        for level in (rng.choice([0, rng.randrange(25)]) for _ in range(1500))
    ] + [(99, 99, 5.0), (99, 99, 9.0)]
    df = create_small_dataframe(spark, rows, "segment int, level int, response double")
    effects_df = fit_ridge_effects(df, ["segment"], "level", "response", penalty=10)
    assert_same_rows(
        effects_df.drop("rows"), fit_least_squares(rows, 10).items(), tolerance=1e-7
    )


def test_agency_factors_match_ridge_regression(spark, awkward_dir):
    listings_sql = f"({sql_definition('current_listings')}) WHERE has_valid_price AND agency_name <> ''"
    columns = f"{SEGMENT_KEY}, upper(agency_name), ln(weekly_rent)"
    rows = query(awkward_dir, f"SELECT {columns} FROM {listings_sql}")
    expected = [
        (agency, sum(row[1] == agency for row in rows), math.exp(effect))
        for agency, effect in fit_least_squares(rows, penalty=10).items()
    ]
    assert_same_rows(agency_rent_effects(spark, awkward_dir), expected, tolerance=1e-7)

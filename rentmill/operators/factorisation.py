"""Non-negative matrix factorisation (NMF) of a sparse, fixed-width matrix with any number of rows.

Uses hierarchical alternating least squares (Cichocki and Phan, 2009). In each iteration, every task
fits its rows to the current factors and emits sufficient statistics whose size is independent of
the row count. Only those statistics and the factors are collected or broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, sqrt, transform

from rentmill.operators.bounded import collect_bounded
from rentmill.workspace import snapshot

INNER_ITERATIONS = 20
SEED_ROWS_PER_FACTOR = 20


def fit_nmf(
    df: DataFrame, num_features: int, num_factors: int, tolerance: float = 2e-3
) -> np.ndarray:
    """Fit up to ``num_factors`` unit-norm factors whose non-negative combinations approximate rows.

    Each row has positive ``values`` at the distinct indices in ``slots``, all below
    ``num_features``. Iteration stops once the relative gain in explained sum of squares is at most
    ``tolerance``. That sum is non-decreasing and bounded, so the loop always terminates.
    """
    # Deduplicate rows: n identical rows contribute the same sum of squares as a single row scaled
    # by sqrt(n).
    scaled_values = transform("values", lambda value: value * sqrt("count")).alias(
        "values"
    )
    df = snapshot(df.groupBy("slots", "values").count().select("slots", scaled_values))
    factors = _initialise_factors(df, num_features, num_factors)
    explained = 0.0
    while len(factors):
        gram, cross_products = _compute_sufficient_statistics(df, factors)
        prev_explained = explained
        explained = np.sum(2 * cross_products * factors - gram @ factors * factors)
        factors = _solve_nnls(gram, cross_products, factors)
        norms = np.linalg.norm(factors, axis=1)
        factors = factors[norms > 0] / norms[norms > 0, None]
        if explained - prev_explained <= tolerance * explained:
            break
    return factors


def _initialise_factors(
    df: DataFrame, num_features: int, num_factors: int
) -> np.ndarray:
    """Select initial factors from the highest-norm rows, greedily taking the largest residual."""
    squared_norm = aggregate("values", lit(0.0), lambda acc, x: acc + x * x)
    candidates_df = df.orderBy(squared_norm.desc(), "slots", "values").limit(
        SEED_ROWS_PER_FACTOR * num_factors
    )
    table = candidates_df.toArrow()
    row_indices, col_indices, values = _to_coo_arrays(table)
    candidates = np.zeros((len(table), num_features), np.float32)
    candidates[row_indices, col_indices] = values
    residuals, selected = candidates.copy(), []
    while (
        len(selected) < num_factors
        and (norms := np.linalg.norm(residuals, axis=1)).max(initial=0) > 1e-3
    ):
        selected.append(norms.argmax())
        direction = residuals[selected[-1]] / norms.max()
        residuals -= np.outer(residuals @ direction, direction)
    seeds = candidates[selected].astype(float)
    return seeds / np.linalg.norm(seeds, axis=1, keepdims=True)


def _compute_sufficient_statistics(
    df: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return W'W and W'X, where X is the input matrix and W its fitted loadings on ``factors``."""
    num_factors, num_features = factors.shape
    broadcast_factors = df.sparkSession.sparkContext.broadcast(factors)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_factors = broadcast_factors.value
        sums = np.zeros((num_factors, num_factors + num_features))
        for batch in batches:
            row_indices, col_indices, values = _to_coo_arrays(batch)
            products = (values * factor[col_indices] for factor in local_factors)
            projections = np.array(
                [np.bincount(row_indices, product, len(batch)) for product in products]
            )
            loadings = _solve_nnls(
                local_factors @ local_factors.T,
                projections,
                np.zeros(projections.shape),
            )
            sums[:, :num_factors] += loadings @ loadings.T
            sums[:, num_factors:] += [
                np.bincount(col_indices, values * w[row_indices], num_features)
                for w in loadings
            ]
        yield pa.record_batch({"factor": np.arange(num_factors), "sums": list(sums)})

    sums_df = (
        df.mapInArrow(compute_partial_sums, "factor bigint, sums array<double>")
        .groupBy("factor")
        .agg(Summarizer.sum(array_to_vector("sums")))
    )
    sums = np.array(
        [
            vector.toArray()
            for _, vector in sorted(collect_bounded(sums_df, num_factors, "factors"))
        ]
    )
    broadcast_factors.destroy()
    return sums[:, :num_factors], sums[:, num_factors:]


def _solve_nnls(
    gram: np.ndarray, rhs: np.ndarray, initial_guess: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent on the normal equations."""
    solution = initial_guess.copy()
    for _ in range(INNER_ITERATIONS):
        for i in np.flatnonzero(gram.diagonal()):
            step = (rhs[i] - gram[i] @ solution) / gram[i, i]
            solution[i] = np.maximum(solution[i] + step, 0)
    return solution


def _to_coo_arrays(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["slots"]).to_numpy()
    )
    return row_indices, *(
        pc.list_flatten(batch[name]).to_numpy() for name in ("slots", "values")
    )

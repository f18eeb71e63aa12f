"""Least-squares effects of one factor, with fixed effects for any number of segments.

The model is ``response = segment effect + factor effect``. Demeaning within each segment eliminates
the segment effects, which leaves one normal equation per factor level. Rows are pre-aggregated to
one cell per segment and level, so segment size does not matter.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.window import WindowSpec

from rentmill.operators.bounded import collect_bounded, create_small_dataframe
from rentmill.workspace import IterationState, snapshot

MAX_PERIODS = 1200


def fit_period_effects(
    df: DataFrame, segment_cols: Sequence[str], period_col: str, response_col: str
) -> DataFrame:
    """Return each period's row count (``rows``) and ``effect`` relative to the earliest period.

    There are few periods, so the normal equations are aggregated in Spark and solved on the driver.
    The effect is null for a period that is not connected to the earliest through shared segments.
    """
    cells_df = snapshot(_aggregate_cells(df, segment_cols, period_col, response_col))
    period_rows = collect_bounded(
        cells_df.select(period_col).distinct(), MAX_PERIODS, "periods"
    )
    periods = sorted(value for (value,) in period_rows)
    schema = f"{period_col} {df.schema[period_col].dataType.simpleString()}, rows bigint, effect double"
    if not periods:
        return create_small_dataframe(df.sparkSession, [], schema)

    segment_window = Window.partitionBy(*segment_cols)
    period_counts = [
        F.sum(when(col(period_col) == p, col("rows")).otherwise(0)) for p in periods
    ]
    overlap_aggs = [
        F.sum(col("share") * col("segment_rows")[i]) for i in range(len(periods))
    ]
    equations_df = (
        _demean_by_segment(cells_df, segment_window)
        .withColumn(
            "segment_rows",
            array(*(count.over(segment_window) for count in period_counts)),
        )
        .groupBy(period_col)
        .agg(F.sum("rows"), F.sum("excess"), array(*overlap_aggs))
    )
    _, counts, rhs, overlap = zip(
        *sorted(collect_bounded(equations_df, MAX_PERIODS, "periods"))
    )
    effects = _solve_with_reference_level(
        np.diag(counts) - np.array(overlap), np.array(rhs)
    )
    return create_small_dataframe(
        df.sparkSession, zip(periods, counts, effects, strict=True), schema
    )


def fit_ridge_effects(
    df: DataFrame,
    segment_cols: Sequence[str],
    factor_col: str,
    response_col: str,
    penalty: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each non-null level's row count (``rows``) and ``effect`` under an L2 ``penalty``.

    There may be as many levels as rows, so the coefficient matrix is never materialised. The
    preconditioned conjugate gradient solver keeps the unknowns in a DataFrame and makes one pass
    over the cells per iteration, until every preconditioned residual is within ``tolerance``.
    """
    segment_window = Window.partitionBy(*segment_cols)
    cells_df = _demean_by_segment(
        _aggregate_cells(df, segment_cols, factor_col, response_col), segment_window
    ).persist()
    row_count = col("rows")
    share = col("share")
    direction = col("direction")
    multi_level_df = cells_df.where(share < 1)
    demeaned_term = row_count * (
        direction - F.sum(share * direction).over(segment_window)
    )

    def matvec(levels_df: DataFrame) -> DataFrame:
        directions_df = levels_df.select(factor_col, direction)
        terms_df = multi_level_df.join(directions_df, factor_col, "left").select(
            factor_col, demeaned_term
        )
        return terms_df.union(directions_df.select(factor_col, penalty * direction))

    try:
        equations_df = cells_df.groupBy(factor_col).agg(
            F.sum(row_count).alias("rows"),
            F.sum("excess").alias("residual"),
            (F.sum(row_count * (1 - share)) + penalty).alias("diagonal"),
        )
        solution_df = solve_conjugate_gradient(
            snapshot(equations_df), factor_col, matvec, tolerance
        )
        return solution_df.select(factor_col, "rows", col("solution").alias("effect"))
    finally:
        cells_df.unpersist()


def solve_conjugate_gradient(
    equations_df: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve a positive definite system with one row per unknown, adding a ``solution`` column.

    Each row holds its right-hand side in ``residual`` and its ``diagonal`` coefficient. ``matvec``
    multiplies the matrix by the ``direction`` column and returns (key, term) rows that are summed
    per key. Each iteration's inner products are collected as metrics while its state is written.
    Raises ``ArithmeticError`` if ``tolerance`` is not reached within ``max_iterations``.
    """
    solution, residual, diagonal, direction, product = map(
        col, ("solution", "residual", "diagonal", "direction", "image")
    )
    preconditioned_residual = residual / diagonal
    metric_aggs = {
        "correction": F.max(F.abs(preconditioned_residual)),
        "size": F.sum(residual * preconditioned_residual),
        "curvature": F.sum(direction * product),
        "overlap": F.sum(preconditioned_residual * product),
        "image_size": F.sum(product * product / diagonal),
    }
    unknowns_df = equations_df.withColumns(
        {"solution": lit(0.0), "direction": preconditioned_residual}
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in (*unknowns_df.columns, "image")
        if name != key
    ]
    state = IterationState()
    for _ in range(max_iterations):
        terms_df = matvec(unknowns_df).toDF(key, "image")
        evaluated_df = (
            unknowns_df.unionByName(terms_df, allowMissingColumns=True)
            .groupBy(key)
            .agg(*sum_aggs)
        )
        unknowns_df, metrics = state.advance(evaluated_df, **metric_aggs)
        if (metrics["correction"] or 0.0) <= tolerance:
            return unknowns_df
        alpha = metrics["size"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image_size"] - 2 * metrics["overlap"])
            / metrics["size"]
        )
        updates = {
            "solution": solution + alpha * direction,
            "residual": residual - alpha * product,
        }
        next_direction = preconditioned_residual + beta * direction
        unknowns_df = (
            unknowns_df.withColumns(updates)
            .withColumn("direction", next_direction)
            .drop("image")
        )
    raise ArithmeticError(
        f"The effects of {key} have not converged after {max_iterations} steps."
    )


def _aggregate_cells(
    df: DataFrame, segment_cols: Sequence[str], factor_col: str, response_col: str
) -> DataFrame:
    return df.groupBy(*segment_cols, factor_col).agg(
        F.count("*").alias("rows"), F.sum(response_col).alias("total")
    )


def _demean_by_segment(cells_df: DataFrame, segment_window: WindowSpec) -> DataFrame:
    """Add each cell's ``share`` of its segment's rows and its demeaned total, ``excess``."""
    share = col("rows") / F.sum("rows").over(segment_window)
    demeaned_total = col("total") - share * F.sum("total").over(segment_window)
    return cells_df.withColumns({"share": share, "excess": demeaned_total})


def _solve_with_reference_level(
    matrix: np.ndarray, rhs: np.ndarray
) -> list[float | None]:
    """Solve with the first level fixed at 0, returning None for levels not connected to it."""
    connected = np.arange(len(matrix)) == 0
    for _ in matrix:
        connected |= (matrix[connected] != 0).any(axis=0)
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(matrix))
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return [
        float(effect) if is_connected else None
        for effect, is_connected in zip(effects, connected, strict=True)
    ]

"""An interpretable quality classifier whose predictions are sums of lookup table entries.

It is a generalised additive model with pairwise interactions, based on Lou et al., "Accurate
Intelligible Models with Pairwise Interactions" (2013). Boosting cycles through the features, fits a
shallow tree to each one alone and adds the tree to that feature's lookup table. The pairs that best
explain the residuals are then fitted with two-dimensional tables in the same way.

Training uses a bounded sample. Scoring is a single pass over the corpus, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rentmill.llm.arrays import iter_text_slices
from rentmill.llm.cluster import ship_library
from rentmill.llm.quality.examples import (
    Examples,
    bin_features,
    histogram,
    leaf_value,
    newton_terms,
    sigmoid,
)
from rentmill.llm.text.statistics import build_feature_matrix, compute_text_counts

BINS = 128
PAIR_BINS = 16
SHRINKAGE = 5.0
MIN_SCORE = 0.3


@dataclass(frozen=True)
class AdditiveModel:
    """Models the log odds of label 1 as ``intercept`` plus one entry per feature and pair table."""

    intercept: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pair_cuts: list[np.ndarray]
    pairs: np.ndarray
    pair_tables: np.ndarray

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions: one row per feature, then one row per pair."""
        cells = _pair_cells(bin_features(features, self.pair_cuts), self.pairs)
        main_effects = np.take_along_axis(
            self.tables, bin_features(features, self.cuts), 1
        )
        return np.concatenate(
            [main_effects, np.take_along_axis(self.pair_tables, cells, 1)]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        return sigmoid(sum(self.contributions(features), start=self.intercept))


def fit_additive_model(
    examples: Examples,
    rounds: int = 60,
    interactions: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit each table for ``rounds`` boosting rounds. With no examples, every probability is 0.5."""
    cuts = examples.cut_points(BINS)
    pair_cuts = examples.cut_points(PAIR_BINS)
    log_odds = np.full(len(examples.labels), examples.prior)

    def boost(
        binned: np.ndarray, num_bins: int, fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        tables = np.zeros((len(binned), num_bins))
        for _ in range(rounds):
            for table, bins in zip(tables, binned, strict=True):
                sums = histogram(
                    bins, newton_terms(log_odds, examples.labels), num_bins
                )
                step = learning_rate * fit_tree(sums)
                table += step
                log_odds[:] += step[bins]
        return tables

    tables = boost(bin_features(examples.features, cuts), BINS, _fit_interval_tree)
    coarse_bins = bin_features(examples.features, pair_cuts)
    pairs = _select_interaction_pairs(
        coarse_bins, newton_terms(log_odds, examples.labels), interactions
    )
    pair_tables = boost(
        _pair_cells(coarse_bins, pairs), PAIR_BINS**2, _fit_quadrant_tree
    )
    return AdditiveModel(examples.prior, cuts, tables, pair_cuts, pairs, pair_tables)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed from each row's full ``text``.

    The score depends only on the text, so duplicate rows are kept and score the same. A null text
    is scored as empty. Other columns pass through, except that an existing ``score`` is replaced.
    """
    ship_library(docs.sparkSession)
    return docs.withColumn("score", _score_column(model))


def filter_by_quality_score(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_documents`` score is at least ``min_score``."""
    ship_library(docs.sparkSession)
    return docs.where(_score_column(model) >= min_score)


def _score_column(model: AdditiveModel) -> Column:
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in iter_text_slices(texts):
            scores[chunk] = model.predict(
                build_feature_matrix(compute_text_counts(texts[chunk]))
            )
        return pa.array(scores)

    return arrow_udf(quality_score, "double")("text")


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * leaf_value(sums, SHRINKAGE)


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree to one feature's histogram and return the leaf value for each bin."""
    total = sums.sum(1, keepdims=True)
    left = sums.cumsum(1)[:, :-1]
    gains = _gain(left) + _gain(total - left) - _gain(total)
    if depth == 0 or gains.max(initial=0) <= 1e-9:
        return np.full(sums.shape[1], leaf_value(total, SHRINKAGE))
    children = np.split(sums, [gains.argmax() + 1], axis=1)
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return the residual and Hessian sums per quadrant for every (row, column) split of a grid."""
    top_left = sums.reshape(2, PAIR_BINS, PAIR_BINS).cumsum(1).cumsum(2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree that splits each of two features once and return the leaf value for each cell."""
    quadrants = _quadrant_sums(sums)
    split_row, split_column = divmod(_gain(quadrants).sum(0).argmax(), PAIR_BINS)
    values = leaf_value(quadrants[:, :, split_row, split_column], SHRINKAGE)
    rows, columns = np.divmod(np.arange(PAIR_BINS**2), PAIR_BINS)
    return values[2 * (rows > split_row) + (columns > split_column)]


def _select_interaction_pairs(
    bins: np.ndarray, terms: np.ndarray, num_pairs: int
) -> np.ndarray:
    """Return the feature pairs with the highest gain from a single quadrant tree."""

    def compute_pair_gain(pair: tuple[int, int]) -> float:
        sums = histogram(_pair_cells(bins, np.array([pair]))[0], terms, PAIR_BINS**2)
        return _gain(_quadrant_sums(sums)).sum(0).max()

    ranked = sorted(
        combinations(range(len(bins)), 2), key=compute_pair_gain, reverse=True
    )
    return np.array(ranked[:num_pairs], np.int64).reshape(-1, 2)


def _pair_cells(bins: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return bins[pairs[:, 0]] * PAIR_BINS + bins[pairs[:, 1]]

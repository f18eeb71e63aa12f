"""Labelled training examples and boosting utilities shared by both quality models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from rentmill.llm.arrays import Lists, iter_text_slices, unpack_column
from rentmill.llm.cluster import ship_library
from rentmill.llm.sampling import hash_sample
from rentmill.llm.text.statistics import (
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)

MAX_EXAMPLES = 30_000


@dataclass(frozen=True)
class Examples:
    """Training data with one row of ``features`` for each of the ``labels``, which are 0 or 1."""

    features: np.ndarray
    labels: np.ndarray

    @property
    def prior(self) -> float:
        """The smoothed log odds of label 1, or zero if there are no examples."""
        num_positive = self.labels.sum()
        return float(np.log((num_positive + 1) / (len(self.labels) - num_positive + 1)))

    def cut_points(self, num_bins: int) -> list[np.ndarray]:
        """Return up to ``num_bins - 1`` cuts per feature, each midway between two observed values.

        Half of them follow the quantiles. The rest are evenly spaced over the feature's range, so
        that a small number of outliers can still be separated.
        """
        fractions = np.arange(1, num_bins // 2) / (num_bins // 2)
        cuts = []
        for column in self.features.T:
            values = np.unique(column)
            if len(values) < 2:
                cuts.append(np.empty(0))
                continue
            candidates = np.concatenate(
                [np.quantile(column, fractions), values[0] + np.ptp(values) * fractions]
            )
            upper_idx = np.unique(
                np.searchsorted(values, candidates, "right").clip(1, len(values) - 1)
            )
            cuts.append((values[upper_idx - 1] + values[upper_idx]) / 2)
        return cuts


def collect_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> Examples:
    """Collect features for up to ``max_examples`` labelled documents, sampled by ``doc_id`` hash.

    The same limit bounds the single broadcast and the rows collected to the driver. Labels other
    than 0 and 1, and labels with no matching document, are ignored. Each id is deduplicated to its
    lowest label and, if it has several texts, the one with the most words.
    """
    ship_library(docs.sparkSession)
    valid_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    table = (
        docs.select("doc_id", "text")
        .join(broadcast(hash_sample(valid_labels, "doc_id", max_examples)), "doc_id")
        .select(
            "doc_id",
            "label",
            arrow_udf(_extract_features, "array<double>")("text").alias("row"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("row").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = unpack_column(table, "features").reshape(-1, len(FEATURES))
    return Examples(features, table["label"].to_numpy())


def bin_features(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Return the bin index (number of ``cuts`` below the value) per feature (row) and text (column)."""
    return np.stack(list(map(np.searchsorted, cuts, features.T)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def newton_terms(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return two rows: each example's residual and the Hessian of its log loss."""
    predicted = sigmoid(log_odds)
    return np.stack([labels - predicted, predicted * (1 - predicted)])


def histogram(bins: np.ndarray, terms: np.ndarray, num_bins: int) -> np.ndarray:
    """Sum both rows of ``newton_terms`` per bin."""
    return np.stack([np.bincount(bins, row, num_bins) for row in terms]).astype(
        float, copy=False
    )


def leaf_value(sums: np.ndarray, shrinkage: float) -> np.ndarray:
    """Return the Newton step for summed ``newton_terms``."""
    return sums[0] / (sums[1] + shrinkage)


def _extract_features(texts: pa.Array) -> pa.Array:
    feature_chunks = [
        build_feature_matrix(compute_text_counts(texts[chunk])).ravel()
        for chunk in iter_text_slices(texts)
    ]
    bounds = np.arange(len(texts) + 1) * len(FEATURES)
    return Lists(np.concatenate([np.empty(0), *feature_chunks]), bounds).to_arrow()

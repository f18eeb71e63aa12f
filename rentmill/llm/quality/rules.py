"""Quality filtering with two heuristic rules and learned rules (gradient-boosted trees).

Monotonic constraints ensure that more of a known defect never raises a score, even with noisy
labels. Training uses a bounded sample. Scoring is a single pass over the corpus, with no shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rentmill.llm.arrays import iter_text_slices
from rentmill.llm.cluster import ship_library
from rentmill.llm.quality.examples import Examples
from rentmill.llm.quality.trees import Forest, fit_forest
from rentmill.llm.text.statistics import (
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# -1 makes the score non-increasing in the feature; 1 would make it non-decreasing.
MONOTONIC_CONSTRAINTS = {
    "symbol_share": -1,
    "upper_share": -1,
    "exclamations_per_word": -1,
    "long_word_share": -1,
    "stutter_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}


def fit_rules(
    examples: Examples, constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS
) -> Forest:
    """Fit boosted trees on the text features, with monotonic ``constraints`` by feature name."""
    if unknown := sorted(set(constraints) - set(FEATURES)):
        raise ValueError(f"There are no features named {unknown}.")
    return fit_forest(examples, [constraints.get(name, 0) for name in FEATURES])


def apply_quality_rules(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add text statistics and quality filter results, computed on each row's full ``text``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and
      characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``score``: the model's prediction.
    - ``kept``: passes the heuristic rules and scores at least ``min_score``.

    Null text is treated as empty, so its counts are 0. Duplicate rows are preserved and get the
    same results. Existing columns with the names above are overwritten; all others pass through.
    """
    ship_library(docs.sparkSession)

    def text_quality(texts: pa.Array) -> pa.Array:
        output_counts = np.empty((len(REPORTED_COUNTS), len(texts)), np.int64)
        scores = np.empty(len(texts))
        for chunk in iter_text_slices(texts):
            counts = compute_text_counts(texts[chunk])
            output_counts[:, chunk] = [counts[name] for name in REPORTED_COUNTS]
            scores[chunk] = model.predict(build_feature_matrix(counts))
        return pa.StructArray.from_arrays(
            [*output_counts, scores], [*REPORTED_COUNTS, "score"]
        )

    count_fields = ", ".join(f"{name} bigint" for name in REPORTED_COUNTS)
    stats = arrow_udf(text_quality, f"{count_fields}, score double")("text")
    n_words = stats["n_words"]
    failed = (n_words < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * n_words
    )
    return docs.withColumns(
        {
            **{name: stats[name] for name in REPORTED_COUNTS},
            "base_failed": failed,
            "kept": ~failed & (stats["score"] >= min_score),
            "score": stats["score"],
        }
    )

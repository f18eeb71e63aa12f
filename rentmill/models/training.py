"""Shared training utilities: token features, a time-based split and model persistence."""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    lit,
    transform,
)

from rentmill.functions.text import prose, words
from rentmill.repair.amenities import amenity_list
from rentmill.sources.filesystem import Folder
from rentmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rows ingested before this timestamp are used for training; the rest are held out for evaluation.
DEFAULT_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def ingested_before(cutoff: datetime) -> Column:
    """Return true for rows ingested before ``cutoff``, which are eligible for training."""
    return col("_ingested_at") < lit(cutoff)


def build_attribute_tokens(*columns: str) -> Column:
    """Build one token per column, such as ``@state=NSW``. Null values also produce a token."""
    return array(*(concat_ws("=", lit(f"@{name}"), name) for name in columns))


def build_amenity_tokens() -> Column:
    """Build one token per listing amenity."""
    return transform(amenity_list(col("amenities")), lambda a: concat(lit("@has="), a))


def build_word_tokens() -> Column:
    """Return the distinct words in a listing's full description, with markup removed."""
    return array_distinct(words(prose(col("description"))))


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save a new model version under ``models/<name>``, then write its completion marker."""
    folder = Folder(warehouse.spark, f"{warehouse.root}/models/{name}")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(f"{folder.path}/{version}")
    folder.create_text(f"{version}.complete", "")
    log.info("Stored version %s of model %s.", version, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of model ``name`` that has a completion marker."""
    folder = Folder(warehouse.spark, f"{warehouse.root}/models/{name}")
    marker = folder.last_name("*.complete")
    if marker is None:
        raise FileNotFoundError(f"There is no model at {folder.path}.")
    return PipelineModel.load(f"{folder.path}/{marker.removesuffix('.complete')}")


def report_model_metrics(
    metrics_df: DataFrame, warehouse: Warehouse, name: str
) -> None:
    """Write a model's single row of metrics to ``quality/<name>`` and log it."""
    saved_metrics = warehouse.materialize(metrics_df, "quality", name)
    log.info("Quality of %s: %s", name, saved_metrics.first().asDict())

"""Source configuration and run metadata for ingestion.

Sources are defined in a YAML file or three small config tables, so adding one needs no code change.
"""

import uuid
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Row, SparkSession

from rentmill.listing import FEED_FIELDS
from rentmill.operators.bounded import collect_bounded
from rentmill.sources.inputs import read_input

DEFAULT_MIN_ROWS = 100
MAX_SETTINGS_ROWS = 100_000


@dataclass(frozen=True)
class QualityRule:
    """A row-level (``not_null``, ``not_empty_string``) or batch-level (``min_row_count``) check."""

    name: str
    check: str
    column: str | None = None
    threshold: int | None = None
    action: str | None = None
    rule_id: int | None = None

    @property
    def min_rows(self) -> int:
        return DEFAULT_MIN_ROWS if self.threshold is None else self.threshold

    @property
    def stops_load(self) -> bool:
        return self.action == "raise_error"


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for one source: CSV dialect, column mappings, quality rules and target table.

    With ``strict``, the load fails if a record on disk has more or fewer fields than its header.
    """

    name: str
    headers: Mapping[str, str]
    rules: tuple[QualityRule, ...] = ()
    encoding: str = "utf-8"
    delimiter: str = ","
    strip_markup: bool = True
    strict: bool = False
    source_file: str | None = None
    bronze_schema: str = "bronze"
    bronze_table: str = "bronze_rentals"
    load_strategy: str = "truncate_and_insert"

    @property
    def row_count_rules(self) -> list[QualityRule]:
        return [rule for rule in self.rules if rule.check == "min_row_count"]


@dataclass(frozen=True)
class Run:
    """The run ID and ingestion timestamp added to each row of a load. Reuse the ID to resume it."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    ingested_at: datetime = field(default_factory=lambda: datetime.now(UTC))


# Default rules for listing sources that do not configure their own.
STANDARD_RULES = (
    QualityRule("not_null_locality", "not_null", "locality", action="log_warning"),
    QualityRule(
        "price_not_empty", "not_empty_string", "price_display_raw", action="log_warning"
    ),
    QualityRule(
        "row_count_minimum", "min_row_count", threshold=100, action="raise_error"
    ),
)

FEED_SPEC = DatasetSpec(
    "listing_feed", FEED_FIELDS, STANDARD_RULES, source_file="listings.csv"
)

# Fixed run metadata for trial jobs (called without a run or a target), so their results are
# reproducible.
DEFAULT_RUN = Run("run-1", datetime(2026, 1, 15, tzinfo=UTC))

_YAML_OPTIONS = (
    "source_file",
    "encoding",
    "delimiter",
    "strip_markup",
    "strict",
    "bronze_schema",
    "bronze_table",
    "load_strategy",
)


def resolve_run(target: object, run: Run | None) -> Run:
    """Return ``run`` if provided, a new run if ``target`` is set, or ``DEFAULT_RUN`` otherwise.

    Using a fixed ID for a caller's target would make a second batch look like a retry of the first.
    """
    return run or (DEFAULT_RUN if target is None else Run())


def read_yaml(path: str | Path) -> dict:
    """Parse a YAML config file. Requires PyYAML."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading settings from a file needs PyYAML.") from error
    return yaml.safe_load(Path(path).read_text(encoding="utf-8"))


def load_specs_from_yaml(path: str | Path) -> dict[str, DatasetSpec]:
    """Load dataset specs from the ``datasets`` key of a YAML file."""
    datasets = read_yaml(path)["datasets"]
    return {name: _spec_from_mapping(name, config) for name, config in datasets.items()}


def _spec_from_mapping(name: str, config: Mapping) -> DatasetSpec:
    headers = {
        column["target_name"]: column["csv_name"] for column in config["columns"]
    }
    rules = tuple(
        QualityRule(
            name=rule["rule"],
            check=rule["check"],
            column=rule.get("column"),
            threshold=rule.get("threshold"),
            action=rule.get("action"),
        )
        for rule in config.get("quality_checks") or ()
    )
    options = {option: config[option] for option in _YAML_OPTIONS if option in config}
    return DatasetSpec(name, headers, rules, **options)


def load_rules_from_table(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[QualityRule, ...]]:
    """Load each dataset's rules from the ``quality_rules`` table, ordered by rule ID."""
    rules = defaultdict(list)
    for row in sorted(
        _collect_settings_rows(spark, data_dir, "quality_rules"),
        key=lambda r: r.rule_id,
    ):
        rule = QualityRule(
            name=row.rule_name,
            check=row.check_type,
            column=row.target_name,
            threshold=row.threshold,
            action=row.fail_action,
            rule_id=row.rule_id,
        )
        rules[row.dataset].append(rule)
    return {dataset: tuple(dataset_rules) for dataset, dataset_rules in rules.items()}


def load_specs_from_tables(spark: SparkSession, data_dir: str) -> list[DatasetSpec]:
    """Load dataset specs from ``dataset_specs``, ``column_mappings`` and ``quality_rules``."""
    rules = load_rules_from_table(spark, data_dir)
    headers = defaultdict(dict)
    for row in _collect_settings_rows(spark, data_dir, "column_mappings"):
        headers[row.dataset][row.target_name] = row.csv_name
    return [
        DatasetSpec(
            name=row.dataset,
            headers=headers[row.dataset],
            rules=rules.get(row.dataset, ()),
            encoding=row.file_encoding,
            delimiter=row.field_delimiter,
            strip_markup=row.strip_markup,
        )
        for row in sorted(_collect_settings_rows(spark, data_dir, "dataset_specs"))
    ]


def _collect_settings_rows(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    return collect_bounded(
        read_input(spark, data_dir, name), MAX_SETTINGS_ROWS, f"rows in {name}"
    )

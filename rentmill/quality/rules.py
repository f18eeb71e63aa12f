"""Row-level quality rules. Failing rows are flagged, never dropped, regardless of rule action."""

import logging
import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    ifnull,
    inline,
    lit,
    ltrim,
    struct,
    when,
)

from rentmill.functions.text import WHITE_SPACE
from rentmill.operators.columns import named
from rentmill.settings import QualityRule

log = logging.getLogger(__name__)

RulesByDataset = Mapping[str, Sequence[QualityRule]]


def flag_null(rule_name: str, column: str) -> Column:
    """Return a warning if the column is null, otherwise null. Empty strings pass."""
    return when(named(column).isNull(), f"WARN:{rule_name}:null_{column}")


def flag_blank(rule_name: str, column: str) -> Column:
    """Return a warning if the column is null, empty or whitespace-only, otherwise null."""
    trimmed = ltrim(named(column), lit(WHITE_SPACE))
    return when(ifnull(trimmed, lit("")) == "", f"WARN:{rule_name}:empty_{column}")


ROW_CHECKS = {"not_null": flag_null, "not_empty_string": flag_blank}


def get_applicable_row_rules(
    rules: Iterable[QualityRule], columns: Collection[str]
) -> list[QualityRule]:
    """Return the row-level rules that apply to ``columns`` and log the rest as skipped."""
    applicable_rules = []
    for rule in rules:
        if rule.check == "min_row_count":
            log.info(
                "Skipped rule %s for single rows: it judges a whole batch.", rule.name
            )
        elif rule.check not in ROW_CHECKS:
            log.warning("Skipped rule %s: unknown check %r.", rule.name, rule.check)
        elif rule.column not in columns:
            log.warning(
                "Skipped rule %s: there is no column %r.", rule.name, rule.column
            )
        else:
            applicable_rules.append(rule)
    return applicable_rules


def apply_quality_rules(rows: DataFrame, rules: Iterable[QualityRule]) -> DataFrame:
    """Add ``_dq_warnings``: pipe-delimited warnings in rule order, or an empty string if none."""
    return _with_warnings(
        rows,
        [
            _build_warning(rule)
            for rule in get_applicable_row_rules(rules, rows.columns)
        ],
    )


def apply_dataset_rules(
    rows: DataFrame, rules: RulesByDataset, columns: Collection[str]
) -> DataFrame:
    """Add ``_dq_warnings`` by checking ``columns`` against the rules for each row's ``dataset``."""
    dataset_rules = _flatten_dataset_rules(rules, columns)
    return _with_warnings(
        rows,
        [
            when(col("dataset") == dataset, _build_warning(rule))
            for dataset, rule in dataset_rules
        ],
    )


def build_violation_flags(
    rules: Iterable[QualityRule], columns: Collection[str]
) -> list[tuple[QualityRule, Column]]:
    """Pair each rule that applies to ``columns`` with a boolean violation flag."""
    return [
        (rule, _build_warning(rule).isNotNull())
        for rule in get_applicable_row_rules(rules, columns)
    ]


def build_dataset_violation_flags(
    rules: RulesByDataset, columns: Collection[str]
) -> list[tuple[QualityRule, Column]]:
    """Apply ``build_violation_flags`` per source, scoping each flag to its own ``dataset``."""
    return [
        (rule, (col("dataset") == dataset) & is_violated)
        for dataset in rules
        for rule, is_violated in build_violation_flags(rules[dataset], columns)
    ]


def count_warnings(
    rows: DataFrame, rules: RulesByDataset, columns: Collection[str]
) -> DataFrame:
    """Count rows flagged by each rule and by ``any`` rule per dataset, in a single aggregation."""
    dataset_rules = _flatten_dataset_rules(rules, columns)
    flags = [
        (col("dataset") == dataset) & _build_warning(rule).isNotNull()
        for dataset, rule in dataset_rules
    ]

    def build_counts(
        dataset: Column, rule_id: int | None, rule_name: str, flag: Column
    ) -> Column:
        return struct(
            dataset.alias("owner"),
            lit(rule_id).cast("bigint").alias("rule_id"),
            lit(rule_name).alias("rule_name"),
            count("*").alias("total_rows"),
            count_if(flag).alias("flagged_rows"),
        )

    rule_counts = [
        build_counts(lit(dataset), rule.rule_id, rule.name, flag)
        for (dataset, rule), flag in zip(dataset_rules, flags, strict=True)
    ]
    rule_counts.append(
        build_counts(
            col("dataset"), None, "any", reduce(operator.or_, flags, lit(False))
        )
    )
    return (
        rows.groupBy("dataset")
        .agg(array(*rule_counts).alias("lines"))
        .select("dataset", inline("lines"))
        .where(col("owner") == col("dataset"))
        .drop("owner")
    )


def _flatten_dataset_rules(
    rules: RulesByDataset, columns: Collection[str]
) -> list[tuple[str, QualityRule]]:
    return [
        (dataset, rule)
        for dataset in rules
        for rule in get_applicable_row_rules(rules[dataset], columns)
    ]


def _build_warning(rule: QualityRule) -> Column:
    return ROW_CHECKS[rule.check](rule.name, rule.column)


def _with_warnings(rows: DataFrame, warnings: Sequence[Column]) -> DataFrame:
    return rows.withColumn("_dq_warnings", concat_ws("|", *warnings))

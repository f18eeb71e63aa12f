"""Skew-tolerant operators on the time-ordered rows of each key.

A window partitioned by key alone would sort a hot key in one task. These operators partition by key
and hour, then use a second window over only the first and last row of each hour to resolve values
across hour boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from rentmill.functions.calendar import utc_hour


def with_previous(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none."""
    values_struct = struct(*columns)
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col, tiebreak_col)
    boundary_window = Window.partitionBy(key, "_lane").orderBy(time_col, tiebreak_col)
    return (
        df.withColumn("_hour", utc_hour(col(time_col)))
        .withColumn("previous", lag(values_struct).over(hour_window))
        .withColumn("_next", lead(time_col).over(hour_window))
        .withColumn("_lane", _lane("previous", "_next"))
        .withColumn(
            "previous", coalesce("previous", lag(values_struct).over(boundary_window))
        )
        .drop("_hour", "_next", "_lane")
    )


def collapse_into_periods(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse a key's consecutive rows with the same value into validity periods (SCD Type 2).

    Rows must be unique on (key, time) and have a non-null value. Each period has ``valid_from``,
    ``valid_to`` (the start of the next period), its value, the ``previous`` value and its row count
    in ``sightings``.
    """
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = (
        count("*").over(full_hour_window) - row_number().over(hour_window) + 1
    )
    has_changed = ~col(value_col).eqNullSafe(col("previous"))
    hourly_periods_df = (
        df.select(key, time_col, value_col, utc_hour(col(time_col)).alias("_hour"))
        .withColumns(
            {"previous": lag(value_col).over(hour_window), "_remaining": remaining_rows}
        )
        .where(has_changed)
        .withColumns(
            {
                "valid_to": lead(time_col).over(hour_window),
                "sightings": col("_remaining")
                - lead("_remaining", 1, 0).over(hour_window),
            }
        )
    )

    boundary_window = Window.partitionBy(key, "_lane").orderBy(time_col)
    return (
        hourly_periods_df.withColumn("_lane", _lane("previous", "valid_to"))
        .withColumns(
            {
                "previous": coalesce("previous", lag(value_col).over(boundary_window)),
                "valid_to": coalesce("valid_to", lead(time_col).over(boundary_window)),
            }
        )
        .withColumn(
            "valid_from", F.max(when(has_changed, col(time_col))).over(boundary_window)
        )
        .groupBy(key, "_lane", "valid_from", value_col)
        .agg(
            max_by("valid_to", time_col).alias("valid_to"),
            min_by("previous", time_col).alias("previous"),
            F.sum("sightings").alias("sightings"),
        )
        .select(key, "valid_from", "valid_to", value_col, "previous", "sightings")
    )


def with_period_before(
    summary: DataFrame,
    keys: Sequence[str],
    start: str,
    months: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add lagged columns from the group's previous period, if it began ``months`` earlier.

    ``columns`` maps output names to source columns. ``summary`` must have one row per group and
    period. A missing period yields nulls.
    """
    period_window = Window.partitionBy(*keys).orderBy(start)
    is_adjacent = add_months(lag(start).over(period_window), months) == col(start)
    return summary.withColumns(
        {
            name: when(is_adjacent, lag(source).over(period_window))
            for name, source in columns.items()
        }
    )


def _lane(previous_col: str, next_col: str) -> Column:
    """Return a partition key: null for the first and last row of an hour, otherwise the hour."""
    return when(col(previous_col).isNotNull() & col(next_col).isNotNull(), col("_hour"))

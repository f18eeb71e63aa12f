"""Parse listing dates from multiple source formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    substring,
    when,
)

from rentmill.functions.text import is_filled, strip_ends
from rentmill.sources.inputs import read_input

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

_YEAR = "(?<year>[0-9]{4})"
_MONTH = "(?<month>[0-9]{1,2})"
_DAY = "(?<day>[0-9]{1,2})"
_MONTH_NAME = f"(?<month>(?i:{'|'.join([*MONTH_NAMES, *_MONTH_ABBREVIATIONS])}))"

# Each pattern must match the entire string. Slash-separated dates are always day-first.
DATE_PATTERNS = {
    "iso": f"{_YEAR}-{_MONTH}-{_DAY}(?s:[T ].*)?",
    "slash": f"{_DAY}/{_MONTH}/{_YEAR}",
    "compact": _YEAR + "(?<month>[0-9]{2})(?<day>[0-9]{2})",
    "day_month": f"{_DAY} {_MONTH_NAME} {_YEAR}",
    "month_day": f"{_MONTH_NAME} {_DAY}, {_YEAR}",
}


def recover_dates(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` into ``listed_date`` and record the detected format in ``date_form``.

    ``date_form`` is a key of ``DATE_PATTERNS``, ``missing``, ``unparsed``, or ``impossible``
    if the value matches a pattern but is not a valid calendar date.
    """
    text = col("_text")
    matches = [
        when(
            text.rlike(rf"\A{pattern}\z"),
            regexp_replace(
                text, rf"\A{pattern}\z", format_name + " ${year} ${month} ${day}"
            ),
        )
        for format_name, pattern in DATE_PATTERNS.items()
    ]
    format_name, year, month, day = (col("_parts")[index] for index in range(4))
    named_month = array_position(
        lit(_MONTH_ABBREVIATIONS), lower(substring(month, 1, 3))
    )
    month_number = when(length(month) > 2, named_month.cast("string")).otherwise(month)
    parsed_date = when(
        year != "0000", concat_ws("-", year, month_number, day).try_cast("date")
    )
    format_label = (
        when(~is_filled(text), "missing")
        .when(format_name.isNull(), "unparsed")
        .when(col("listed_date").isNull(), "impossible")
        .otherwise(format_name)
    )
    return (
        df.withColumn("_text", strip_ends(col(column)))
        .withColumn("_parts", split(coalesce(*matches), " "))
        .withColumn("listed_date", parsed_date)
        .withColumn("date_form", format_label)
        .drop("_text", "_parts")
    )


def listed_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed listing date and its detected format for each Bronze row."""
    parsed_df = recover_dates(
        read_input(spark, data_dir, "bronze_rentals"), "listed_date_raw"
    )
    return parsed_df.select("row_id", "date_form", "listed_date")

"""Row filters. On stored tables, null and flag predicates are pushed down to the Parquet scan."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rentmill.functions.text import is_blank, is_filled


def filter_non_blank(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is null, empty or only spaces."""
    return rows.where(~is_blank(col(column)))


def filter_filled(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of the columns is null or empty."""
    return reduce(lambda df, column: df.where(is_filled(col(column))), columns, rows)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of the columns is null. Empty strings are kept."""
    return reduce(lambda df, column: df.where(col(column).isNotNull()), columns, rows)


def filter_valid(rows: DataFrame, *flags: str) -> DataFrame:
    """Keep rows whose boolean ``flags`` are all true."""
    return reduce(lambda df, flag: df.where(col(flag)), flags, rows)

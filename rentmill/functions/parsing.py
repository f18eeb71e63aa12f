"""Number and date parsing for the Silver layer. Unparseable strings become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

MONEY = "decimal(18,6)"
ISO_DATE_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def starts_with_digit(text: Column) -> Column:
    """Return true if the first character is an ASCII digit (``:`` follows ``9`` in ASCII)."""
    return (text >= "0") & (text < ":")


def parse_decimal(text: Column) -> Column:
    """Parse trimmed digits with an optional fractional part as an exact decimal below 1e12.

    Signs, currency symbols, commas, exponents and units are not accepted.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[0-9]++(?:\.[0-9]++)?\z"), trimmed.try_cast(MONEY))


def parse_count(text: Column, strict: bool = False) -> Column:
    """Parse a string that starts with a digit as an integer, dropping all non-digit characters.

    ``3+`` becomes 3, but ``1.5`` becomes 15. Integer overflow returns null, or raises an error if
    ``strict``. Use ``parse_leading_count`` to stop at the first non-digit instead.
    """
    digits = when(octet_length(text) == 1, text).otherwise(
        regexp_replace(text, "[^0-9]", "")
    )
    return when(starts_with_digit(text), _cast_text(digits, "int", strict))


def parse_leading_count(text: Column) -> Column:
    """Parse the leading digits as an integer: ``1.5`` becomes 1 and ``2-3`` becomes 2."""
    return when(
        starts_with_digit(text), regexp_extract(text, r"\A[0-9]++", 0).try_cast("int")
    )


def parse_iso_date(text: Column, strict: bool = False) -> Column:
    """Parse a leading ``yyyy-mm-dd`` date, ignoring any trailing time or time zone.

    An invalid calendar date returns null, or raises an error if ``strict``.
    """
    matches_format = text.rlike(rf"\A(?!0000){ISO_DATE_SHAPE}(?:\z|[T\s])")
    return when(matches_format, _cast_text(substring(text, 1, 10), "date", strict))


def _cast_text(text: Column, data_type: str, strict: bool) -> Column:
    value = text.try_cast(data_type)
    if not strict:
        return value
    return coalesce(value, raise_error(concat(lit(f"Not a valid {data_type}: "), text)))

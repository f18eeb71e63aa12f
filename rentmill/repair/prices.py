"""Weekly rents from formatted prices such as ``$650 pw``, ``$600 - $700`` or ``$2,817 / month``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_replace, split, translate, when

from rentmill.functions.aggregates import WEEKS_PER_YEAR
from rentmill.functions.text import WHITE_SPACE, is_filled
from rentmill.sources.inputs import read_input

WEEKLY_UNITS = ("pw", "p/w", "/week", "perweek")
MONTHLY_UNITS = ("pcm", "/month", "permonth")

_AMOUNT_PATTERN = r"([0-9]{1,12}+(?:\.[0-9]++)?)"
_PRICE_PATTERN = rf"(?i)\A{_AMOUNT_PATTERN}(?:-{_AMOUNT_PATTERN})?({'|'.join(WEEKLY_UNITS + MONTHLY_UNITS)})?\z"


def recover_prices(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` and add ``price_form``, an unrounded ``weekly_rent`` and ``is_range``.

    Ranges use their midpoint. Prices without a unit are treated as weekly.
    """
    price_text = col("_compact")
    captured_groups = regexp_replace(price_text, _PRICE_PATTERN, "$1 $2 $3")
    parts = when(price_text.rlike(_PRICE_PATTERN), split(captured_groups, " "))
    low, high, unit = (col("_parts")[index] for index in range(3))
    is_range = is_filled(high)
    is_monthly = lower(unit).isin(*MONTHLY_UNITS)
    amount = (
        low.cast("double") + when(is_range, high).otherwise(low).cast("double")
    ) / 2
    format_label = (
        when(~is_filled(price_text), "missing")
        .when(low.isNull(), "unparsed")
        .when(is_monthly, "monthly")
        .otherwise("weekly")
    )
    weekly_rent = when(is_monthly, amount * 12 / WEEKS_PER_YEAR).otherwise(amount)
    return (
        df.withColumn("_compact", translate(column, WHITE_SPACE + "$,", ""))
        .withColumn("_parts", parts)
        .withColumns(
            {
                "price_form": format_label,
                "weekly_rent": weekly_rent,
                "is_range": is_range,
            }
        )
        .drop("_compact", "_parts")
    )


def price_text_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover weekly rents from formatted, range and monthly prices that Silver cannot parse."""
    parsed_df = recover_prices(
        read_input(spark, data_dir, "bronze_rentals"), "price_display_raw"
    )
    return parsed_df.select("row_id", "price_form", "weekly_rent", "is_range")

"""Half-up decimal rounding (ties away from zero), as required for published metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    floor,
    sqrt,
    struct,
    transform,
    try_multiply,
    when,
)


def round_half_up(value: Column, scale: int) -> Column:
    """Round a numeric value to a decimal with ``scale`` decimal places.

    The value is first cast to nine decimal places, so a tie represented in floating point as
    400.03499999999997 still rounds up.
    """
    return F.round(value.cast("decimal(30,9)"), scale)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exactly rounded quotient of integers or decimals; null if the denominator is 0.

    The quotient is first truncated to ``scale + 1`` decimal places, which avoids double rounding
    regardless of the size of the denominator.
    """
    factor = Decimal(10) ** (scale + 1)
    truncated = call_function(
        "div", numerator * factor, when(denominator != 0, denominator)
    )
    return (truncated / factor).cast(f"decimal(18,{scale})")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(part * 100, total, 1)


def squared_millionths(amount: Column) -> Column:
    """Scale an amount with up to six decimal places to integer millionths and square it exactly."""
    millionths = (amount * 1_000_000).cast("decimal(18,0)")
    return millionths * millionths


def rounded_stddev(
    count: Column, total: Column, sum_squares: Column, fallback: Column
) -> Column:
    """Compute the sample standard deviation to two places from the sum of ``squared_millionths``.

    The half-cent comparison uses integer arithmetic, so rounding is exact. The floating-point
    ``fallback`` is used only when that arithmetic would overflow 38 digits of precision.
    """

    def compute_variance_terms(sums: Column) -> Column:
        mean = call_function("div", sums["total"], sums["count"])
        remainder = (sums["total"] % sums["count"]).cast("decimal(13,0)")
        return struct(
            (sums["count"] - 1).alias("degrees"),
            # The sum of squared deviations is "whole" minus "fraction".
            (sums["squares"] - try_multiply(mean, sums["total"] + remainder)).alias(
                "whole"
            ),
            (remainder * remainder / sums["count"]).alias("fraction"),
        )

    def compute_stddev(terms: Column) -> Column:
        integer_term = terms["whole"]
        fraction = terms["fraction"]
        dof = terms["degrees"]
        cents = floor(sqrt((integer_term.cast("double") - fraction) / dof) / 10_000)
        midpoint = (cents * 10_000 + 5_000).cast("decimal(19,0)")
        excess = integer_term - try_multiply(midpoint * midpoint, dof)
        return (cents + (excess >= ceil(fraction)).cast("int")) * Decimal("0.01")

    sums = struct(
        when(count > 1, count).alias("count"),
        (total * 1_000_000).cast("decimal(32,0)").alias("total"),
        sum_squares.alias("squares"),
    )
    # Bind each step's input to a lambda variable to avoid duplicating its expression at every use.
    exact = transform(transform(array(sums), compute_variance_terms), compute_stddev)[0]
    return coalesce(exact, round_half_up(fallback, 2))

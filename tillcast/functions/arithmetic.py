"""Exact ratios and forecast error metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    shiftrightunsigned,
    sign,
    sqrt,
    try_divide,
    try_mod,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from tillcast.schemas import AMOUNT_TYPE


def decimal_literal(value: float) -> Column:
    """Build a decimal literal from the string form of `value`, so that values such as 0.2 are exact."""
    return lit(Decimal(str(value)))


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType = AMOUNT_TYPE
) -> Column:
    """Divide an integer or decimal by an integer, rounding half away from zero. Return null for a zero divisor.

    Uses decimal division because a double cannot represent a rounding tie such as 1.005 exactly.
    """
    return try_divide(numerator, denominator.cast("decimal(19,0)")).cast(
        result_type.simpleString()
    )


def wide_rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute `rounded_ratio` as a double, for a scale-2 numerator that would overflow narrower types."""
    cents = F.abs(numerator * 100).cast("decimal(34,0)")
    divisor = F.abs(denominator.cast("decimal(19,0)"))
    dividend = cents * 2 + divisor
    rounded = try_divide(dividend - try_mod(dividend, divisor * 2), divisor * 2)
    return sign(numerator) * sign(denominator) * rounded.cast("double") / 100


def error_metrics(actual_col: str, predicted_col: str) -> list[Column]:
    """Return `rmse`, `mae` and `mape` aggregates. MAPE is a percentage and divides by 1 when the actual is 0."""
    actual = col(actual_col).cast("double")
    abs_error = F.abs(actual - col(predicted_col))
    return [
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        avg(abs_error).alias("mae"),
        (avg(abs_error / when(actual == 0, 1).otherwise(F.abs(actual))) * 100).alias(
            "mape"
        ),
    ]


def deterministic_uniform(seed: int, *key_cols: str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1), independent of partitioning and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)

"""Monetary totals and exactly rounded ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.schemas import MEAN, PERCENT, TOTAL


def is_purchase() -> Column:
    """Return true for non-refund transactions, including those with a zero or unparseable amount."""
    return ~col("is_refund")


def purchase_amount() -> Column:
    """Return the amount for purchases and null for refunds."""
    return when(is_purchase(), col("amount"))


def refund_amount() -> Column:
    """Return the (negative) amount for refunds and null for purchases."""
    return when(col("is_refund"), col("amount"))


def is_compromised() -> Column:
    """Return whether `card_on_dark_web` is exactly `Yes`; never null."""
    return col("card_on_dark_web").eqNullSafe("Yes")


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def or_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts; return null if there are none."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts; return 0 if there are none."""
    return or_zero(total(amount))


def population_covariance(x_column: str, y_column: str) -> Column:
    """Return the population covariance, forced to 0 for a constant column to avoid rounding error."""
    both_vary = (F.min(x_column) < F.max(x_column)) & (
        F.min(y_column) < F.max(y_column)
    )
    return when(both_vary, covar_pop(x_column, y_column)).otherwise(0.0)


def _divide_truncated(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide, truncating toward zero to `scale` places (at most 7); null for a zero denominator.

    Decimal division rounds, so a later cast would cause double rounding. Subtracting the
    remainder first makes the division exact, so only the cast rounds.
    """
    numerator = numerator.cast(TOTAL)
    denominator = denominator.cast(TOTAL)
    step = denominator * lit(Decimal(1).scaleb(-scale))
    quotient = try_divide(numerator - try_mod(numerator, step), denominator)
    return quotient.cast(DecimalType(34, 7))


def rounded_mean(
    amount: Column, count: Column, result_type: DecimalType = MEAN
) -> Column:
    """Return `amount / count`, rounded once, half away from zero; null if `count` is 0."""
    return _divide_truncated(amount, count, result_type.scale + 1).cast(result_type)


def percent(part: Column, whole: Column, result_type: DecimalType = PERCENT) -> Column:
    """Return `100 * part / whole`, rounded once, half away from zero; null if `whole` is 0."""
    return (_divide_truncated(part, whole, result_type.scale + 3) * 100).cast(
        result_type
    )


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`; null if `previous` is null or 0."""
    return percent(current - previous, previous, TOTAL)

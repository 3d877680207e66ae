"""Count, sum and sum of squares of monetary amounts, stored as exact integers in cents.

Unlike a floating-point variance, these can be merged across batches and subtracted from a window
without rounding error, so outlier detection does not depend on how the rows are partitioned.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.functions.measures import or_zero
from tallyhouse.functions.products import WIDE_DECIMAL, sum_of_products
from tallyhouse.schemas import LONG

_SPLIT_BASE = 10**9
_ROUNDING_TOLERANCE = 1e-9

# A square has up to 36 digits, so it is summed in two parts: high * 10^18 + low.
MOMENT_COLUMNS = dict(
    n=LONG, cents=WIDE_DECIMAL, squares_high=WIDE_DECIMAL, squares_low=WIDE_DECIMAL
)
# The same moments as longs, which sum much faster: base-10^9 digits, least significant first,
# without carry propagation. Three billion amounts of any size can be summed without overflow.
DIGIT_COLUMNS = (
    "n",
    "cents_0",
    "cents_1",
    "squares_0",
    "squares_1",
    "squares_2",
    "squares_3",
)


def to_cents(amount: Column) -> Column:
    """Convert a dollar amount to integer cents."""
    return (amount * 100).cast("long")


def compute_moment_terms(
    cents: Column, weight: Column | None = None
) -> dict[str, Column]:
    """Return an amount's contribution to each of MOMENT_COLUMNS, or zeros for a null amount."""
    value = or_zero(cents)
    low, high = _split(value)
    terms = dict(
        n=cents.isNotNull().cast(LONG),
        cents=value.cast(WIDE_DECIMAL),
        squares_high=(high * high).cast(WIDE_DECIMAL),
        squares_low=low.cast(WIDE_DECIMAL) * (value * 2 - low),
    )
    return (
        terms
        if weight is None
        else {name: term * weight for name, term in terms.items()}
    )


def _split(value: Column) -> tuple[Column, Column]:
    return value % _SPLIT_BASE, call_function("div", value, lit(_SPLIT_BASE))


def compute_digit_terms(cents: Column) -> dict[str, Column]:
    """Return a non-null amount's contribution to each of DIGIT_COLUMNS."""
    low, high = _split(cents)
    low_square, cross_term, high_square = map(
        _split, (low * low, low * high * 2, high * high)
    )
    squares = (
        low_square[0],
        low_square[1] + cross_term[0],
        cross_term[1] + high_square[0],
        high_square[1],
    )
    return dict(
        zip(DIGIT_COLUMNS, (lit(1).cast(LONG), low, high, *squares), strict=True)
    )


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a set of amounts, based on the sums of `compute_moment_terms`."""

    n: Column
    cents: Column
    squares_high: Column
    squares_low: Column

    @classmethod
    def in_columns(cls) -> "Moments":
        return cls(*map(col, MOMENT_COLUMNS))

    @classmethod
    def in_struct(cls, struct: Column) -> "Moments":
        return cls(*(struct[name] for name in MOMENT_COLUMNS))

    @classmethod
    def in_digits(cls, data_type: DataType = WIDE_DECIMAL) -> "Moments":
        """Build moments from the sums of DIGIT_COLUMNS."""
        n, *digits = map(col, DIGIT_COLUMNS)
        pairs = zip(digits[::2], digits[1::2])
        cents, squares_low, squares_high = (
            high.cast(data_type) * _SPLIT_BASE + low for low, high in pairs
        )
        return cls(n, cents, squares_high, squares_low)

    def mean(self) -> Column:
        """Return the mean in dollars, or null if there are no amounts."""
        return try_divide(self.cents.cast("double"), self.n * 100.0)

    def stdev(self) -> Column:
        """Return the sample standard deviation in dollars, or null for fewer than two amounts."""
        scaled_variance = sum_of_products(*self._scatter(lit(1)))
        return when(
            self.n >= 2,
            sqrt(try_divide(scaled_variance, self.n * (self.n - 1.0))) / 100,
        )

    def is_exceeded_by(self, cents: Column, num_stdevs: int) -> Column:
        """Check whether an amount is more than `num_stdevs` standard deviations above the mean.

        Both sides are squared and cross-multiplied, so the result is exact for any number and size
        of amounts. Returns false for a null amount or fewer than two amounts.
        """
        excess = cents.cast(WIDE_DECIMAL) * self.n - self.cents
        threshold_terms = self._scatter(self.n * -(num_stdevs**2))
        margin = sum_of_products((excess, excess, self.n - 1), *threshold_terms)
        return when((self.n >= 2) & (excess > 0), margin > 0).otherwise(False)

    def may_be_exceeded_by(self, cents: Column, num_stdevs: int) -> Column:
        """Cheaply approximate `is_exceeded_by` on double moments, with no false negatives."""
        excess = greatest(cents.cast("double") * self.n - self.cents, lit(0.0))
        squares = self.squares_high * float(_SPLIT_BASE**2) + self.squares_low
        weight = self.n * num_stdevs**2
        lhs = excess * excess * (self.n - 1) + weight * self.cents * self.cents
        return lhs >= weight * squares * self.n * (1 - _ROUNDING_TOLERANCE)

    def _scatter(self, weight: Column) -> list[tuple[Column, ...]]:
        """Return the product terms that sum to weight * n * (n - 1) * variance."""
        return [
            (weight, self.n, self.squares_high, lit(_SPLIT_BASE**2)),
            (weight, self.n, self.squares_low),
            (-weight, self.cents, self.cents),
        ]

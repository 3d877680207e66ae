"""Sums of integer products that would overflow a decimal, computed with an exact sign.

Doubles are used unless the terms nearly cancel, in which case the sum falls back to multiprecision
arithmetic in base 10^9. Both paths agree, so results do not depend on the magnitude of the inputs.
"""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    sequence,
    signum,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.measures import or_zero

WIDE_DECIMAL = DecimalType(38, 0)

_DECIMALS, _MOST_DIGITS = 9, 5
_BASE = 10**_DECIMALS
# A sum of doubles is accurate to 12 digits if it is at least this fraction of the total magnitude
# of its terms.
_CANCELLATION_THRESHOLD = 1e-3


def _to_digits(value: Column) -> Column:
    """Split a number into base-10^9 digits that share its sign, least significant first."""
    # Strip the sign from the string, because `abs` would round a decimal to 34 digits.
    text = ltrim(value.cast("string"), lit("-"))
    sign = signum(value).cast("long")
    padded = lpad(text, _DECIMALS * _MOST_DIGITS, "0")
    starts = sequence(lit(-_DECIMALS), 1 - _DECIMALS - length(text), lit(-_DECIMALS))
    return transform(
        starts,
        lambda pos: substr(padded, pos, lit(_DECIMALS)).cast(WIDE_DECIMAL) * sign,
    )


def _multiply_digits(one: Column, other: Column) -> Column:
    """Multiply two digit arrays without propagating carries."""

    def compute_digit(position: Column) -> Column:
        partial_products = transform(
            one, lambda digit, i: digit * or_zero(get(other, position - i))
        )
        return aggregate(
            partial_products, lit(0).cast(WIDE_DECIMAL), lambda acc, x: acc + x
        )

    return transform(sequence(lit(0), size(one) + size(other) - 2), compute_digit)


def _sum_multiprecision(terms: Column) -> Column:
    def add_product(acc: Column, factors: Column) -> Column:
        product = aggregate(
            transform(factors, _to_digits),
            array(lit(1).cast(WIDE_DECIMAL)),
            _multiply_digits,
        )
        return zip_with(acc, product, lambda one, other: or_zero(one) + or_zero(other))

    def make_state(carry: Column, value: Column, weight: Column) -> Column:
        carry = carry.cast(WIDE_DECIMAL).alias("carry")
        return struct(carry, value.alias("value"), weight.alias("weight"))

    # Normalise digits to [-base/2, base/2), so the leading non-zero digit determines the sign.
    def propagate_carry(acc: Column, digit: Column) -> Column:
        total = acc["carry"] + digit
        balanced_digit = pmod(total + _BASE // 2, lit(_BASE)).cast("long") - _BASE // 2
        value = acc["value"] + balanced_digit * acc["weight"]
        return make_state(
            (total - balanced_digit) / _BASE, value, acc["weight"] * _BASE
        )

    return aggregate(
        aggregate(terms, array(lit(0).cast(WIDE_DECIMAL)), add_product),
        make_state(lit(0), lit(0.0), lit(1.0)),
        propagate_carry,
        lambda acc: acc["value"] + acc["carry"].cast("double") * acc["weight"],
    )


def sum_of_products(*terms: Sequence[Column]) -> Column:
    """Sum the products of each term's factors, as a double that is 0 only if the exact sum is 0.

    A term may have up to three 38-digit factors. Any additional factors must be powers of 10^9.
    """
    approx_products = [
        reduce(mul, (factor.cast("double") for factor in factors)) for factors in terms
    ]
    exact_terms = array(
        *(
            array(*(factor.cast(WIDE_DECIMAL) for factor in factors))
            for factors in terms
        )
    )
    has_cancellation = F.abs(sum(approx_products)) < _CANCELLATION_THRESHOLD * sum(
        map(F.abs, approx_products)
    )
    return when(has_cancellation, _sum_multiprecision(exact_terms)).otherwise(
        sum(approx_products)
    )

"""Exact parsing of numbers from strings.

A valid number consists of ASCII digits with an optional sign, decimal point, exponent and
surrounding whitespace. Invalid input and values that overflow the output type become null. IDs
have up to 18 digits, so floating point is never used as an intermediate type.

Strings are validated by regex before casting, because casts are more lenient than this format and
each failed cast incurs the cost of an exception. Common ID and amount formats use a fast path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.text import WHITE_SPACE_CLASS, delete, strip
from tallyhouse.schemas import MONEY

_PADDING_PATTERN = WHITE_SPACE_CLASS + "*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d++)?{_PADDING_PATTERN}\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}+(?:\.0)?\z"
_PLAIN_DOLLARS_PATTERN = r"\A\$-?\d{1,16}+(?:\.\d\d)?\z"


def _round_to_type(number: Column, decimal_type: DecimalType) -> Column:
    """Cast a numeric string to a decimal, rounding half away from zero. Overflow returns null.

    The exponent is dropped for zero and otherwise truncated to five digits. This does not affect
    the result, but without it the cast would reject `0e99` and take minutes on `1e-99999999`.
    """
    exponent_pattern = r"(\A[^1-9eE]++)[eE][+-]?\d++|([eE][+-]?0*+\d{5})\d++"
    return strip(regexp_replace(number, exponent_pattern, "$1$2")).try_cast(
        decimal_type
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*+|\D", ""), lit("0"))


def _to_long(text: Column, number: Column) -> Column:
    fast_path = substring_index(text, ".", 1).cast("long")
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), fast_path).when(
        text.rlike(_NUMBER_PATTERN), number.try_cast("long")
    )


def to_key(text: Column) -> Column:
    """Parse a primary key, truncating toward zero: `12.7` becomes 12."""
    # Zero the digits after a long run of nines, which would otherwise round up to the next ID.
    truncated = regexp_replace(text, r"(?<=[9.]{19})\d", "0")
    return _to_long(text, _round_to_type(truncated, DecimalType(38, 19)))


def to_integer(text: Column) -> Column:
    """Parse an integer: `7.0` and `7e0` become 7, but `7.5` becomes null."""
    rounded = _round_to_type(text, DecimalType(19, 0))
    is_integer = btrim(rounded.cast("string"), lit("-0")) == _significant_digits(text)
    return _to_long(text, when(is_integer, rounded))


def to_double(text: Column) -> Column:
    """Parse a finite double. Unlike a cast, this returns null for `nan`, `inf` and `5f`."""
    value = strip(text).try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def strip_currency(text: Column) -> Column:
    """Remove dollar signs and thousands separators."""
    return delete(text, "$", ",")


def to_money(text: Column) -> Column:
    """Parse a dollar amount such as `$-1,234.50`, rounding once to cents, half away from zero."""
    fast_path = substr(text, lit(2)).cast(MONEY)
    number = strip_currency(text)
    return when(text.rlike(_PLAIN_DOLLARS_PATTERN), fast_path).when(
        number.rlike(_NUMBER_PATTERN), _round_to_type(number, MONEY)
    )


def thousands_to_money(text: Column) -> Column:
    """Parse an amount in thousands of dollars, rounding once to cents, half away from zero."""
    number = strip_currency(text)
    thousands = _round_to_type(number, DecimalType(MONEY.precision, MONEY.scale + 3))
    return when(number.rlike(_NUMBER_PATTERN), (thousands * 1000).cast(MONEY))


def is_negative(text: Column) -> Column:
    """Check whether a number is negative before rounding: true for `-0.001`, false for `-0`."""
    return text.rlike(rf"\A{_PADDING_PATTERN}-[0.]*+[1-9]")

"""Cleaning rules for card transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    initcap,
    lit,
    regexp_replace,
    upper,
    when,
)

from tallyhouse.cleaning import vocabulary
from tallyhouse.cleaning.cleaner import Cleaner
from tallyhouse.functions.dates import to_moment
from tallyhouse.functions.numbers import to_integer, to_key, to_money
from tallyhouse.functions.reuse import built_once
from tallyhouse.functions.text import (
    delete,
    drop_float_suffix,
    null_if_empty,
    null_if_in,
    strip,
    title_case,
)
from tallyhouse.schemas import RAW_TRANSACTIONS, TIMED_TRANSACTIONS

_PLAIN_WORDS_PATTERN = r"\A[A-Za-z]++(?: [A-Za-z]++)*+\z"
_COUNTY_PATTERN = r"County(?<![\p{L}\p{N}_]County)(?![\p{L}\p{N}_])"


def channel(use_chip: Column) -> Column:
    """`Chip Transaction` as `Chip`. Case is kept, and matters."""
    return delete(strip(use_chip, source=use_chip), " Transaction")


def county(city: Column) -> Column:
    """Return the city or county in title case without the word `County`, or `Unknown` if null."""
    return (
        when(city.isNull(), vocabulary.UNKNOWN)
        .when(
            city.rlike(_PLAIN_WORDS_PATTERN) & ~city.contains("County"), initcap(city)
        )
        .otherwise(
            title_case(strip(regexp_replace(city, _COUNTY_PATTERN, ""), source=city))
        )
    )


def normalize_location(
    city: Column, state: Column, zip_code: Column
) -> dict[str, Column]:
    """Normalize a merchant's location. The raw state column also holds non-US countries."""
    state_or_country = upper(strip(state, source=state))
    is_us_state = state_or_country.isin(vocabulary.US_STATES)
    foreign_country = title_case(
        null_if_in(state_or_country, vocabulary.MISSING_STATES)
    )
    return {
        "merchant_county": county(city),
        "merchant_state": when(is_us_state, state_or_country),
        "merchant_country": when(is_us_state, "USA").otherwise(foreign_country),
        "zip": null_if_empty(drop_float_suffix(zip_code)),
    }


@built_once
def _build_cleaning_rules() -> dict[str, Column]:
    occurred_at = to_moment(col("date"))
    amount = to_money(col("amount"))
    integer_columns = ("client_id", "card_id", "merchant_id", "mcc")
    return {
        "id": to_key(col("id")),
        **{name: to_integer(col(name)) for name in integer_columns},
        "occurred_at": occurred_at,
        "date": occurred_at.cast("date"),
        "amount": amount,
        "is_refund": coalesce(amount < 0, lit(False)),
        "use_chip": channel(col("use_chip")),
        **normalize_location(col("merchant_city"), col("merchant_state"), col("zip")),
        "errors": null_if_in(col("errors"), vocabulary.MISSING_ERRORS),
    }


# A transaction resent on the same day is a duplicate even if its amount or time differs.
TRANSACTIONS = Cleaner(
    source=RAW_TRANSACTIONS,
    target=TIMED_TRANSACTIONS,
    rules=_build_cleaning_rules,
    keys=("id",),
    identity=("id", "date", "client_id", "card_id", "merchant_id"),
    by_products=("occurred_at",),
    stored_in_order=True,
)

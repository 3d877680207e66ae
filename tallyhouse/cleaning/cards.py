"""Cleaning rules for card records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, left, length, lit, lower, upper, when

from tallyhouse.cleaning import vocabulary
from tallyhouse.cleaning.cleaner import Cleaner
from tallyhouse.functions import numbers
from tallyhouse.functions.dates import parse_month_year, parse_month_day_year
from tallyhouse.functions.reuse import built_once
from tallyhouse.functions.text import (
    contains_any,
    delete,
    drop_float_suffix,
    map_label,
    null_if_empty,
    null_if_in,
    strip,
    title_case,
)
from tallyhouse.schemas import CLEAN_CARDS, RAW_CARDS


def card_brand(text: Column) -> Column:
    """Normalise the card brand to Visa, Mastercard, Amex, Discover or Unknown."""
    key = delete(lower(strip(text)), " ", "-")
    return coalesce(map_label(key, vocabulary.CARD_BRANDS), lit(vocabulary.UNKNOWN))


def card_type(text: Column) -> Column:
    """Credit, Debit, Prepaid Debit or Unknown."""
    key = delete(lower(strip(text)), " ", "-", "_")
    prepaid = when(contains_any(key, vocabulary.PREPAID_MARKERS), "Prepaid Debit")
    return coalesce(
        map_label(key, vocabulary.CARD_TYPES), prepaid, lit(vocabulary.UNKNOWN)
    )


def bank_type(text: Column) -> Column:
    """Return the first of National, Online and Regional that the text contains, or Unknown."""
    matches = (
        when(lower(text).contains(kind.lower()), kind) for kind in vocabulary.BANK_TYPES
    )
    return coalesce(*matches, lit(vocabulary.UNKNOWN))


def risk_rating(text: Column) -> Column:
    """Normalise the risk rating to Low, Medium, High or Unknown."""
    rating = map_label(lower(strip(text)), vocabulary.RISK_RATINGS)
    return coalesce(rating, lit(vocabulary.UNKNOWN))


LABEL_RULES = {
    "card_brand": card_brand,
    "card_type": card_type,
    "issuer_bank_type": bank_type,
    "issuer_risk_rating": risk_rating,
}


def credit_limit(text: Column) -> Column:
    """Parse `$24,295` or `9.5k` as money. Negative limits become null unless suffixed with `k`."""
    limit = numbers.strip_currency(lower(strip(text)))
    scaled_limit = numbers.thousands_to_money(left(limit, length(limit) - 1))
    return when(limit.endswith("k"), scaled_limit).when(
        ~numbers.is_negative(limit), numbers.to_money(text)
    )


def expiry_month(text: Column) -> Column:
    """Convert `Dec-27` to `12/2027`. Other formats are only trimmed, and blanks become null."""
    return coalesce(parse_month_year(text), null_if_empty(strip(text)))


def opening_month(text: Column) -> Column:
    """Convert `Sep-98` or `Sep 3 1998` to `09/1998`. Other formats, even MM/YYYY, become null."""
    return coalesce(parse_month_year(strip(text)), parse_month_day_year(strip(text)))


def normalize_issuer(name: Column, state: Column) -> dict[str, Column]:
    """Return the issuing bank's canonical name and home state.

    In some rows the name is shifted into the state column. The source state is never trusted:
    it is derived from the bank name instead, and is null for banks missing from the lookup.
    """
    name = upper(strip(name))
    state = upper(strip(state))
    raw_name = when(contains_any(state, vocabulary.BANK_KEYWORDS), state).otherwise(
        null_if_in(name, vocabulary.MISSING_ISSUERS)
    )
    bank = coalesce(map_label(raw_name, vocabulary.BANK_NAMES), raw_name)
    return {
        "issuer_bank_name": bank,
        "issuer_bank_state": map_label(bank, vocabulary.BANK_STATES),
    }


@built_once
def _build_cleaning_rules() -> dict[str, Column]:
    return {
        "id": numbers.to_key(col("id")),
        "client_id": numbers.to_key(col("client_id")),
        "card_number": drop_float_suffix(col("card_number")),
        "expires": expiry_month(col("expires")),
        "has_chip": title_case(strip(col("has_chip"))),
        "num_cards_issued": numbers.to_integer(col("num_cards_issued")),
        "credit_limit": credit_limit(col("credit_limit")),
        "acct_open_date": opening_month(col("acct_open_date")),
        "year_pin_last_changed": numbers.to_integer(col("year_pin_last_changed")),
        "card_on_dark_web": title_case(strip(col("card_on_dark_web"))),
        **normalize_issuer(col("issuer_bank_name"), col("issuer_bank_state")),
        **{name: rule(col(name)) for name, rule in LABEL_RULES.items()},
    }


CARDS = Cleaner(
    source=RAW_CARDS,
    target=CLEAN_CARDS,
    rules=_build_cleaning_rules,
    keys=("id", "client_id"),
    identity=("id",),
)

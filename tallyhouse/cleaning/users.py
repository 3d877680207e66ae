"""Cleaning rules for customer records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, substring_index, when

from tallyhouse.cleaning import vocabulary
from tallyhouse.cleaning.cleaner import Cleaner
from tallyhouse.functions import numbers
from tallyhouse.functions.reuse import built_once
from tallyhouse.functions.text import (
    collapse_spaces,
    delete,
    map_label,
    strip,
    title_case,
)
from tallyhouse.schemas import CLEAN_USERS, RAW_USERS

_INTEGER_COLUMNS = (
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "credit_score",
    "num_credit_cards",
)
_MONEY_COLUMNS = ("per_capita_income", "yearly_income", "total_debt")


def dollars(text: Column) -> Column:
    """Parse an income or debt amount. A `k` anywhere means thousands; negatives are preserved."""
    scaled_amount = numbers.thousands_to_money(delete(text, "k", "K"))
    return when(text.rlike("[kK]"), scaled_amount).otherwise(numbers.to_money(text))


def employment_status(text: Column) -> Column:
    """Normalize to one of the five employment statuses, or null if unrecognized."""
    return map_label(lower(strip(text)), vocabulary.EMPLOYMENT_STATUSES)


def education_level(text: Column) -> Column:
    """Normalize to one of the five education levels, or `Unknown` if unrecognized.

    The raw value can include preceding fields, as in `3,Retired, Masters`, so only the last
    comma-separated token is used.
    """
    normalized = collapse_spaces(lower(strip(substring_index(text, ",", -1))))
    return coalesce(
        map_label(normalized, vocabulary.EDUCATION_LEVELS), lit(vocabulary.UNKNOWN)
    )


LABEL_RULES = {
    "employment_status": employment_status,
    "education_level": education_level,
}


@built_once
def _build_cleaning_rules() -> dict[str, Column]:
    return {
        "id": numbers.to_key(col("id")),
        "gender": title_case(strip(col("gender"))),
        "address": strip(col("address")),
        "latitude": numbers.to_double(col("latitude")),
        "longitude": numbers.to_double(col("longitude")),
        **{name: numbers.to_integer(col(name)) for name in _INTEGER_COLUMNS},
        **{name: dollars(col(name)) for name in _MONEY_COLUMNS},
        **{name: rule(col(name)) for name, rule in LABEL_RULES.items()},
    }


# Deduplicate on all data columns, so every distinct record for a customer is kept.
USERS = Cleaner(
    source=RAW_USERS,
    target=CLEAN_USERS,
    rules=_build_cleaning_rules,
    keys=("id",),
    identity=tuple(CLEAN_USERS.data_columns),
)
# Keep only the first record per customer, which is the one the customer dimension uses.
CUSTOMERS = USERS.per("id")

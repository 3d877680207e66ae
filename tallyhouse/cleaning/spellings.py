"""Mappings from raw values to normalized values, with row counts.

Use these tables when extending the vocabulary. Rows are aggregated first, so each rule is
evaluated once per distinct value.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.cleaning.cards import normalize_issuer
from tallyhouse.cleaning.transactions import normalize_location


def _build_mapping(
    df: DataFrame, raw_columns: Mapping[str, str], cleaned_columns: Mapping[str, Column]
) -> DataFrame:
    counts_df = df.groupBy(
        *(col(source).alias(name) for name, source in raw_columns.items())
    ).count()
    return counts_df.select(
        *raw_columns,
        *(value.alias(name) for name, value in cleaned_columns.items()),
        col("count").alias("row_count"),
    )


def build_location_mapping(raw_transactions: DataFrame) -> DataFrame:
    """Map each raw city, state and ZIP code to a normalized county, US state, country and ZIP."""
    raw_columns = {
        "raw_city": "merchant_city",
        "raw_state": "merchant_state",
        "raw_zip": "zip",
    }
    return _build_mapping(
        raw_transactions, raw_columns, normalize_location(*map(col, raw_columns))
    )


def build_issuer_mapping(raw_cards: DataFrame) -> DataFrame:
    """Map each raw bank name and state to the bank's canonical name and home state."""
    raw_columns = {"raw_name": "issuer_bank_name", "raw_state": "issuer_bank_state"}
    return _build_mapping(
        raw_cards, raw_columns, normalize_issuer(*map(col, raw_columns))
    )


def build_label_mapping(
    raw_df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Map each distinct raw value of the columns in `rules` to its canonical label."""
    unpivoted_df = raw_df.unpivot([], list(rules), "column_name", "raw_value")
    labels = (
        when(col("column_name") == name, rule(col("raw_value")))
        for name, rule in rules.items()
    )
    return _build_mapping(
        unpivoted_df,
        {name: name for name in unpivoted_df.columns},
        {"label": coalesce(*labels)},
    )

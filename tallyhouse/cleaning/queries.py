"""Cleaning jobs for a data directory. Jobs that write a table use the warehouse at `out`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning import (
    CARDS,
    CATEGORIES,
    TRANSACTIONS,
    USERS,
    Cleaner,
    cards,
    users,
)
from tallyhouse.cleaning.spellings import (
    build_issuer_mapping,
    build_label_mapping,
    build_location_mapping,
)
from tallyhouse.layers import open_layers
from tallyhouse.schemas import RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS, SRC_ORDER
from tallyhouse.sources.warehouse import Warehouse


def _clean_and_store(
    cleaner: Cleaner, spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    raw_df = open_layers(spark, data_dir).raw(cleaner.source)
    return cleaner.store(raw_df, Warehouse.at(spark, out))


def clean_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store typed, deduplicated transactions, keeping the first occurrence of each."""
    return _clean_and_store(TRANSACTIONS, spark, data_dir, out).drop("occurred_at")


def clean_cards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store one typed row per card, with normalized labels and issuers."""
    return _clean_and_store(CARDS, spark, data_dir, out)


def clean_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the distinct typed customer records, with parsed amounts and normalized labels."""
    return _clean_and_store(USERS, spark, data_dir, out)


def clean_mcc(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the merchant category list as a typed lookup table."""
    return _clean_and_store(CATEGORIES, spark, data_dir, out)


def parse_transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the IDs, timestamp and amount of transactions with a valid ID, including duplicates."""
    parsed_df = TRANSACTIONS.readable(
        open_layers(spark, data_dir).raw(RAW_TRANSACTIONS)
    )
    id_columns = ("client_id", "card_id", "merchant_id", "mcc")
    return parsed_df.select(
        SRC_ORDER, "id", "occurred_at", *id_columns, "amount", "is_refund"
    )


def parse_card_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credit limit, expiry month and account opening month of every raw card record."""
    parsed_df = CARDS.parse(open_layers(spark, data_dir).raw(RAW_CARDS))
    return parsed_df.select(SRC_ORDER, "credit_limit", "expires", "acct_open_date")


def normalize_merchant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw merchant location to its county, US state, country and ZIP code."""
    return build_location_mapping(open_layers(spark, data_dir).raw(RAW_TRANSACTIONS))


def normalize_card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw brand, card type, bank type and risk rating values to canonical labels."""
    return build_label_mapping(
        open_layers(spark, data_dir).raw(RAW_CARDS), cards.LABEL_RULES
    )


def normalize_user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw employment status and education level values to canonical labels."""
    return build_label_mapping(
        open_layers(spark, data_dir).raw(RAW_USERS), users.LABEL_RULES
    )


def repair_card_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw bank name and state to the bank's canonical name and home state."""
    return build_issuer_mapping(open_layers(spark, data_dir).raw(RAW_CARDS))

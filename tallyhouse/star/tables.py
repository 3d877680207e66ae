"""Build facts and dimensions from clean tables. Facts reference dimensions by natural key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.schemas import DIM_CARDS, DIM_USERS, FACTS, SRC_ORDER

# Maps each fact table column to its source column in the clean transactions.
FACT_SOURCE_COLUMNS = {name: name for name in FACTS.columns if name != FACTS.serial} | {
    "mcc_id": "mcc"
}


def build_card_dimension(cards: DataFrame) -> DataFrame:
    """Return one row per card, including those with no known owner. Card numbers are not masked."""
    return cards.select(*DIM_CARDS.columns)


def get_category_names(categories: DataFrame) -> DataFrame:
    """Return each category code (`mcc_id`) with its first description (`mcc_description`)."""
    return keep_first(categories, ["code"]).select(
        col("code").alias("mcc_id"), col("description").alias("mcc_description")
    )


def build_merchant_dimension(
    transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per merchant, with the location and category of its first transaction.

    There is no merchant export, so all of a chain's transactions are attributed to that location.
    """
    first_transactions = keep_first(
        transactions.filter(col("merchant_id").isNotNull()), ["merchant_id"]
    )
    enriched_df = lookup_join(
        first_transactions.withColumnRenamed("mcc", "mcc_id"),
        get_category_names(categories),
        "mcc_id",
        "left",
    )
    return enriched_df.select(
        col("merchant_id").alias("id"),
        col("mcc_description").alias("description"),
        col("merchant_county").alias("county"),
        col("merchant_state").alias("state"),
        col("merchant_country").alias("country"),
        "zip",
    )


def build_customer_rows(users: DataFrame) -> DataFrame:
    """Return the first record per id as customer dimension rows, without the surrogate key."""
    columns = (name for name in DIM_USERS.columns if name != DIM_USERS.serial)
    return keep_first(users, ["id"]).select(*columns)


def with_user_key(customers: DataFrame, start: int = 1) -> DataFrame:
    """Add the gapless surrogate key `user_key`, ordered by id."""
    return number_rows(customers, ["id"], DIM_USERS.serial, start)


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Return one row per customer, with surrogate keys assigned from 1 in id order."""
    return with_user_key(build_customer_rows(users))


def build_fact_rows(transactions: DataFrame) -> DataFrame:
    """Return fact rows with `src_order` instead of the surrogate key, which few reports need."""
    return transactions.withColumnRenamed("mcc", "mcc_id").select(
        SRC_ORDER, *FACT_SOURCE_COLUMNS
    )


def with_transaction_key(facts: DataFrame, start: int = 1) -> DataFrame:
    """Add the gapless surrogate key `transaction_key`, ordered by id and then source order."""
    return number_rows(facts, ["id", SRC_ORDER], FACTS.serial, start).drop(SRC_ORDER)


def fact_table(transactions: DataFrame) -> DataFrame:
    """Return one keyed fact row per clean transaction, even if it has no matching dimension row.

    Transactions that were assigned a `transaction_key` during cleaning are not sorted again.
    """
    if FACTS.serial in transactions.columns:
        return transactions.withColumnRenamed("mcc", "mcc_id")
    return with_transaction_key(build_fact_rows(transactions))

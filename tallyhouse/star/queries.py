"""Build individual curated tables from a data folder and store them in the warehouse at `out`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers import open_layers
from tallyhouse.schemas import DIM_CARDS, DIM_MERCHANT, DIM_USERS, FACTS, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.star import tables


def _build_and_store_table(
    spec: TableSpec, spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    return (
        Warehouse.at(spark, out)
        .table(spec)
        .replace(open_layers(spark, data_dir).derive(spec))
    )


def dim_cards(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and store the card dimension."""
    return _build_and_store_table(DIM_CARDS, spark, data_dir, out)


def dim_merchant(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build and store the merchant dimension, derived from transactions and the category list."""
    return _build_and_store_table(DIM_MERCHANT, spark, data_dir, out)


def dim_users(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and store the customer dimension with gapless surrogate keys."""
    return _build_and_store_table(DIM_USERS, spark, data_dir, out)


def facts_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build and store the fact table, with surrogate keys from 1 to the clean transaction count."""
    clean_transactions = open_layers(spark, data_dir).fact_sources()
    table = Warehouse.at(spark, out).table(FACTS)
    return table.replace(
        tables.fact_table(clean_transactions), expected_rows=clean_transactions.count()
    )

"""Jobs that read from a data directory and build or update the warehouse at `out`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import compute_monthly_spend_as_of
from tallyhouse.cleaning import CARDS, CUSTOMERS, TRANSACTIONS
from tallyhouse.layers import open_layers
from tallyhouse.marts.finance import monthly_revenue
from tallyhouse.plans import deliveries, dimensions, incremental, refresh, views
from tallyhouse.plans.deliveries import get_pending_deliveries
from tallyhouse.schemas import (
    CARD_UPDATES,
    CURATED_TABLES,
    DIM_CARDS,
    DIM_USERS,
    FACTS,
    TRANSACTION_UPDATES,
    USER_UPDATES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


def build_star_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the clean tables, build the star schema from them, and return primary key statistics."""
    warehouse = Warehouse.at(spark, out)
    refresh.refresh_from_raw(warehouse, open_layers(spark, data_dir))
    return refresh.compute_curated_key_stats(warehouse)


def publish_marts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the star schema, publish the twelve mart views, and return row and column counts."""
    warehouse = Warehouse.at(spark, out)
    refresh.refresh_from_raw(warehouse, open_layers(spark, data_dir))
    return views.compute_view_totals(spark, views.publish_views(warehouse)).drop(
        "control_total"
    )


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all pending deliveries to the star schema, building it first if needed."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)
    if not all(warehouse.table(spec).exists() for spec in CURATED_TABLES):
        refresh.refresh_from_raw(warehouse, layers)
    incremental.apply_deliveries(warehouse, layers)
    return refresh.compute_curated_key_stats(warehouse)


def merge_transaction_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the fact table if absent, merge pending deliveries, and return the final table."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)
    facts = warehouse.table(FACTS)
    facts.create_if_absent(layers.numbered_facts)
    for delivery in get_pending_deliveries(
        layers.raw(TRANSACTION_UPDATES), TRANSACTIONS, facts
    ):
        deliveries.merge_facts(warehouse, delivery)
    return warehouse.read(deliveries.DELIVERED_FACTS)


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Restate monthly revenue for each pending delivery, and return the restatement log."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)
    facts = warehouse.table(FACTS).create_if_absent(layers.numbered_facts)
    revenue = warehouse.table(deliveries.MONTHLY_REVENUE)
    revenue.create_if_absent(lambda: monthly_revenue(facts))
    for delivery in get_pending_deliveries(
        layers.raw(TRANSACTION_UPDATES), TRANSACTIONS, revenue
    ):
        deliveries.restate_months(warehouse, delivery)
    return warehouse.table(deliveries.RESTATEMENTS).read()


def upsert_dim_cards(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert deliveries into the card dimension, and return it with a `change_type` column."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)
    cards = warehouse.table(DIM_CARDS)
    initial = cards.create_if_absent(layers.cards)
    for delivery in get_pending_deliveries(layers.raw(CARD_UPDATES), CARDS, cards):
        dimensions.upsert_cards(warehouse, delivery)
    cards.verify()
    return dimensions.classify_card_changes(
        warehouse.read(dimensions.DELIVERED_CARDS), initial
    )


def upsert_dim_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert deliveries into the customer dimension, preserving existing surrogate keys."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)
    customers = warehouse.table(DIM_USERS)
    customers.create_if_absent(layers.numbered_customers)
    for delivery in get_pending_deliveries(
        layers.raw(USER_UPDATES), CUSTOMERS, customers
    ):
        dimensions.upsert_customers(warehouse, delivery)
    customers.verify()
    return warehouse.read(dimensions.DELIVERED_USERS)


def dim_users_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply pending deliveries to the SCD2 customer history, and return it."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)
    table = warehouse.table(dimensions.USER_HISTORY)
    table.create_if_absent(lambda: dimensions.build_initial_history(layers.customers()))
    for delivery in get_pending_deliveries(layers.raw(USER_UPDATES), CUSTOMERS, table):
        dimensions.apply_scd2_changes(warehouse, delivery)
    dimensions.validate_history(table.read())
    return table.read()


def monthly_spend_by_employment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return monthly spend, including deliveries, by employment status as of the purchase date."""
    root = Warehouse.at(spark, out).root
    upstream_jobs = (merge_transaction_deliveries, dim_users_history)
    facts, history = run_concurrently(
        spark, lambda job: job(spark, data_dir, root), upstream_jobs
    )
    return compute_monthly_spend_as_of(facts, history, "employment_status")

"""Publish the marts as SQL views for analysts.

Views are not materialized or pinned to a load. They resolve the current loads at query time, so
they reflect every refresh and delivery, in any session, without being republished.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse import schemas
from tallyhouse.functions.measures import or_zero
from tallyhouse.marts.definitions import MART_VIEWS
from tallyhouse.schemas import TEXT, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import create_small_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEW_DEFINITIONS = TableSpec(
    "mart", "view_definitions", dict(name=TEXT, statement=TEXT)
)

_TABLES = {
    "facts": schemas.FACTS,
    "customers": schemas.DIM_USERS,
    "cards": schemas.DIM_CARDS,
    "merchants": schemas.DIM_MERCHANT,
    "transactions": schemas.CLEAN_TRANSACTIONS,
}
# Per-view overrides for the control total column, which defaults to `total_transactions`.
CONTROL_COLUMNS = {
    "customer_channel_behaviour": "transaction_count",
    "customer_active_cards": "compromised_cards",
    "customer_suspicious_transactions": "risk_score",
    "merchant_industry_growth": "monthly_transactions",
}


def _create_views(
    warehouse: Warehouse, views: Mapping[str, str], ddl_prefix: str
) -> list[str]:
    """Create the views and return the names of those created. Failures are logged and skipped."""
    tables = {
        name: f"({warehouse.table(spec).as_sql()})" for name, spec in _TABLES.items()
    }

    def create_view(name: str) -> str | None:
        try:
            warehouse.spark.sql(
                f"CREATE OR REPLACE {ddl_prefix}{name} AS {views[name].format(**tables)}"
            )
        except AnalysisException:
            log.exception("View %s could not be published", name)
            return None
        return name

    return [
        name for name in run_concurrently(warehouse.spark, create_view, views) if name
    ]


def publish_views(
    warehouse: Warehouse, views: Mapping[str, str] = MART_VIEWS
) -> list[str]:
    """Create or replace the views in this session, and store their definitions in the warehouse.

    Returns the names of the published views.
    """
    published = _create_views(warehouse, views, "TEMPORARY VIEW ")
    definitions = ((name, views[name]) for name in published)
    definitions_df = create_small_df(
        warehouse.spark, definitions, VIEW_DEFINITIONS.schema.toDDL()
    )
    warehouse.table(VIEW_DEFINITIONS).replace(definitions_df.coalesce(1))
    log.info("Published views: %s", ", ".join(published))
    return published


def register_published_views(warehouse: Warehouse) -> list[str]:
    """Register the warehouse's published views in this session, and return their names."""
    definitions = dict(warehouse.read(VIEW_DEFINITIONS).collect())
    return _create_views(warehouse, definitions, "TEMPORARY VIEW ")


def publish_catalog(warehouse: Warehouse) -> None:
    """Register the tables and marts in the catalog, e.g. as `clean.cards` or `mart.customer_ltv`.

    With a metastore, other applications can then query them without this library.
    """
    spark = warehouse.spark
    for layer in {spec.layer for spec in schemas.CORE_TABLES} | {
        VIEW_DEFINITIONS.layer
    }:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")

    def register_table(spec: TableSpec) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {spec} AS {warehouse.loaded_table(spec).as_sql()}"
        )

    run_concurrently(spark, register_table, schemas.CORE_TABLES)
    _create_views(warehouse, MART_VIEWS, f"VIEW {VIEW_DEFINITIONS.layer}.")


def compute_view_totals(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Query each mart view by name and return its column count, row count and control total."""

    def summarize_view(name: str) -> DataFrame:
        view = spark.sql(f"SELECT * FROM {name}")
        return view.agg(
            lit(name).alias("view_name"),
            lit(len(view.columns)).alias("column_count"),
            count("*").alias("row_count"),
            or_zero(F.sum(CONTROL_COLUMNS.get(name, "total_transactions"))).alias(
                "control_total"
            ),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, summarize_view, view_names)
    )

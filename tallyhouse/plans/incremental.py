"""Incremental refresh: apply pending deliveries to an existing warehouse."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.cleaning import CARDS, CUSTOMERS, TRANSACTIONS, Cleaner
from tallyhouse.layers import Layers
from tallyhouse.operators.dedup import drop_existing_keys
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.deliveries import (
    REGULAR_FEED,
    Delivery,
    merge_facts,
    get_pending_deliveries,
)
from tallyhouse.plans.dimensions import (
    filter_stale_updates,
    upsert_cards,
    upsert_customers,
)
from tallyhouse.schemas import DATE, SRC_ORDER, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.star.tables import build_merchant_dimension

log = logging.getLogger(__name__)


def _append_in_order(table: Table, df: DataFrame, label: str) -> None:
    """Append clean rows, renumbering their source order to follow the existing rows."""
    numbered = number_rows(
        df, [SRC_ORDER], "position", start=table.highest(SRC_ORDER) + 1
    )
    table.append(numbered.withColumn(SRC_ORDER, col("position")), label)


def merge_transactions(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a delivery's new transactions into the clean, merchant dimension and fact tables.

    Existing merchants keep their first-seen location.
    """
    clean = warehouse.table(TRANSACTIONS.target)
    merchants = warehouse.table(schemas.DIM_MERCHANT)

    def merge_clean_and_merchants() -> None:
        if not clean.has(delivery.label):
            new_rows = drop_existing_keys(
                delivery.rows, clean.read(), TRANSACTIONS.identity
            )
            _append_in_order(clean, new_rows, delivery.label)
        categories = warehouse.read(schemas.CLEAN_MCC)
        incoming = build_merchant_dimension(clean.read_load(delivery.label), categories)
        merchants.append(
            incoming.join(merchants.read(), "id", "left_anti"), delivery.label
        )

    steps = (merge_clean_and_merchants, lambda: merge_facts(warehouse, delivery))
    run_concurrently(warehouse.spark, lambda step: step(), steps)


def _upsert_clean(warehouse: Warehouse, spec: TableSpec, delivery: Delivery) -> None:
    """Upsert delivered records, replacing all clean rows with the same id. Skip stale updates."""
    table = warehouse.table(spec.plus(last_delivered_on=DATE))
    if not table.has(delivery.label):
        _append_in_order(table, filter_stale_updates(delivery, table), delivery.label)


def merge_cards(warehouse: Warehouse, delivery: Delivery) -> None:
    _upsert_clean(warehouse, schemas.CLEAN_CARDS, delivery)
    upsert_cards(warehouse, delivery)


def merge_customers(warehouse: Warehouse, delivery: Delivery) -> None:
    _upsert_clean(warehouse, schemas.CLEAN_USERS, delivery)
    upsert_customers(warehouse, delivery)


class _EntitySpec(NamedTuple):
    """An entity's feeds, cleaner, merge function and curated target tables."""

    feeds: dict[str, TableSpec]
    cleaner: Cleaner
    apply: Callable[[Warehouse, Delivery], None]
    curated: tuple[TableSpec, ...]


_ENTITY_SPECS = (
    _EntitySpec(
        {
            REGULAR_FEED: schemas.TRANSACTION_UPDATES,
            "onboarding": schemas.TRANSACTION_ONBOARDING,
        },
        TRANSACTIONS,
        merge_transactions,
        (schemas.DIM_MERCHANT, schemas.FACTS),
    ),
    _EntitySpec(
        {REGULAR_FEED: schemas.CARD_UPDATES}, CARDS, merge_cards, (schemas.DIM_CARDS,)
    ),
    _EntitySpec(
        {REGULAR_FEED: schemas.USER_UPDATES},
        CUSTOMERS,
        merge_customers,
        (schemas.DIM_USERS,),
    ),
)


def apply_deliveries(warehouse: Warehouse, source: Layers) -> None:
    """Apply pending deliveries from `source` to the clean and curated tables.

    A delivery is pending until applied to all its target tables, so this also completes deliveries
    partially applied by an interrupted run or a single-table job. Each feed is applied oldest
    first, with the merchant onboarding feed after the regular feed.
    """

    def refresh_entity(entity: _EntitySpec) -> None:
        tables = [
            warehouse.table(spec) for spec in (entity.cleaner.target, *entity.curated)
        ]
        for feed, feed_spec in entity.feeds.items():
            if not files.exists(source.spark, source.path_of(feed_spec)):
                log.warning("There are no %s in %s", feed_spec.name, source.data_dir)
                continue
            with scratch_scope():
                updates = source.raw(feed_spec)
                for delivery in get_pending_deliveries(
                    updates, entity.cleaner, *tables, feed=feed
                ):
                    entity.apply(warehouse, delivery)
        for spec in entity.curated:
            warehouse.table(spec).verify()

    run_concurrently(warehouse.spark, refresh_entity, _ENTITY_SPECS)

"""Incrementally merge transaction deliveries into the warehouse without a full refresh.

A delivery is the batch of rows that share a `delivered_on` date. It is written as one load per
table, labelled with that date. The labels track applied deliveries, making reruns idempotent.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.cleaning import TRANSACTIONS, Cleaner
from tallyhouse.functions.measures import or_zero
from tallyhouse.marts.finance import monthly_revenue
from tallyhouse.operators.dedup import drop_existing_keys
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import DATE, FACTS, INT, LONG, TEXT, TOTAL, TableSpec
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.star.tables import build_fact_rows, with_transaction_key

REGULAR_FEED = "delivery"

_PERIOD = ("year", "month")

DELIVERED_FACTS = FACTS.plus(delivered_on=DATE)
MONTHLY_REVENUE = TableSpec(
    "mart",
    "monthly_revenue",
    dict(
        year=INT,
        month=INT,
        month_name=TEXT,
        total_transactions=LONG,
        total_revenue=TOTAL,
        total_refunds=LONG,
        refund_amount=TOTAL,
    ),
    merge_key=_PERIOD,
)
RESTATEMENTS = TableSpec(
    "mart",
    "revenue_restatements",
    dict(
        delivered_on=DATE,
        year=INT,
        month=INT,
        added_transactions=LONG,
        added_revenue=TOTAL,
        total_transactions=LONG,
        total_revenue=TOTAL,
    ),
)


def _delivery_label(feed: str, delivery_date: datetime.date) -> str:
    return f"{feed}-{delivery_date.isoformat()}"


@dataclass(frozen=True)
class Delivery:
    """One day's batch of cleaned, deduplicated rows from a feed."""

    day: datetime.date
    rows: DataFrame
    feed: str = REGULAR_FEED

    @property
    def label(self) -> str:
        return _delivery_label(self.feed, self.day)


def get_pending_deliveries(
    updates: DataFrame, cleaner: Cleaner, *targets: Table, feed: str = REGULAR_FEED
) -> list[Delivery]:
    """Return the deliveries in raw `updates` not yet applied to all `targets`, oldest first.

    Deliveries are cleaned in one pass but deduplicated independently. Only dates are collected.
    """
    delivered_on = col("delivered_on")
    applied_labels = set.intersection(*(set(target.labels()) for target in targets))
    days = [day for (day,) in updates.select(delivered_on).distinct().collect()]
    days = sorted(
        day for day in days if _delivery_label(feed, day) not in applied_labels
    )
    delivery_cleaner = cleaner.per("delivered_on", *cleaner.identity)
    clean_rows = materialize(
        delivery_cleaner.clean(updates.filter(delivered_on.isin(days)))
    )
    return [Delivery(day, clean_rows.filter(delivered_on == day), feed) for day in days]


def merge_facts(warehouse: Warehouse, delivery: Delivery) -> None:
    """Append a delivery's new transactions to the fact table, assigning the next surrogate keys.

    Redelivered transactions are ignored, so existing rows and keys never change.
    """
    table = warehouse.table(DELIVERED_FACTS)
    if table.has(delivery.label):
        return
    existing = table.read()
    new_facts = drop_existing_keys(
        build_fact_rows(delivery.rows), existing, TRANSACTIONS.identity
    )
    keyed_facts = with_transaction_key(new_facts, start=existing.count() + 1)
    table.append(
        keyed_facts.withColumn("delivered_on", lit(delivery.day)), delivery.label
    )


def restate_months(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a delivery, add its purchases to the stored monthly revenue, and log each change.

    Only affected months are written. The log is written first because it depends on the
    pre-delivery totals, which must still be available if the job fails between the two writes.
    """
    revenue_table = warehouse.table(MONTHLY_REVENUE)
    if revenue_table.has(delivery.label):
        return
    merge_facts(warehouse, delivery)
    increments = monthly_revenue(
        warehouse.table(DELIVERED_FACTS).read_load(delivery.label)
    )
    previous_totals = revenue_table.read().select(
        *_PERIOD,
        col("total_transactions").alias("old_transactions"),
        col("total_revenue").alias("old_revenue"),
    )
    transactions = col("total_transactions")
    revenue = col("total_revenue")
    restated = materialize(
        null_safe_join(increments, previous_totals, _PERIOD, "left").withColumns(
            {
                "delivered_on": lit(delivery.day),
                "added_transactions": transactions,
                "added_revenue": or_zero(revenue),
                "total_transactions": transactions + or_zero("old_transactions"),
                "total_revenue": coalesce(
                    revenue + col("old_revenue"), revenue, "old_revenue"
                ),
            }
        )
    )
    log_entries = restated.withColumn("total_revenue", or_zero(revenue))
    warehouse.table(RESTATEMENTS).append(log_entries, delivery.label)
    revenue_table.append(restated, delivery.label)

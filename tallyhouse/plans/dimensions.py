"""Apply incremental card and customer deliveries to the dimension tables.

An incoming row fully replaces the existing row with the same id. Only changed rows are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tallyhouse.functions.measures import or_zero
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.deliveries import Delivery
from tallyhouse.schemas import BOOLEAN, DATE, DIM_CARDS, DIM_USERS, INT, LONG, TableSpec
from tallyhouse.sources.constraints import ConstraintError
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

DELIVERED_CARDS = DIM_CARDS.plus(last_delivered_on=DATE)
DELIVERED_USERS = DIM_USERS.plus(last_delivered_on=DATE)

_ATTRIBUTES = DIM_USERS.columns_without("user_key", "id")
USER_HISTORY = TableSpec(
    "history",
    "dim_users",
    dict(
        id=LONG,
        version=INT,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        **_ATTRIBUTES,
    ),
    merge_key=("id", "version"),
)


def filter_stale_updates(
    delivery: Delivery, table: Table, *preserved_columns: str
) -> DataFrame:
    """Return incoming rows that are new or newer than stored, joining in `preserved_columns`."""
    existing = table.read_matching(delivery.rows.select("id"))
    stored_date = col("last_delivered_on")
    return (
        delivery.rows.join(
            existing.select("id", stored_date, *preserved_columns).distinct(),
            "id",
            "left",
        )
        .filter(stored_date.isNull() | (stored_date < delivery.day))
        .withColumn("last_delivered_on", lit(delivery.day))
    )


def upsert_cards(warehouse: Warehouse, delivery: Delivery) -> None:
    """Upsert the delivered cards. An older delivery never overwrites a newer one."""
    table = warehouse.table(DELIVERED_CARDS)
    table.append(filter_stale_updates(delivery, table), delivery.label)


def classify_card_changes(current: DataFrame, initial: DataFrame) -> DataFrame:
    """Add `change_type` to the current cards: inserted, updated or unchanged since `initial`."""
    card_struct = struct(*DIM_CARDS.columns)
    change_type = (
        when(col("initial").isNull(), "inserted")
        .when(col("initial") != card_struct, "updated")
        .otherwise("unchanged")
    )
    joined = current.join(
        initial.select("id", card_struct.alias("initial")), "id", "left"
    )
    return joined.select(*current.columns, change_type.alias("change_type"))


def upsert_customers(warehouse: Warehouse, delivery: Delivery) -> None:
    """Upsert the delivered customers, preserving the `user_key` of existing customers.

    New customers get the next keys in id order. An older delivery never overwrites a newer one.
    """
    table = warehouse.table(DELIVERED_USERS)
    if table.has(delivery.label):
        return
    updates = filter_stale_updates(delivery, table, "user_key")
    # New customers have a null key, which sorts first.
    numbered = number_rows(
        updates, ["user_key", "id"], "next_key", table.highest("user_key") + 1
    )
    keyed_updates = numbered.withColumn("user_key", coalesce("user_key", "next_key"))
    table.append(keyed_updates, delivery.label)


def _open_versions(
    customers: DataFrame, version: Column, valid_from: Column
) -> DataFrame:
    return customers.withColumns(
        {
            "version": version,
            "valid_from": valid_from,
            "valid_to": lit(None).cast(DATE),
            "is_current": lit(True),
        }
    ).select(*USER_HISTORY.columns)


def build_initial_history(customers: DataFrame) -> DataFrame:
    """Build the initial SCD2 history: one current version per customer, with null `valid_from`."""
    return _open_versions(customers, lit(1), lit(None).cast(DATE))


def apply_scd2_changes(warehouse: Warehouse, delivery: Delivery) -> None:
    """Expire changed SCD2 versions and insert new ones. Deliveries must be applied in order."""
    table = warehouse.table(USER_HISTORY)
    if table.has(delivery.label):
        return
    customers = delivery.rows
    current = table.read_matching(customers.select("id")).filter("is_current")
    attributes = struct(*_ATTRIBUTES)
    existing = current.select("id", attributes.alias("known"), struct("*").alias("old"))
    is_changed = ~col("known").eqNullSafe(attributes)
    changes = materialize(customers.join(existing, "id", "left").filter(is_changed))
    if not changes.filter(col("old.valid_from") >= delivery.day).isEmpty():
        raise ValueError(
            f"The history already has versions from {delivery.day} or later."
        )

    day = lit(delivery.day)
    expired = changes.filter(col("old").isNotNull()).select("old.*")
    expired = expired.withColumns({"valid_to": day, "is_current": lit(False)})
    table.append(
        expired.unionByName(_open_versions(changes, or_zero("old.version") + 1, day)),
        delivery.label,
    )


def validate_history(history: DataFrame) -> None:
    """Raise ConstraintError unless every customer has exactly one current version."""
    current_counts = history.groupBy("id").agg(count_if("is_current").alias("current"))
    invalid = current_counts.filter(col("current") != 1).first()
    if invalid:
        raise ConstraintError(
            f"{USER_HISTORY}: id {invalid.id} has {invalid.current} current rows"
        )

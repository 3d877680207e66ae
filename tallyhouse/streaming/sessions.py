"""Incremental sessionization of each card's purchases from a transaction stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from tallyhouse.functions.dates import to_epoch_seconds
from tallyhouse.functions.measures import as_flag, is_purchase, total_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import LONG, TIMESTAMP_NTZ, TOTAL, TableSpec
from tallyhouse.sources.warehouse import DELETED, Warehouse
from tallyhouse.streaming.batches import bucket_partition_expr, write_batch

# Maximum gap (inclusive) between consecutive purchases in the same session.
SESSION_GAP_SECONDS = 30 * 60

CARD_SESSIONS = TableSpec(
    "live",
    "card_sessions",
    dict(
        card_id=LONG,
        session_start=TIMESTAMP_NTZ,
        session_end=TIMESTAMP_NTZ,
        purchase_count=LONG,
        total_amount=TOTAL,
    ),
    merge_key=("card_id", "session_start"),
    partition=bucket_partition_expr("card_id"),
)


def _build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate each card's purchases into time buckets one session gap wide.

    Purchases in a bucket share a session. Rows per card are bounded by time span, not volume.
    """
    time_bucket = floor(to_epoch_seconds(col("occurred_at")) / SESSION_GAP_SECONDS)
    return (
        transactions.filter(is_purchase())
        .dropna(subset=["card_id", "occurred_at"])
        .groupBy("card_id", time_bucket)
        .agg(
            F.min("occurred_at").alias("session_start"),
            F.max("occurred_at").alias("session_end"),
            count("*").alias("purchase_count"),
            total_or_zero("amount").alias("total_amount"),
        )
        .select(*CARD_SESSIONS.columns)
    )


def _merge_sessions(partials: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
    start = col("session_start")
    is_new = col("is_new")
    card_window = Window.partitionBy("card_id").orderBy("session_start", "is_new")
    prev_end = F.max("session_end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("card_id", "session")
    return (
        partials.withColumn("is_new", lit(True))
        .unionByName(stored.withColumn("is_new", lit(False)))
        .withColumn(
            "continues", as_flag((start - prev_end).cast("long") <= SESSION_GAP_SECONDS)
        )
        .withColumn("session", F.sum(1 - col("continues")).over(card_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "purchase_count": F.sum("purchase_count").over(session_window),
                "total_amount": F.sum("total_amount").over(session_window),
                "changed": F.max("is_new").over(session_window),
                DELETED: col("continues") == 1,
            }
        )
        .filter(col("changed") & ~(is_new & col(DELETED)))
    )


def update_card_sessions(warehouse: Warehouse, new: DataFrame, label: str) -> None:
    """Upsert a batch's sessions, merging stored sessions connected by a late-arriving purchase."""
    table = warehouse.table(CARD_SESSIONS)
    partials = _build_partial_sessions(new)
    start = to_epoch_seconds(col("session_start"))
    end = to_epoch_seconds(col("session_end"))
    bounds = partials.groupBy("card_id").agg(
        (F.min(start) - SESSION_GAP_SECONDS).alias("earliest"),
        (F.max(end) + SESSION_GAP_SECONDS).alias("latest"),
    )

    def filter_nearby(sessions: DataFrame) -> DataFrame:
        overlaps = (end >= col("earliest")) & (start <= col("latest"))
        return (
            lookup_join(sessions, bounds, "card_id")
            .filter(overlaps)
            .select(*sessions.columns)
        )

    write_batch(
        table,
        _merge_sessions(partials, table.read(filter_nearby, near=partials)),
        label,
    )

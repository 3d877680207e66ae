"""Streaming alerts for suspicious purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.measures import is_purchase, or_zero
from tallyhouse.functions.moments import (
    MOMENT_COLUMNS,
    Moments,
    compute_moment_terms,
    to_cents,
)
from tallyhouse.marts.customer import OUTLIER_DEVIATIONS, with_risk_score
from tallyhouse.operators.joins import make_salted_lookup_join
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.schemas import DATE, DIM_CARDS, INT, LONG, MONEY, SRC_ORDER, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    bucket_partition_expr,
    merge_with_stored,
    write_batch,
)

ALERTS = TableSpec(
    "live",
    "suspicious_alerts",
    dict(
        src_order=LONG,
        id=LONG,
        client_id=LONG,
        card_id=LONG,
        date=DATE,
        amount=MONEY,
        history_count=LONG,
        is_amount_outlier=INT,
        is_card_compromised=INT,
        risk_score=INT,
    ),
)
SPENDING_HISTORY = TableSpec(
    "live",
    "spending_history",
    dict(client_id=LONG, **MOMENT_COLUMNS),
    merge_key=("client_id",),
    partition=bucket_partition_expr("client_id"),
)


def _detect_alerts(
    purchases: DataFrame, history_df: DataFrame, cards: DataFrame
) -> DataFrame:
    """Compare each purchase with its client's stored history plus earlier rows in the batch."""
    cents = col("value")
    moments = Moments.in_columns()
    running_sums = with_preceding_aggregates(
        purchases, ["client_id"], [SRC_ORDER], sums=compute_moment_terms(cents)
    )
    stored_sums = history_df.select(
        "client_id", struct(*MOMENT_COLUMNS).alias("stored")
    )
    salted_join = make_salted_lookup_join(
        purchases, ["client_id", "card_id"], spread_by=[SRC_ORDER]
    )
    enriched_df = salted_join(
        running_sums, stored_sums, "client_id", "left"
    ).withColumns(
        {name: col(name) + or_zero(col("stored")[name]) for name in MOMENT_COLUMNS}
    )
    is_outlier = moments.is_exceeded_by(cents, OUTLIER_DEVIATIONS)
    scored_df = with_risk_score(enriched_df, cards, is_outlier, salted_join)
    return scored_df.filter(col("risk_score") > 0).withColumn(
        "history_count", moments.n
    )


def update_alerts(warehouse: Warehouse, new: DataFrame, label: str) -> None:
    """Write alerts for purchases that are high outliers for the client or use a compromised card.

    Cards are read from the stored card dimension. Each client's history is summarized as four
    sums, regardless of its length. It is updated last so that a replayed batch is scored against
    the same history.
    """
    history_table = warehouse.table(SPENDING_HISTORY)
    if history_table.has(label):
        return
    cents = to_cents(col("amount")).alias("value")
    purchases = new.filter(is_purchase() & col("client_id").isNotNull()).select(
        SRC_ORDER, "id", "client_id", "card_id", "date", "amount", cents
    )
    batch_sums = purchases.groupBy("client_id").agg(
        *(
            F.sum(term).alias(name)
            for name, term in compute_moment_terms(col("value")).items()
        )
    )
    history_df = history_table.read_matching(batch_sums.select("client_id"))
    alerts = _detect_alerts(purchases, history_df, warehouse.read(DIM_CARDS))
    write_batch(warehouse.table(ALERTS), alerts, label)
    aggregations = dict.fromkeys(MOMENT_COLUMNS, F.sum)
    write_batch(
        history_table, merge_with_stored(history_table, batch_sums, aggregations), label
    )

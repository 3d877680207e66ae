"""Marts updated incrementally from a transaction stream. A batch rewrites only affected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from tallyhouse.functions.measures import (
    percent,
    purchase_amount,
    refund_amount,
    total_or_zero,
)
from tallyhouse.marts import customer
from tallyhouse.operators.trailing import rolling_sum
from tallyhouse.schemas import (
    DATE,
    DIM_USERS,
    LONG,
    MEAN,
    MONEY,
    PERCENT,
    TEXT,
    TOTAL,
    TableSpec,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    bucket_partition_expr,
    merge_with_stored,
    write_batch,
)

ERROR_WINDOW_DAYS = 7

DAILY_REVENUE = TableSpec(
    "live",
    "daily_revenue",
    dict(
        date=DATE,
        channel=TEXT,
        total_transactions=LONG,
        refund_count=LONG,
        gross_revenue=TOTAL,
        refund_amount=TOTAL,
        refund_rate=PERCENT,
    ),
    merge_key=("date", "channel"),
)
LIFETIME_VALUE = TableSpec(
    "live",
    "customer_ltv",
    dict(
        user_key=LONG,
        user_id=LONG,
        gender=TEXT,
        employment_status=TEXT,
        education_level=TEXT,
        credit_score=LONG,
        yearly_income=MONEY,
        total_transactions=LONG,
        lifetime_spend=TOTAL,
        total_refunded=TOTAL,
        avg_transaction_value=MEAN,
        first_transaction_date=DATE,
        last_transaction_date=DATE,
    ),
    merge_key=("user_id",),
    partition=bucket_partition_expr("user_id"),
)
MERCHANT_DAILY_COUNTS = TableSpec(
    "live",
    "merchant_days",
    dict(merchant_id=LONG, date=DATE, transactions=LONG, errors=LONG),
    partition="year(date) * 10 + quarter(date)",
)
ERROR_WINDOWS = TableSpec(
    "live",
    "merchant_error_windows",
    dict(
        merchant_id=LONG,
        window_start=DATE,
        total_transactions=LONG,
        error_count=LONG,
        error_rate_pct=PERCENT,
    ),
    merge_key=("merchant_id", "window_start"),
)


def update_daily_revenue(warehouse: Warehouse, new: DataFrame, label: str) -> None:
    """Upsert revenue and refunds per day and channel. Late rows update their day, however old."""
    table = warehouse.table(DAILY_REVENUE)
    metrics = {
        "total_transactions": count("*"),
        "refund_count": count_if("is_refund"),
        "gross_revenue": total_or_zero(purchase_amount()),
        "refund_amount": total_or_zero(refund_amount()),
    }
    daily_totals = new.groupBy("date", col("use_chip").alias("channel")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    merged = merge_with_stored(table, daily_totals, dict.fromkeys(metrics, F.sum))
    rate = percent(col("refund_count"), col("total_transactions"))
    write_batch(table, merged.withColumn("refund_rate", rate), label)


def update_lifetime_value(warehouse: Warehouse, new: DataFrame, label: str) -> None:
    """Update the lifetime value mart for customers in the warehouse's user dimension.

    The table also stores each rounded average's denominator to allow incremental updates.
    """
    table = warehouse.table(LIFETIME_VALUE.plus(priced_purchases=LONG))
    sum_columns = (
        "total_transactions",
        "priced_purchases",
        "lifetime_spend",
        "total_refunded",
    )
    merge_aggs = dict.fromkeys(sum_columns, F.sum)
    merge_aggs |= {"first_transaction_date": F.min, "last_transaction_date": F.max}
    totals = merge_with_stored(table, customer.compute_lifetime_totals(new), merge_aggs)
    enriched = customer.with_customer(totals, warehouse.read(DIM_USERS))
    write_batch(table, customer.with_average_purchase(enriched), label)


def _days_around(days: DataFrame, centres: DataFrame) -> DataFrame:
    """Filter `days` per merchant to the week of each date in `centres` and its adjacent weeks."""
    week = floor(unix_date("date") / ERROR_WINDOW_DAYS)
    weeks = centres.select(
        "merchant_id", explode(sequence(week - 1, week + 1)).alias("week")
    )
    return days.withColumn("week", week).join(
        materialize(weeks.distinct()), weeks.columns, "left_semi"
    )


def _recompute_changed_windows(days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Recompute windows that contain both an error and new data, using all their daily counts.

    Days far from any error cannot fall in such a window and are dropped before aggregation.
    """
    error_days = days.filter(col("errors") > 0)
    affected = error_days.join(
        new_days.select("merchant_id").distinct(), "merchant_id", "left_semi"
    )
    change_markers = new_days.select("merchant_id", "date", lit(1).alias("changes"))
    # A window's start date may have no row, so each error adds placeholder rows for its windows.
    lookback_days = when(col("errors") > 0, ERROR_WINDOW_DAYS - 1).otherwise(0)
    metrics = ("transactions", "errors", "changes")
    daily_totals = (
        _days_around(
            days.unionByName(change_markers, allowMissingColumns=True), affected
        )
        .withColumn("back", explode(sequence(lit(0), lookback_days)))
        .groupBy("merchant_id", date_sub("date", "back").alias("date"))
        .agg(
            *(F.sum(when(col("back") == 0, col(name))).alias(name) for name in metrics)
        )
    )
    windows = daily_totals.withColumns(
        {
            name: rolling_sum(name, ["merchant_id"], 0, ERROR_WINDOW_DAYS - 1)
            for name in metrics
        }
    )
    return windows.filter((col("errors") > 0) & (col("changes") > 0)).select(
        "merchant_id",
        col("date").alias("window_start"),
        col("transactions").alias("total_transactions"),
        col("errors").alias("error_count"),
        percent(col("errors"), col("transactions")).alias("error_rate_pct"),
    )


def update_error_windows(warehouse: Warehouse, new: DataFrame, label: str) -> None:
    """Update each merchant's error rate for every seven-day window that contains an error.

    Most windows have no errors, so each batch stores its counts per day rather than per window.
    """
    daily_table = warehouse.table(MERCHANT_DAILY_COUNTS)
    counts = (
        new.dropna(subset=["merchant_id", "date"])
        .groupBy("merchant_id", "date")
        .agg(count("*").alias("transactions"), count("errors").alias("errors"))
    )
    write_batch(daily_table, counts, label)
    new_days = daily_table.read_load(label)
    bounds = array(
        date_sub("date", ERROR_WINDOW_DAYS), date_add("date", ERROR_WINDOW_DAYS)
    )
    nearby_days = daily_table.read(near=new_days.select(explode(bounds).alias("date")))
    changed_windows = _recompute_changed_windows(nearby_days, new_days)
    write_batch(warehouse.table(ERROR_WINDOWS), changed_windows, label)

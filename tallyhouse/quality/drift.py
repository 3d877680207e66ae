"""Data drift detection between deliveries and loaded data, to catch a bad export before merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.cleaning import Cleaner
from tallyhouse.functions.measures import or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.schemas import MONEY
from tallyhouse.sources.scratch import materialize

_GROUP_KEYS = ["delivered_on", "column_name"]


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    as_strings = df.select(
        "delivered_on", *(col(name).cast("string") for name in columns)
    )
    unpivoted = as_strings.unpivot(
        "delivered_on", list(columns), "column_name", "value"
    )
    return unpivoted.groupBy(*_GROUP_KEYS, "value").count()


def _with_cumulative_counts(
    delivery_counts: DataFrame, baseline_counts: DataFrame
) -> DataFrame:
    """Add counts of delivery values < each amount (`lower`) and baseline values <= it (`up_to`).

    Amounts can be unique per row, so the sums run over sorted blocks instead of a single window.
    """
    combined = delivery_counts.unionByName(baseline_counts, allowMissingColumns=True)
    combined = combined.withColumn("amount", col("value").try_cast(MONEY))
    baseline_aggs = {"up_to": when(isnull("delivered_on"), col("loaded"))}
    cumulative = with_preceding_aggregates(
        combined, ["column_name"], ["amount", "delivered_on"], baseline_aggs
    )
    delivery_rows = cumulative.dropna(subset="delivered_on")
    return with_preceding_aggregates(
        delivery_rows, _GROUP_KEYS, ["amount"], {"lower": col("count")}
    )


def compute_delivery_drift(
    baseline: DataFrame,
    updates: DataFrame,
    cleaner: Cleaner,
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the row count, null rate and drift `distance` (0 to 1) per delivery and column.

    Each delivery in the raw `updates` is cleaned independently, and its non-null values are
    compared with those of the clean `baseline`. Uses total variation distance for
    `categorical_cols` and Kolmogorov-Smirnov distance for all money columns. Both are exact, and
    null if either side has no values.
    """
    money_cols = [
        name for name, dtype in cleaner.target.columns.items() if dtype == MONEY
    ]
    deliveries = cleaner.per("delivered_on", *cleaner.identity).clean(updates)
    # After the union, baseline rows are identified by a null delivery date.
    combined = deliveries.unionByName(baseline, allowMissingColumns=True)
    counts = materialize(_value_counts(combined, [*categorical_cols, *money_cols]))
    is_baseline = isnull("delivered_on")
    is_money = col("column_name").isin(money_cols)

    non_null_count = F.sum(when(isnotnull("value"), col("count")))
    column_stats = counts.groupBy(_GROUP_KEYS).agg(
        F.sum("count").alias("row_count"),
        non_null_count.alias("filled"),
        ((F.sum("count") - or_zero(non_null_count)) / F.sum("count")).alias(
            "null_share"
        ),
    )
    baseline_stats = column_stats.filter(is_baseline).select(
        "column_name", "filled", "null_share"
    )
    delivery_stats = materialize(
        updates.select("delivered_on")
        .distinct()
        .withColumn("column_name", explode(lit([*categorical_cols, *money_cols])))
        .join(column_stats, _GROUP_KEYS, "left")
        .join(
            baseline_stats.toDF("column_name", "all_loaded", "baseline_null_share"),
            "column_name",
            "left",
        )
    )

    baseline_counts = counts.filter(is_baseline).drop("delivered_on").dropna()
    baseline_counts = baseline_counts.withColumnRenamed("count", "loaded")
    delivery_counts = (
        counts.dropna()
        .join(baseline_counts, ["column_name", "value"], "left")
        .fillna({"loaded": 0})
    )
    money_counts = _with_cumulative_counts(
        delivery_counts.filter(is_money), baseline_counts.filter(is_money)
    )
    distributions = delivery_counts.filter(~is_money).unionByName(
        money_counts, allowMissingColumns=True
    )

    def share_diff(delivery_expr: str, baseline_expr: str) -> Column:
        return expr(delivery_expr) / col("filled") - expr(baseline_expr) / col(
            "all_loaded"
        )

    # The largest difference between the two CDFs occurs at, or just below, a delivery value.
    ks_distance = F.max(
        greatest(
            share_diff("lower + count", "up_to"), -share_diff("lower", "up_to - loaded")
        )
    )
    tv_distance = F.sum(greatest(share_diff("count", "loaded"), lit(0.0)))
    distances = (
        lookup_join(
            distributions, delivery_stats.dropna(subset="all_loaded"), _GROUP_KEYS
        )
        .groupBy(_GROUP_KEYS)
        .agg(
            F.abs(when(is_money, ks_distance).otherwise(tv_distance)).alias("distance")
        )
    )
    return delivery_stats.join(distances, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        or_zero("row_count").alias("row_count"),
        "null_share",
        "baseline_null_share",
        "distance",
    )

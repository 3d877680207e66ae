"""Customer churn prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    sqrt,
    unix_date,
    when,
)

from tallyhouse.analytics.customers import get_dated_purchases, filter_known_customers
from tallyhouse.models import classifier
from tallyhouse.sources.scratch import materialize


def _features(horizon_days: int) -> dict[str, Column]:
    recency = col("recency_days")
    active_days = col("active_days")
    # Fraction of days with a purchase while the customer was active, smoothed for short histories.
    purchase_rate = active_days / (col("tenure_days") - recency + horizon_days / 2)
    return {
        "log_recency": log1p(recency),
        "root_recency": sqrt(recency),
        "log_active_days": log(active_days),
        "log_recent_days": log1p("recent_days"),
        "log_pace": log(purchase_rate),
        "log_missed_days": log1p(purchase_rate * recency),
    }


def _build_snapshot(
    purchase_days: DataFrame, cutoff: int, horizon_days: int
) -> DataFrame:
    """Build customer features as of `cutoff`; `label` means no purchase in the next horizon."""
    days_before_cutoff = lit(cutoff) - col("day")
    days_since_purchase = when(days_before_cutoff >= 0, days_before_cutoff)
    return (
        purchase_days.filter(days_before_cutoff >= -horizon_days)
        .groupBy("user_id")
        .agg(
            F.min(days_since_purchase).alias("recency_days"),
            F.max(days_since_purchase).alias("tenure_days"),
            count(days_since_purchase).alias("active_days"),
            count_if(days_since_purchase < horizon_days).alias("recent_days"),
            bool_and(days_before_cutoff >= 0).alias("label"),
        )
        .filter(col("active_days") > 0)
        .select(
            "user_id",
            "recency_days",
            "label",
            classifier.feature_array(_features(horizon_days)),
        )
    )


def backtest_churn(
    facts: DataFrame, customers: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Return predicted and actual churn, defined as no purchase in the last `horizon_days`.

    The model is trained on a snapshot from one horizon earlier, whose labels were all known at
    the cutoff, so no later data leaks into training.
    """
    purchase_days = (
        get_dated_purchases(facts)
        .select("user_id", unix_date("date").alias("day"))
        .distinct()
    )
    purchase_days = materialize(filter_known_customers(purchase_days, customers))
    cutoff = (purchase_days.agg(F.max("day")).first()[0] or 0) - horizon_days

    training_data = _build_snapshot(purchase_days, cutoff - horizon_days, horizon_days)
    model = classifier.fit_classifier(training_data, len(_features(horizon_days)))
    test_data = _build_snapshot(purchase_days, cutoff, horizon_days).withColumnRenamed(
        "label", "churned"
    )
    return classifier.with_probability(test_data, model, "churn_probability")

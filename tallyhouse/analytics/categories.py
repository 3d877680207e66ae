"""Reports by actual merchant category code (MCC)."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    posexplode,
    sequence,
    when,
)

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.measures import (
    growth_percent,
    is_purchase,
    total,
    total_or_zero,
)
from tallyhouse.operators.cooccurrence import count_cooccurrences
from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.tables import get_category_names


def compute_category_revenue(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute net revenue, activity counts and the exact median purchase per category.

    Transactions with a null category form their own group.
    """
    totals = facts.groupBy("mcc_id").agg(
        F.count("*").alias("total_transactions"),
        count_if("is_refund").alias("refund_count"),
        count_distinct("merchant_id").alias("merchant_count"),
        count_distinct("client_id").alias("customer_count"),
        total_or_zero("amount").alias("net_revenue"),
    )
    medians = exact_quantiles(
        facts.filter(is_purchase()),
        ["mcc_id"],
        "amount",
        {"median_purchase": Fraction(1, 2)},
    )
    return (
        null_safe_join(totals, medians, ["mcc_id"], "left")
        .join(get_category_names(categories), "mcc_id", "left")
        .select("mcc_id", "mcc_description", *totals.columns[1:], "median_purchase")
    )


def compute_monthly_category_revenue(facts: DataFrame) -> DataFrame:
    """Sum gross `revenue` by category and `month` index, omitting months without purchases."""
    return (
        facts.filter(is_purchase())
        .dropna(subset=["mcc_id", "date"])
        .groupBy("mcc_id", month_index("date").alias("month"))
        .agg(total_or_zero("amount").alias("revenue"))
    )


def compute_category_growth(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each category's month-over-month growth and its rank within the month.

    Gaps are zero-filled from a category's first month to the latest month of any category:
    each active month also emits the missing months up to the next active one.
    """
    monthly = materialize(compute_monthly_category_revenue(facts))
    category_window = Window.partitionBy("mcc_id").orderBy("month")
    month_ranges = monthly.withColumn(
        "latest", monthly.agg(F.max("month")).scalar()
    ).withColumn("until", coalesce(lead("month").over(category_window) - 1, "latest"))
    gap_filled = month_ranges.select(
        "mcc_id",
        "revenue",
        posexplode(sequence("month", "until")).alias("gap", "month"),
    ).withColumn("revenue", when(col("gap") == 0, col("revenue")).otherwise(0))

    rank = F.rank().over(
        Window.partitionBy("month").orderBy(desc_nulls_last("growth_pct"))
    )
    return (
        gap_filled.withColumn("prev_revenue", lag("revenue").over(category_window))
        .withColumn("growth_pct", growth_percent(col("revenue"), col("prev_revenue")))
        .join(get_category_names(categories), "mcc_id", "left")
        .select(
            "mcc_id",
            "mcc_description",
            month_start(col("month")).alias("month_start"),
            "revenue",
            "prev_revenue",
            "growth_pct",
            when(col("growth_pct").isNotNull(), rank).alias("growth_rank"),
        )
    )


def get_top_merchants(
    volumes: DataFrame, error_rates: DataFrame, count: int = 10
) -> DataFrame:
    """Return each category's top merchants by net revenue, from the volume and error rate marts."""
    valid = materialize(volumes.dropna(subset=["mcc_description", "total_revenue"]))
    order_by = [desc("total_revenue"), asc("merchant_id")]
    totals = valid.groupBy("mcc_description").agg(
        total("total_revenue").alias("category_revenue")
    )
    return (
        top_n_per_group(valid, ["mcc_description"], order_by, count, "place")
        .join(totals, "mcc_description")
        .join(
            error_rates.select("merchant_id", "error_rate_pct"), "merchant_id", "left"
        )
        .select(
            "mcc_description",
            "place",
            "merchant_id",
            "total_revenue",
            "total_transactions",
            "unique_customers",
            "error_rate_pct",
            "category_revenue",
        )
    )


def compute_category_affinity(facts: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for category pairs in customer-month baskets."""
    basket_items = (
        facts.filter(is_purchase())
        .dropna(subset=["client_id", "date", "mcc_id"])
        .select("client_id", month_index("date").alias("month"), "mcc_id")
    )
    counts = materialize(
        count_cooccurrences(basket_items, ["client_id", "month"], "mcc_id")
    )
    item_counts = counts.filter(col("item_a") == col("item_b"))
    pair_counts = counts.filter(col("item_a") < col("item_b")).select(
        col("item_a").alias("mcc_a"),
        col("item_b").alias("mcc_b"),
        col("groups").alias("pair_baskets"),
    )
    for side in "ab":
        support = item_counts.select("item_a", "groups").toDF(
            f"mcc_{side}", f"baskets_{side}"
        )
        pair_counts = lookup_join(pair_counts, support, f"mcc_{side}")
    total_baskets = item_counts.agg(F.sum("led_groups")).scalar()
    lift = col("pair_baskets") / col("baskets_a") * total_baskets / col("baskets_b")
    return pair_counts.select(
        "mcc_a", "mcc_b", "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )

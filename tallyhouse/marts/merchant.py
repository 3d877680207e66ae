"""Merchant marts: volume, growth, error rates and revenue by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, lit

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.measures import (
    as_flag,
    growth_percent,
    is_purchase,
    percent,
    total,
)
from tallyhouse.marts.sales import (
    aggregate_gross_sales_by_location,
    net_sales_aggregates,
    with_merchant,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import HIGH_PRECISION_PERCENT


def build_volume(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute transactions, net revenue, refunds and exact distinct customers per merchant."""
    sales = facts.groupBy("merchant_id").agg(
        *net_sales_aggregates(), count_distinct("client_id").alias("unique_customers")
    )
    return with_merchant(sales, merchants).select(
        "merchant_id",
        "county",
        "state",
        "country",
        "mcc_description",
        *sales.columns[1:],
    )


def build_industry_growth(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute monthly gross revenue per merchant and its growth over the previous active month.

    Only merchants with a category description are included, and `category_id` is the merchant ID.
    Months without purchases are skipped, and purchases with a null date form a period that sorts
    first. `compute_category_growth` fills in missing months instead.
    """
    monthly = (
        facts.filter(is_purchase())
        .groupBy("merchant_id", *year_and_month())
        .agg(
            total("amount").alias("monthly_revenue"),
            count("*").alias("monthly_transactions"),
        )
    )
    # Each window partition has one row per month, regardless of the merchant's volume.
    merchant_window = Window.partitionBy("merchant_id").orderBy("year", "month")
    growth = growth_percent(col("monthly_revenue"), col("prev_month_revenue"))
    lagged = monthly.withColumn(
        "prev_month_revenue", lag("monthly_revenue").over(merchant_window)
    )
    return with_merchant(
        lagged, merchants.filter(col("description").isNotNull())
    ).select(
        col("merchant_id").alias("category_id"),
        "mcc_description",
        *lagged.columns[1:],
        growth.alias("mom_growth_pct"),
    )


def count_errors(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, error count and error rate per merchant from clean transactions.

    Errors are matched to transactions by ID, so a transaction counts once for every row that
    shares its ID. Rows are weighted by per-ID totals to avoid a many-to-many self-join.
    """
    error_flags = transactions.select(
        "id", "merchant_id", as_flag(col("errors").isNotNull()).alias("own_errors")
    )
    duplicate_ids = (
        error_flags.groupBy("id")
        .agg(count("*").alias("id_rows"), F.sum("own_errors").alias("id_errors"))
        .filter(col("id_rows") > 1)
    )
    return (
        lookup_join(error_flags, duplicate_ids, "id", "left")
        .groupBy("merchant_id")
        .agg(
            F.sum(coalesce("id_rows", lit(1))).alias("total_transactions"),
            F.sum(coalesce("id_errors", "own_errors")).alias("error_count"),
        )
        .withColumn(
            "error_rate_pct", percent(col("error_count"), col("total_transactions"))
        )
    )


def build_error_rates(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the percentage of each merchant's transactions that have a recorded error."""
    counts = count_errors(transactions)
    return with_merchant(counts, merchants).select(
        "merchant_id", "county", "state", "mcc_description", *counts.columns[1:]
    )


def compute_revenue_by_location(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute gross revenue per country, state and county for merchants with a non-null country."""
    merchants_with_country = merchants.filter(col("country").isNotNull())
    return aggregate_gross_sales_by_location(
        facts, merchants_with_country, "country", "state", "county"
    )


def with_share_of_total(location_revenue: DataFrame) -> DataFrame:
    """Add each location's percentage of the total revenue in `location_revenue`."""
    grand_total = location_revenue.agg(total("total_revenue")).scalar()
    share = percent(col("total_revenue"), col("overall"), HIGH_PRECISION_PERCENT)
    return location_revenue.withColumn("overall", grand_total).select(
        *location_revenue.columns, share.alias("pct_of_total_revenue")
    )


def build_geo_revenue(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute gross revenue per country, state and county, and its share of the reported total."""
    return with_share_of_total(compute_revenue_by_location(facts, merchants))

"""Finance marts: revenue and refunds by month, state and merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.dates import month_name, year_and_month
from tallyhouse.functions.measures import is_purchase, percent, total
from tallyhouse.marts.sales import (
    aggregate_gross_sales_by_location,
    net_sales_aggregates,
    with_merchant,
)
from tallyhouse.schemas import TOTAL


def _aggregate_by_month(facts: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate `measures` by calendar month. Rows with a null date form their own group."""
    return (
        facts.groupBy(*year_and_month())
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            "year", "month", month_name(col("month")).alias("month_name"), *measures
        )
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Compute gross purchase revenue per calendar month.

    The mart covers purchases only, so its two refund columns are always 0. They are kept for
    the dashboards that select them; see `monthly_net_revenue` for actual refunds.
    """
    monthly = _aggregate_by_month(
        facts.filter(is_purchase()),
        total_transactions=count("*"),
        total_revenue=total("amount"),
    )
    return monthly.withColumns(
        {"total_refunds": lit(0).cast("long"), "refund_amount": lit(0).cast(TOTAL)}
    )


def build_refund_rate(facts: DataFrame) -> DataFrame:
    """Compute the percentage of transactions that are refunds, per calendar month."""
    transaction_count = count("*")
    refund_count = count_if("is_refund")
    return _aggregate_by_month(
        facts,
        total_transactions=transaction_count,
        refund_count=refund_count,
        refund_rate=percent(refund_count, transaction_count),
    )


def build_revenue_by_state(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute gross purchase revenue per US state in the merchant dimension."""
    us_merchants = merchants.filter(col("state").isNotNull())
    return aggregate_gross_sales_by_location(
        facts, us_merchants, "state", "country"
    ).drop("merchant_count")


def build_revenue_by_category(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute net revenue and refunds for each merchant that has a category description.

    `category_id` is the merchant ID. `compute_category_revenue` groups by the actual category code.
    """
    categorized_merchants = merchants.filter(col("description").isNotNull()).select(
        "id", "description"
    )
    sales = facts.groupBy("merchant_id").agg(*net_sales_aggregates())
    return with_merchant(sales, categorized_merchants).select(
        col("merchant_id").alias("category_id"), "mcc_description", *sales.columns[1:]
    )

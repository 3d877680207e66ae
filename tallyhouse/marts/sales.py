"""Sales aggregates that can be computed per merchant and then rolled up by location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from tallyhouse.functions.measures import is_purchase, rounded_mean, total


def with_merchant(per_merchant: DataFrame, merchants: DataFrame) -> DataFrame:
    """Join location columns and `mcc_description` on `merchant_id`, dropping unmatched rows."""
    renamed = merchants.withColumnsRenamed(
        {"id": "merchant_id", "description": "mcc_description"}
    )
    return per_merchant.join(renamed, "merchant_id")


def net_sales_aggregates() -> list[Column]:
    """Return aggregates for transaction count, net revenue, mean amount and refund count."""
    return [
        count("*").alias("total_transactions"),
        total("amount").alias("total_revenue"),
        avg("amount").alias("avg_transaction_value"),
        count_if("is_refund").alias("refund_count"),
    ]


def aggregate_gross_sales_by_location(
    facts: DataFrame, merchants: DataFrame, *location_cols: str
) -> DataFrame:
    """Compute merchant and purchase counts, gross revenue and mean amount per merchant location."""
    per_merchant = (
        facts.filter(is_purchase())
        .groupBy("merchant_id")
        .agg(
            count("*").alias("purchases"),
            count("amount").alias("priced_purchases"),
            total("amount").alias("revenue"),
        )
    )
    return (
        with_merchant(per_merchant, merchants)
        .groupBy(*location_cols)
        .agg(
            count("*").alias("merchant_count"),
            F.sum("purchases").alias("total_transactions"),
            total("revenue").alias("total_revenue"),
            rounded_mean(total("revenue"), F.sum("priced_purchases")).alias(
                "avg_transaction_value"
            ),
        )
    )

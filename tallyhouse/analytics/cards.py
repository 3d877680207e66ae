"""Credit exposure per issuing bank and credit utilization per card."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.measures import (
    is_compromised,
    percent,
    purchase_amount,
    total_or_zero,
)
from tallyhouse.schemas import TOTAL


def compute_issuer_exposure(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate total and compromised card counts, limits and spend by bank and risk rating."""
    usage = facts.groupBy(col("card_id").alias("id")).agg(
        count("*").alias("transactions"), F.sum(purchase_amount()).alias("spend")
    )
    return (
        cards.join(usage, "id", "left")
        .groupBy("issuer_bank_name", "issuer_risk_rating")
        .agg(
            count("*").alias("card_count"),
            count_if(col("transactions").isNull()).alias("unused_cards"),
            count_if(is_compromised()).alias("compromised_cards"),
            total_or_zero("credit_limit").alias("total_limit"),
            total_or_zero(when(is_compromised(), col("credit_limit"))).alias(
                "compromised_limit"
            ),
            total_or_zero("spend").alias("total_spend"),
            total_or_zero(when(is_compromised(), col("spend"))).alias(
                "compromised_spend"
            ),
        )
    )


def compute_monthly_utilization(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute monthly net spend, utilization and consecutive months over limit per credit card."""
    limits = cards.filter((col("card_type") == "Credit") & (col("credit_limit") > 0))
    monthly_spend = (
        facts.filter(col("date").isNotNull())
        .groupBy("card_id", month_index("date").alias("month"))
        .agg(total_or_zero("amount").alias("net_spend"))
        .join(limits.select(col("id").alias("card_id"), "credit_limit"), "card_id")
    )
    month = col("month")
    is_over_limit = col("net_spend") > col("credit_limit")
    card_window = Window.partitionBy("card_id").orderBy("month")
    continues_run = (
        lag(when(is_over_limit, month)).over(card_window).eqNullSafe(month - 1)
    )
    run_start = F.max(when(~col("continues_run"), month)).over(card_window)
    return monthly_spend.withColumn("continues_run", continues_run).select(
        "card_id",
        month_start(month).alias("month_start"),
        "credit_limit",
        "net_spend",
        percent(col("net_spend"), col("credit_limit"), TOTAL).alias("utilization_pct"),
        when(is_over_limit, month - run_start + 1)
        .otherwise(0)
        .alias("months_over_limit"),
    )

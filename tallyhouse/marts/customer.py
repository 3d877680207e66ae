"""Customer marts: lifetime value, channel mix, active cards and suspicious purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, when

from tallyhouse.functions.measures import (
    as_flag,
    is_compromised,
    is_purchase,
    rounded_mean,
    percent,
    purchase_amount,
    refund_amount,
    total,
    total_or_zero,
)
from tallyhouse.operators.joins import Lookup, lookup_join

# A purchase is an outlier if it exceeds the customer's mean plus this many standard deviations.
OUTLIER_DEVIATIONS = 2

LTV_ATTRIBUTES = (
    "gender",
    "employment_status",
    "education_level",
    "credit_score",
    "yearly_income",
)
LTV_COLUMNS = (
    "user_key",
    "user_id",
    *LTV_ATTRIBUTES,
    "total_transactions",
    "lifetime_spend",
    "total_refunded",
    "avg_transaction_value",
    "first_transaction_date",
    "last_transaction_date",
)


def _user_id() -> Column:
    return col("client_id").alias("user_id")


def with_customer(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join the customer dimension on `user_id`, dropping unmatched rows."""
    return metrics.join(customers.withColumnRenamed("id", "user_id"), "user_id")


def with_average_purchase(totals: DataFrame) -> DataFrame:
    """Derive `avg_transaction_value` from the additive columns of `lifetime_totals`."""
    average = rounded_mean(col("lifetime_spend"), col("priced_purchases"))
    return totals.withColumn("avg_transaction_value", average)


def compute_lifetime_totals(facts: DataFrame) -> DataFrame:
    """Aggregate spend, refunds and active period per customer, even if not in the dimension."""
    spend = when(is_purchase(), col("amount")).otherwise(0)
    totals = facts.groupBy(_user_id()).agg(
        count("*").alias("total_transactions"),
        count(purchase_amount()).alias("priced_purchases"),
        total(spend).alias("lifetime_spend"),
        total_or_zero(refund_amount()).alias("total_refunded"),
        F.min("date").alias("first_transaction_date"),
        F.max("date").alias("last_transaction_date"),
    )
    return with_average_purchase(totals)


def build_lifetime_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime spend, refunds and active period per known customer with a transaction."""
    return with_customer(compute_lifetime_totals(facts), customers).select(*LTV_COLUMNS)


def compute_channel_totals(facts: DataFrame) -> DataFrame:
    """Aggregate purchases and spend by customer and channel. Null channels form their own group."""
    return (
        facts.filter(is_purchase())
        .groupBy(_user_id(), col("use_chip").alias("channel"))
        .agg(
            count("*").alias("transaction_count"),
            total("amount").alias("total_spend"),
            avg("amount").alias("avg_spend"),
        )
    )


def build_channel_behaviour(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's totals and share of purchase count per channel."""
    totals = compute_channel_totals(facts)
    customer_purchase_count = F.sum("transaction_count").over(
        Window.partitionBy("user_id")
    )
    return (
        with_customer(totals, customers)
        .withColumn("all_channels", customer_purchase_count)
        .withColumn(
            "channel_pct", percent(col("transaction_count"), col("all_channels"))
        )
        .select("user_key", *totals.columns, "channel_pct")
    )


def count_active_cards(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Count active cards (total, safe and compromised) per owner, regardless of who used them."""
    active_card_ids = facts.select(col("card_id").alias("id")).distinct()
    return (
        cards.join(active_card_ids, "id")
        .groupBy(_user_id())
        .agg(
            count("*").alias("cards_with_transactions"),
            count_if(col("card_on_dark_web") == "No").alias("safe_cards"),
            count_if(is_compromised()).alias("compromised_cards"),
        )
    )


def build_active_cards(
    facts: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each known customer's active card counts alongside their self-reported card count."""
    counts = count_active_cards(facts, cards)
    reported_count = col("num_credit_cards").alias("reported_num_cards")
    return with_customer(counts, customers).select(
        "user_key", "user_id", reported_count, *counts.columns[1:]
    )


def with_risk_score(
    purchases: DataFrame, cards: DataFrame, is_outlier: Column, join: Lookup
) -> DataFrame:
    """Score purchases on known cards: one point each for an outlier and a compromised card."""
    card_flags = cards.select(col("id").alias("card_id"), "card_on_dark_web")
    return (
        join(purchases, card_flags, "card_id")
        .withColumn("is_amount_outlier", as_flag(is_outlier))
        .withColumn("is_card_compromised", as_flag(is_compromised()))
        .withColumn("risk_score", col("is_amount_outlier") + col("is_card_compromised"))
    )


def score_purchase_risk(facts: DataFrame, cards: DataFrame, join: Lookup) -> DataFrame:
    """Score purchases, using the customer's purchases across all cards as the outlier baseline."""
    purchases = facts.filter(is_purchase() & col("client_id").isNotNull())
    amount_stats = purchases.groupBy("client_id").agg(
        avg("amount").alias("avg_amount"), stddev_samp("amount").alias("stdev_amount")
    )
    deviation = col("amount") - col("avg_amount")
    is_outlier = deviation > OUTLIER_DEVIATIONS * col("stdev_amount")
    return with_risk_score(
        join(purchases, amount_stats, "client_id"), cards, is_outlier, join
    )


def build_suspicious_transactions(
    facts: DataFrame, cards: DataFrame, join: Lookup = lookup_join
) -> DataFrame:
    """Return every purchase on a known card with a risk score from 0 to 2."""
    return score_purchase_risk(facts, cards, join).select(
        "transaction_key",
        "client_id",
        "card_id",
        "merchant_id",
        "date",
        "amount",
        "card_on_dark_web",
        "avg_amount",
        "stdev_amount",
        "is_amount_outlier",
        "is_card_compromised",
        "risk_score",
    )

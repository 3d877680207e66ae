"""Entry points that build the twelve marts from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers import open_layers
from tallyhouse.marts import customer, finance, merchant
from tallyhouse.operators.joins import make_salted_lookup_join
from tallyhouse.sources.scratch import materialize


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross purchase revenue per calendar month."""
    return finance.monthly_revenue(open_layers(spark, data_dir).facts())


def finance_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transactions that are refunds, per calendar month."""
    return finance.build_refund_rate(open_layers(spark, data_dir).facts())


def finance_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross purchase revenue by the merchant's US state."""
    layers = open_layers(spark, data_dir)
    return finance.build_revenue_by_state(layers.facts(), layers.merchants())


def finance_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and refunds per merchant, labelled with its category."""
    layers = open_layers(spark, data_dir)
    return finance.build_revenue_by_category(layers.facts(), layers.merchants())


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime spend, refunds and first and last transaction dates per customer."""
    layers = open_layers(spark, data_dir)
    customers = layers.numbered_customers(*customer.LTV_ATTRIBUTES)
    return customer.build_lifetime_value(layers.facts(), customers)


def customer_channel_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase breakdown by channel: online, chip and swipe."""
    layers = open_layers(spark, data_dir)
    return customer.build_channel_behaviour(
        layers.facts(), layers.numbered_customers("id")
    )


def customer_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used, safe, compromised and reported card counts per cardholder."""
    layers = open_layers(spark, data_dir)
    customers = layers.numbered_customers("num_credit_cards")
    return customer.build_active_cards(layers.facts(), layers.cards(), customers)


def customer_suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with a risk score based on outlier amounts and compromised cards."""
    layers = open_layers(spark, data_dir)
    required_cols = (
        "client_id",
        "card_id",
        "merchant_id",
        "date",
        "amount",
        "is_refund",
    )
    facts = layers.numbered_facts(*required_cols)
    salted_join = make_salted_lookup_join(
        facts, ["client_id", "card_id"], spread_by=["transaction_key"]
    )
    return customer.build_suspicious_transactions(facts, layers.cards(), salted_join)


def merchant_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, net revenue, refunds and distinct customers per merchant."""
    layers = open_layers(spark, data_dir)
    return merchant.build_volume(layers.facts(), layers.merchants())


def merchant_industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's monthly revenue and its growth over the previous active month."""
    layers = open_layers(spark, data_dir)
    return merchant.build_industry_growth(layers.facts(), layers.merchants())


def merchant_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each merchant's transactions with a recorded error."""
    layers = open_layers(spark, data_dir)
    transactions = layers.shared(
        layers.transactions().select("id", "merchant_id", "errors")
    )
    return merchant.build_error_rates(transactions, layers.merchants())


def merchant_geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue per country, state and county, and its share of the total."""
    layers = open_layers(spark, data_dir)
    location_revenue = materialize(
        merchant.compute_revenue_by_location(layers.facts(), layers.merchants())
    )
    return merchant.with_share_of_total(location_revenue)

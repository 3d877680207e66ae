"""Entry points for running analytical reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import cards, categories, customers, sketches
from tallyhouse.layers import open_layers
from tallyhouse.marts import merchant
from tallyhouse.sources.warehouse import Warehouse


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, activity counts and the median purchase per merchant category code."""
    layers = open_layers(spark, data_dir)
    facts = layers.facts().select(
        "mcc_id", "merchant_id", "client_id", "amount", "is_refund"
    )
    return categories.compute_category_revenue(
        layers.shared(facts), layers.categories()
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by month-over-month growth, zero-filling missing months."""
    layers = open_layers(spark, data_dir)
    return categories.compute_category_growth(layers.facts(), layers.categories())


def top_merchants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants per category by net revenue, with customers and error rate."""
    layers = open_layers(spark, data_dir)
    columns = ("id", "merchant_id", "client_id", "amount", "is_refund", "errors")
    transactions = layers.shared(layers.transactions().select(*columns))
    volumes = merchant.build_volume(transactions, layers.merchants())
    return categories.get_top_merchants(volumes, merchant.count_errors(transactions))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category pairs that co-occur in a customer's monthly purchases."""
    return categories.compute_category_affinity(open_layers(spark, data_dir).facts())


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four customer marts into one row per customer."""
    layers = open_layers(spark, data_dir)
    columns = ("client_id", "card_id", "date", "amount", "is_refund", "use_chip")
    facts = layers.shared(layers.facts().select(*columns))
    return customers.build_overview(
        facts, layers.cards(), layers.numbered_customers("id")
    )


def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer value across every combination of gender, employment and education."""
    layers = open_layers(spark, data_dir)
    return customers.build_segment_cube(layers.facts(), layers.customers())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    layers = open_layers(spark, data_dir)
    return customers.compute_rfm_scores(layers.facts(), layers.customers())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first purchase month."""
    layers = open_layers(spark, data_dir)
    return customers.compute_cohort_retention(layers.facts(), layers.customers())


def issuer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card counts, limits and spend per issuing bank and risk rating."""
    layers = open_layers(spark, data_dir)
    return cards.compute_issuer_exposure(layers.facts(), layers.cards())


def card_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit card's monthly net spend relative to its credit limit."""
    layers = open_layers(spark, data_dir)
    return cards.compute_monthly_utilization(layers.facts(), layers.cards())


def approx_merchant_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store a customer sketch per merchant and year, and estimate distinct customers from them."""
    yearly_sketches = sketches.build_merchant_year_sketches(
        open_layers(spark, data_dir).facts()
    )
    stored = (
        Warehouse.at(spark, out).table(sketches.MERCHANT_YEARS).replace(yearly_sketches)
    )
    return sketches.estimate_merchant_customers(stored)


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers and cards for each date over a rolling 30-day window."""
    return sketches.estimate_rolling_active_customers(
        open_layers(spark, data_dir).facts()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of purchase amounts per category and channel."""
    return sketches.compute_amount_quantiles(open_layers(spark, data_dir).facts())


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter merchants that account for at least 0.5% of all transactions."""
    return sketches.find_heavy_hitter_merchants(open_layers(spark, data_dir).facts())

"""Entry points for training and evaluating the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers import open_layers
from tallyhouse.models import (
    anomalies,
    churn,
    forecast,
    fraud,
    recommendations,
    segments,
)
from tallyhouse.models.spend_factors import fit_spend_factors
from tallyhouse.schemas import FRAUD_REVIEWS
from tallyhouse.sources.warehouse import Warehouse


def fraud_score_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train the fraud model on earlier years' labels, save it, and score the latest year."""
    layers = open_layers(spark, data_dir)
    return fraud.train_fraud_model(
        layers.transactions(),
        layers.cards(),
        layers.raw(FRAUD_REVIEWS),
        Warehouse.at(spark, out),
    )


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual churn, defined as no purchase in the last 180 days."""
    layers = open_layers(spark, data_dir)
    return churn.backtest_churn(layers.facts(), layers.customers())


def customer_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase count, average amount and online share."""
    layers = open_layers(spark, data_dir)
    return segments.assign_spend_segments(layers.facts(), layers.customers())


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue per category for the latest three months."""
    return forecast.backtest_category_revenue(open_layers(spark, data_dir).facts())


def merchant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten merchants per customer that they had not used before the latest year."""
    layers = open_layers(spark, data_dir)
    return recommendations.backtest_recommendations(
        layers.transactions(), layers.customers()
    )


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log average purchase amount on income, credit score, debt and number of cards."""
    layers = open_layers(spark, data_dir)
    return fit_spend_factors(layers.facts(), layers.customers())


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score purchases for per-client anomalies in amount, hour, location, channel and category."""
    layers = open_layers(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        layers.transactions(), layers.cards(), layers.customers()
    )

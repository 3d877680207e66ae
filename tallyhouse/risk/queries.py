"""Entry points that build the risk reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers import open_layers
from tallyhouse.models.fraud import build_fraud_labels
from tallyhouse.risk import backtest, misuse, networks, outliers, sequences
from tallyhouse.schemas import FRAUD_REVIEWS, SRC_ORDER


def _load_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = open_layers(spark, data_dir)
    columns = (
        SRC_ORDER,
        "id",
        "card_id",
        "merchant_id",
        "occurred_at",
        "amount",
        "is_refund",
    )
    return layers.shared(layers.transactions().select(*columns))


def _load_card_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = open_layers(spark, data_dir)
    return networks.count_card_visits(layers.facts(), layers.cards())


def card_misuse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made after card expiry, before account opening, or by a non-owner."""
    layers = open_layers(spark, data_dir)
    facts = layers.numbered_facts("date", "card_id", "client_id", "amount")
    return misuse.flag_card_misuse(facts, layers.cards())


def refund_purchase_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase, if there is one."""
    return sequences.match_refunds(_load_card_activity(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases charged twice under different IDs within five minutes."""
    return sequences.double_charges(open_layers(spark, data_dir).transactions())


def impossible_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card-present purchases on the same card in two countries within two hours."""
    return sequences.detect_impossible_travel(
        open_layers(spark, data_dir).transactions()
    )


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more purchases on one card within an hour."""
    return sequences.find_velocity_alerts(_load_card_activity(spark, data_dir))


def trailing_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose amount is an outlier relative to the customer's previous 90 days."""
    facts = open_layers(spark, data_dir).numbered_facts(
        "client_id", "date", "amount", "is_refund"
    )
    return outliers.find_trailing_outliers(facts)


def trimmed_customer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spending baseline after iteratively trimming outliers."""
    return outliers.compute_trimmed_baselines(open_layers(spark, data_dir).facts())


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each alert rule against fraud reviews, counting alerts, hits and misses."""
    layers = open_layers(spark, data_dir)
    backtest_input = layers.transactions().select(*backtest.COLUMNS)
    transactions, cards = map(layers.shared, (backtest_input, layers.cards()))
    return backtest.backtest_rules(
        transactions, cards, build_fraud_labels(layers.raw(FRAUD_REVIEWS))
    )


def compromised_card_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely points of compromise: merchants used by unusually many compromised cards."""
    return networks.find_breach_suspects(_load_card_visits(spark, data_dir))


def compromise_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from compromised cards through the card-merchant graph."""
    return networks.propagate_risk(_load_card_visits(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared addresses or card numbers (households and fraud rings)."""
    layers = open_layers(spark, data_dir)
    return networks.group_linked_customers(layers.customers(), layers.cards())

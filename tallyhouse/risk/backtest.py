"""Backtesting of alert rules against analysts' fraud labels, to measure each rule's performance."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.measures import is_purchase, or_zero, percent, total_or_zero
from tallyhouse.marts.customer import score_purchase_risk
from tallyhouse.operators.joins import lookup_join, make_salted_lookup_join
from tallyhouse.risk.misuse import flag_card_misuse
from tallyhouse.risk.outliers import find_trailing_outliers
from tallyhouse.risk.sequences import double_charges, find_velocity_alerts
from tallyhouse.schemas import SRC_ORDER

# Clean transaction columns required by the rules.
COLUMNS = (
    *(SRC_ORDER, "id", "client_id", "card_id", "merchant_id"),
    *("date", "occurred_at", "amount", "is_refund", "errors"),
)
_RULES = (
    *(
        "amount_outlier",
        "compromised_card",
        "error_recorded",
        "trailing_amount_outliers",
    ),
    *("card_velocity_alerts", "card_misuse_flags", "double_charges"),
)
_RULE_BITMASKS = {rule: 1 << index for index, rule in enumerate(_RULES)}
_KEY = "transaction_key"


def _evaluate_rules(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the `src_order` and rule `bits` of each alert. Keying on `src_order` avoids a sort."""
    facts = transactions.withColumn(_KEY, col(SRC_ORDER))
    scored = score_purchase_risk(
        facts, cards, make_salted_lookup_join(facts, ["client_id", "card_id"], [_KEY])
    )
    score_bits = col("is_amount_outlier") * _RULE_BITMASKS["amount_outlier"]
    score_bits += col("is_card_compromised") * _RULE_BITMASKS["compromised_card"]
    alerts = {
        "error_recorded": facts.dropna(subset="errors").select(_KEY),
        "trailing_amount_outliers": find_trailing_outliers(facts).select(_KEY),
        "card_velocity_alerts": find_velocity_alerts(transactions).select(SRC_ORDER),
        "card_misuse_flags": flag_card_misuse(facts, cards).select(_KEY),
        "double_charges": double_charges(transactions).select(SRC_ORDER),
    }
    rule_alerts = (
        df.withColumn("bits", lit(_RULE_BITMASKS[rule])) for rule, df in alerts.items()
    )
    score_alerts = scored.filter("risk_score > 0").select(_KEY, score_bits)
    return reduce(DataFrame.union, rule_alerts, score_alerts).toDF(SRC_ORDER, "bits")


def _rule_metrics(rule: str, bitmask: int) -> Column:
    is_flagged = col("rules").bitwiseAND(bitmask) != 0
    is_fraud = col("label")
    true_positives = count_if(is_flagged & is_fraud)
    return struct(
        lit(rule).alias("rule_name"),
        count_if(is_flagged).alias("alerts"),
        true_positives.alias("true_alerts"),
        count_if(is_flagged & ~is_fraud).alias("false_alerts"),
        count_if(~is_flagged & is_fraud).alias("missed_frauds"),
        count_if((col("rules") == bitmask) & is_fraud).alias("sole_catches"),
        total_or_zero(when(is_flagged & is_fraud, col("amount"))).alias(
            "caught_amount"
        ),
        percent(true_positives, count_if(is_flagged & is_fraud.isNotNull())).alias(
            "precision_pct"
        ),
        percent(true_positives, count_if(is_fraud)).alias("recall_pct"),
    )


def backtest_rules(
    transactions: DataFrame, cards: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each rule's alert counts, precision, recall and unique detections on purchases.

    `labels` has one `label` per transaction `id`, which is null while undecided. Unlabelled alerts
    count as alerts, but not toward precision. The inputs are scanned many times.
    """
    flagged = (
        _evaluate_rules(transactions, cards)
        .groupBy(SRC_ORDER)
        .agg(bit_or("bits").alias("rules"))
    )
    purchases = lookup_join(transactions.filter(is_purchase()), labels, "id", "left")
    return (
        purchases.join(flagged, SRC_ORDER, "left")
        .withColumn("rules", or_zero("rules"))
        .agg(
            array(
                *(
                    _rule_metrics(rule, bitmask)
                    for rule, bitmask in _RULE_BITMASKS.items()
                )
            ).alias("figures")
        )
        .select(inline("figures"))
    )

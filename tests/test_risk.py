import re
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.risk import backtest, outliers, queries, sequences, sql
from tallyhouse.schemas import DIM_CARDS, FACTS, TIMED_TRANSACTIONS
from tests.support import (
    assert_same_rows,
    parametrize_jobs_with_sql,
    capture_materialized_plans,
    physical_plan,
    table,
)


@parametrize_jobs_with_sql(
    (queries.card_misuse_flags, sql.CARD_MISUSE_FLAGS),
    (queries.refund_purchase_matching, sql.REFUND_PURCHASE_MATCHING),
    (queries.double_charges, sql.DOUBLE_CHARGES),
    (queries.impossible_travel_alerts, sql.IMPOSSIBLE_TRAVEL_ALERTS),
    (queries.card_velocity_alerts, sql.CARD_VELOCITY_ALERTS),
    (queries.trailing_amount_outliers, sql.TRAILING_AMOUNT_OUTLIERS),
    (queries.trimmed_customer_baselines, sql.TRIMMED_CUSTOMER_BASELINES),
    (queries.alert_rule_backtest, sql.ALERT_RULE_BACKTEST),
    (queries.compromised_card_merchants, sql.COMPROMISED_CARD_MERCHANTS),
    (queries.compromise_risk_propagation, sql.COMPROMISE_RISK_PROPAGATION),
    (queries.linked_customer_groups, sql.LINKED_CUSTOMER_GROUPS),
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)


def make_card_transactions(spark, *events):
    """Build transactions for one card and merchant from (offset in seconds, amount) pairs."""
    rows = (
        dict(id=id_, card_id=1, merchant_id=1, amount=amount, is_refund=amount < 0)
        | dict(occurred_at=datetime(2022, 3, 13, 1, 30) + timedelta(seconds=seconds))
        for id_, (seconds, amount) in enumerate(events, start=1)
    )
    return table(spark, TIMED_TRANSACTIONS, rows)


def test_refund_matches_latest_purchase_within_sixty_days(scattered):
    lookback = 60 * 24 * 3600
    df = make_card_transactions(
        scattered, (0, -5), (0, 5), (0, 5), (lookback, -5), (lookback + 1, -5), (9, -6)
    )
    result_df = sequences.match_refunds(df).select(
        "id", "purchase_src_order", "refunds_on_purchase"
    )
    assert_same_rows(
        result_df.collect(), [(1, 3, 2), (4, 3, 2), (5, None, None), (6, None, None)]
    )


def test_detects_double_charges_within_five_minutes(scattered):
    df = make_card_transactions(scattered, (0, 5), (0, 5), (300, 5), (601, 5), (602, 6))
    result_df = sequences.double_charges(df).select(
        "id", "previous_id", "seconds_apart"
    )
    assert_same_rows(result_df.collect(), [(2, 1, 0), (3, 2, 300)])


def test_impossible_travel_considers_only_card_present_purchases(scattered):
    purchases = [
        ("Usa", "Chip"),
        ("Pr", "chip"),
        ("Peru", "Online"),
        (None, "Chip"),
        ("Fiji", "Chip"),
    ]
    rows = (
        dict(
            id=id_,
            card_id=1,
            is_refund=False,
            merchant_country=country,
            use_chip=channel,
        )
        | dict(occurred_at=datetime(2022, 1, 1, 9, id_))
        for id_, (country, channel) in enumerate(purchases)
    )
    result_df = sequences.detect_impossible_travel(
        table(scattered, TIMED_TRANSACTIONS, rows)
    )
    assert result_df.select("id", "previous_id", "seconds_apart").collect() == [
        (4, 1, 180)
    ]


def test_velocity_window_bounds_are_inclusive(scattered):
    df = make_card_transactions(
        scattered, (0, 1), (0, 2), (9, 4), (3600, 8), (3600, 16), (3601, 32)
    )
    result_df = sequences.find_velocity_alerts(df).select(
        "id", "purchases_in_hour", "amount_in_hour"
    )
    assert_same_rows(result_df.collect(), [(4, 5, 31), (5, 5, 31)])


@pytest.mark.parametrize("amounts_per_pass", [3, 1000])
def test_trimming_iterates_until_no_outliers_remain(spark, amounts_per_pass):
    amounts = [10, 11, 12] * 100 + [
        40,
        41,
        42,
        43,
        900,
        900,
        901,
        902,
        903,
        10**5,
        10**9,
        10**13,
    ]
    inliers, iterations = amounts, 0
    while max(inliers) > (
        threshold := statistics.mean(inliers) + 3 * statistics.stdev(inliers)
    ):
        inliers, iterations = [
            amount for amount in inliers if amount <= threshold
        ], iterations + 1
    rows = [
        dict(client_id=1, amount=Decimal(amount), is_refund=False) for amount in amounts
    ]
    result_df = outliers.compute_trimmed_baselines(
        table(spark, FACTS, rows), amounts_per_pass=amounts_per_pass
    )
    baseline = (statistics.fmean(inliers), statistics.stdev(inliers), max(inliers))
    assert_same_rows(
        result_df.collect(),
        [(1, len(inliers), len(amounts) - len(inliers), iterations, *baseline)],
    )


def test_trailing_sums_are_exact_to_the_cent_without_wide_decimals(spark, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, outliers)
    rows = []
    # The history has a standard deviation of $1, so the threshold is $2 above its mean.
    for client_id, mean in enumerate([10, 9 * 10**15 + 123_456_789]):
        for key, offset in enumerate(["-1", "-1", "0", "1", "1", "2", "2.01"]):
            row = dict(
                transaction_key=key, client_id=client_id, amount=mean + Decimal(offset)
            )
            rows.append(
                row | dict(date=date(2022, 1, 1 + min(key, 5)), is_refund=False)
            )
    result_df = outliers.find_trailing_outliers(table(spark, FACTS, rows))
    result_df = result_df.select("client_id", "transaction_key", "history_stdev")
    assert_same_rows(result_df.collect(), [(0, 6, 1.0), (1, 6, 1.0)])
    assert plans and not any("decimal(38,0)" in plan for plan in plans)


def test_backtest_scores_purchases_once_for_both_score_based_rules(scattered):
    labels_df = scattered.range(1).selectExpr("id", "true AS label")
    df = table(
        scattered, TIMED_TRANSACTIONS, [dict(client_id=1, card_id=1, is_refund=False)]
    )
    report_df = backtest.backtest_rules(
        df, table(scattered, DIM_CARDS, [dict(id=1)]), labels_df
    )
    assert len(re.findall(r"Join \[client_id#\d+L\], ", physical_plan(report_df))) == 1

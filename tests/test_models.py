"""The models: accuracy on held-out data, no influence of that data, and odd inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, sqrt, when

from tallyhouse import schemas
from tallyhouse.analytics.sql import CUSTOMER_PURCHASES
from tallyhouse.cleaning.sql import TIMESTAMPED_TRANSACTIONS
from tallyhouse.layers import Layers
from tallyhouse.models import (
    anomalies,
    churn,
    forecast,
    fraud,
    queries,
    recommendations,
    segments,
    sql,
)
from tallyhouse.models.spend_factors import fit_least_squares
from tallyhouse.sources.scratch import materialize, create_small_df
from tests.support import assert_same_rows, capture_materialized_plans, sql_rows, table

# Per model: the SQL of its exactly defined columns, and its other columns.
MODEL_SQL_CASES = {
    queries.fraud_score_model: (sql.HELD_OUT_LABELS, ["fraud_probability"]),
    queries.customer_churn_model: (sql.CHURN_OUTCOMES, ["churn_probability"]),
    queries.customer_spend_clusters: (sql.BUYING_HABITS, ["segment"]),
    queries.category_revenue_forecast: (sql.HELD_OUT_REVENUE, ["forecast_revenue"]),
    queries.merchant_recommendations: (sql.RECOMMENDATION_PLACES, ["merchant_id"]),
    queries.transaction_anomaly_scores: (
        sql.SCORED_PURCHASES,
        ["anomaly_score", "main_reason"],
    ),
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture(scope="module")
def larger(spark, larger_dir):
    return Layers(spark, larger_dir)


@pytest.mark.parametrize("job", MODEL_SQL_CASES, ids=lambda job: job.__name__)
def test_a_model_answers_for_exactly_the_right_rows(check_against_sql, job):
    statement, learned = MODEL_SQL_CASES[job]

    def answered(spark, folder):
        return job(spark, folder).dropna(subset=learned[:1]).drop(*learned)

    check_against_sql(answered, statement)


def test_fraud_is_recognised_in_the_held_out_year(spark, larger, warehouse):
    scores = queries.fraud_score_model(spark, larger.data_dir, warehouse.root)
    reviewed = scores.dropna().toPandas()
    area = area_under_roc(reviewed.label, reviewed.fraud_probability)
    assert area >= 0.85
    assert warehouse.read(fraud.FRAUD_MODEL).first().area_under_roc == pytest.approx(
        area, abs=0.01
    )

    later = fraud.score_purchases(larger.transactions(), larger.cards(), warehouse)
    later = later.join(scores, schemas.SRC_ORDER, "left_semi")
    assert_same_rows(later.collect(), scores.drop("label").collect())


def test_held_out_verdicts_do_not_reach_the_fraud_model(spark, awkward_dir, warehouse):
    layers = Layers(spark, awkward_dir)
    transactions = materialize(layers.transactions())
    cards = materialize(layers.cards())

    def scores(held_out_verdict: bool):
        is_held_out = F.year(F.max(when(~col("is_refund"), col("date")))) == 2023
        verdict = when(is_held_out, held_out_verdict).otherwise(F.max("amount") > 20)
        reviews = transactions.groupBy(col("id").cast("string")).agg(verdict)
        reviews = reviews.toDF(*schemas.FRAUD_REVIEWS.columns)
        result = fraud.train_fraud_model(transactions, cards, reviews, warehouse)
        return dict(result.select(schemas.SRC_ORDER, "fraud_probability").collect())

    assert scores(True) == pytest.approx(scores(False), abs=1e-6)


def test_churn_is_predicted_well_and_only_from_the_past(larger):
    facts = materialize(larger.facts())
    customers = larger.customers()
    result = churn.backtest_churn(facts, customers).orderBy("user_id").toPandas()
    assert area_under_roc(result.churned, result.churn_probability) >= 0.9
    assert np.mean((result.churned - result.churn_probability) ** 2) <= 0.6 * np.var(
        result.churned
    )

    someone_else = when(col("date") > date(2023, 7, 4), 7).otherwise(col("client_id"))
    altered = churn.backtest_churn(
        facts.withColumn("client_id", someone_else), customers
    )
    altered = altered.orderBy("user_id").toPandas()
    assert altered.churned.sum() > result.churned.sum()
    assert list(altered.churn_probability) == pytest.approx(
        list(result.churn_probability)
    )


def test_segments_are_tight(spark, larger_dir):
    result = queries.customer_spend_clusters(spark, larger_dir).toPandas()
    habits = result[["log_count", "log_ticket", "online_share"]]
    points = (habits - habits.mean()) / habits.std(ddof=0)
    centres = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.95
    assert (
        distances[result.index, result.segment].sum()
        <= 0.4 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [0, 9]])
def test_fewer_customers_than_segments_are_still_segmented(spark, amounts):
    rows = [
        dict(id=i, client_id=i, amount=x, is_refund=False)
        for i, x in enumerate(amounts)
    ]
    inputs = (table(spark, spec, rows) for spec in (schemas.FACTS, schemas.DIM_USERS))
    found = [row.segment for row in segments.assign_spend_segments(*inputs).collect()]
    assert (len(found), len(set(found))) == (len(amounts), len(set(amounts)))


def test_a_steady_season_and_growth_are_forecast_exactly(spark):
    rows = [
        dict(
            mcc_id=size, date=date(2020 + year, month, 9), amount=size * month * 2**year
        )
        for size in (1, 7)
        for year in range(3)
        for month in range(1, 13)
    ]
    odd = [
        dict(mcc_id=1, amount=5),
        dict(mcc_id=9, date=date(2022, 12, 1)),
        dict(amount=5),
    ]
    facts = table(
        spark, schemas.FACTS, (row | dict(is_refund=False) for row in rows + odd)
    )
    result = forecast.backtest_category_revenue(facts).collect()
    assert len(result) == 6
    assert all(
        row.forecast_revenue == pytest.approx(float(row.actual_revenue))
        for row in result
    )


def test_the_forecast_beats_the_yearly_mean_and_ignores_the_held_out_months(larger):
    result = forecast.backtest_category_revenue(larger.facts())
    errors = (
        F.sum(F.abs(col("actual_revenue") - col(name))) for name in result.columns[3:]
    )
    baseline_error, forecast_error = result.agg(*errors).first()
    assert forecast_error <= 0.9 * baseline_error

    amount = when(col("date") < date(2023, 10, 1), col("amount"))
    altered = forecast.backtest_category_revenue(
        larger.facts().withColumn("amount", amount)
    )
    assert_same_rows(
        *(rows.drop("actual_revenue").collect() for rows in (altered, result))
    )


def test_recommendations_beat_the_most_popular_merchants(spark, larger_dir):
    visits = f"""
        SELECT DISTINCT year(date) = 2023, user_id, merchant_id FROM ({CUSTOMER_PURCHASES})
        WHERE merchant_id IS NOT NULL
    """
    pairs = defaultdict(set)
    for is_held_out, *pair in sql_rows(visits, larger_dir):
        pairs[is_held_out].add(tuple(pair))
    history, held_out = pairs[False], pairs[True]
    customers = Counter(merchant for _, merchant in history)
    popular = sorted(customers, key=lambda merchant: (-customers[merchant], merchant))
    baseline = {
        (user, merchant)
        for user in {user for user, _ in history}
        for merchant in [other for other in popular if (user, other) not in history][
            :10
        ]
    }

    result = queries.merchant_recommendations(spark, larger_dir).drop("place").collect()
    suggested = set(map(tuple, result))
    assert len(suggested) == len(result) and not suggested & history
    assert len(suggested & held_out) > len(baseline & held_out)


def test_recommendations_equal_those_from_scoring_every_merchant(
    scattered, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAGE", 4)
    rng = random.Random(6)
    towns = {user: ("A", "B", None)[user % 3] for user in range(32)}
    used = {(user, int(rng.expovariate(0.1))) for user in towns for _ in range(4)}
    used |= {(0, merchant) for _, merchant in used if merchant > 1}
    overall = Counter(merchant for _, merchant in used)
    local = Counter((towns[user], merchant) for user, merchant in used if towns[user])

    def best(user):
        def score(merchant):
            prior = overall[merchant] * recommendations.PRIOR_CUSTOMERS / len(towns)
            return local[towns[user], merchant] + prior

        unused = (merchant for merchant in overall if (user, merchant) not in used)
        return sorted(unused, key=lambda merchant: (-score(merchant), merchant))[:5]

    visits = create_small_df(
        scattered,
        [(user, merchant, towns[user], 1) for user, merchant in used],
        "user_id long, merchant_id long, town string, purchases long",
    )
    expected = [
        (user, *entry) for user in towns for entry in enumerate(best(user), start=1)
    ]
    assert_same_rows(recommendations.recommend_merchants(visits, 5).collect(), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_the_regression_equals_a_direct_fit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    observations = np.array(sql_rows(sql.SPEND_OBSERVATIONS, folder), dtype=float)
    terms = observations[:, :-1]
    outcome = observations[:, -1]
    coefficients = np.linalg.lstsq(terms, outcome)[0]
    r_squared = 1 - np.var(outcome - terms @ coefficients) / np.var(outcome)
    result = queries.spend_regression(spark, folder).drop("term").collect()
    assert result == [
        pytest.approx((value, len(terms), r_squared)) for value in coefficients
    ]


@pytest.mark.parametrize("rows", [0, 2, 50])
def test_a_regression_without_a_unique_fit_gives_nulls(spark, rows):
    x = col("id")
    fit = fit_least_squares(spark.range(rows), {"a": x / 7, "b": x / 3 + 1}, sqrt(x))
    assert fit.collect() == [
        (term, None, rows, None) for term in ("intercept", "a", "b")
    ]


def test_constant_columns_are_recognised_despite_rounding(spark):
    rows = spark.range(100, numPartitions=9).where("id > 30")
    x = col("id")
    constant = log(x * 0 + 59_696)
    assert (
        fit_least_squares(rows, {"a": x, "b": constant}, sqrt(x)).first().coefficient
        is None
    )
    assert fit_least_squares(rows, {"a": x}, constant).first().r_squared is None


def rank_by_anomaly_score(spark, rows):
    scores = anomalies.compute_anomaly_scores(
        table(spark, schemas.TIMED_TRANSACTIONS, rows),
        *(table(spark, spec, []) for spec in (schemas.DIM_CARDS, schemas.DIM_USERS)),
    )
    return scores.orderBy(desc("anomaly_score")).collect()


def test_usual_values_in_a_new_combination_and_a_new_state_stand_out(spark):
    def purchase(client, amount, state, hour):
        row = dict(
            client_id=client, amount=amount, merchant_state=state, is_refund=False
        )
        return row | dict(occurred_at=datetime(2022, 1, 1, hour))

    habits = [
        purchase(1, 5, "NY", 8),
        purchase(1, 900, "CA", 20),
        purchase(2, 5, "MA", 8),
    ]
    new = [purchase(2, 5, "NV", 8), purchase(1, 900, "CA", 8), purchase(1, 5, "NY", 20)]
    scores = rank_by_anomaly_score(spark, new + habits * 50)
    reasons = {row.src_order: row.main_reason for row in scores[:3]}
    assert reasons == {1: "place", 2: "amount", 3: "hour"}
    assert (
        scores[1].anomaly_score > 5
        and scores[2].anomaly_score > 2 * scores[3].anomaly_score
    )


def test_anomaly_scores_rank_reviewed_fraud_above_other_purchases(spark, largest_dir):
    labels = fraud.build_fraud_labels(
        Layers(spark, largest_dir).raw(schemas.FRAUD_REVIEWS)
    ).dropna()
    scores = queries.transaction_anomaly_scores(spark, largest_dir).join(labels, "id")
    reviewed = scores.select("label", "anomaly_score").toPandas()
    assert area_under_roc(reviewed.label, reviewed.anomaly_score) > 0.76


def test_a_purchase_unlike_the_others_gets_the_highest_anomaly_score(spark):
    usual = dict(client_id=1, amount=20, mcc=5300, merchant_state="NY", is_refund=False)
    usual |= dict(occurred_at=datetime(2022, 1, 1, 12), use_chip="Chip")
    nightly = usual | dict(occurred_at=datetime(2022, 1, 1, 3))
    rows = [
        nightly | dict(amount=900),
        nightly,
        *[usual] * 50,
        *[nightly | dict(client_id=2)] * 50,
    ]
    first, second, *others = rank_by_anomaly_score(spark, rows)
    assert (first.src_order, second.src_order, second.main_reason) == (1, 2, "hour")
    assert all(row.anomaly_score <= 0 for row in others)


def test_anomaly_scores_equal_those_computed_row_by_row(scattered, awkward_dir):
    aspects = f"""
        SELECT src_order, client_id, floor(log2(amount + 1)), hour(occurred_at) // 3,
            coalesce(merchant_state, merchant_country), use_chip, mcc
        FROM ({TIMESTAMPED_TRANSACTIONS}) WHERE NOT is_refund AND client_id IS NOT NULL
    """
    purchases = pd.DataFrame(sql_rows(aspects, awkward_dir)).set_index(0)
    expected = pd.Series(0.0, purchases.index)
    prior = anomalies.PRIOR_PURCHASES
    aspects, chances = purchases.columns[1:], {}
    for term in (*zip(aspects), *combinations(aspects, 2)):
        known = purchases.dropna(subset=list(term))
        alike = known.groupby([1, *term])[1].transform("size") - 1
        others = known.groupby(1)[1].transform("size") - 1
        if len(term) == 1:
            share = known.groupby(*term)[1].transform("size") / len(known)
            chance = chances[term[0]] = (alike + prior * share) / (others + prior)
        else:
            ratio = (alike + 1) / (others * chances[term[0]] * chances[term[1]] + 1)
            chance = ratio**anomalies.PAIR_WEIGHT
        bits = -np.log2(chance[known.index])
        if term == (2,):
            sizes = known.groupby(1)[2]
            spread = np.hypot(sizes.transform("std", ddof=0), anomalies.MIN_SPREAD)
            height = (known[2] - sizes.transform("mean")) / spread
            bits += np.log2(1 + np.exp(height * np.pi / np.sqrt(3)))
        expected[known.index] += bits - bits.groupby(known[1]).transform("mean")

    scores = queries.transaction_anomaly_scores(scattered, awkward_dir)
    found = dict(scores.select(schemas.SRC_ORDER, "anomaly_score").collect())
    assert found == pytest.approx(expected.to_dict(), abs=1e-6)


def test_clients_too_large_for_a_task_or_a_batch_get_the_same_anomaly_scores(
    spark, monkeypatch
):
    rng = random.Random(2)
    session = spark.newSession()
    choices = dict(
        client_id=[1, 1, 1, 2, 3], amount=[None, 5, 90, 900], mcc=[None, 1, 2]
    )
    choices |= dict(
        merchant_state=[None, "NY", "CA"], use_chip=["Chip", ""], is_refund=[False]
    )
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(300)
    ]
    expected = rank_by_anomaly_score(session, rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(anomalies, "PURCHASES_PER_TASK", 100)
    assert_same_rows(rank_by_anomaly_score(session, rows), expected)


def test_anomaly_scoring_makes_no_row_per_purchase_and_term(spark, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, anomalies)
    rank_by_anomaly_score(spark, [dict(client_id=1, amount=5, is_refund=False)])
    assert plans and not any("Generate" in plan for plan in plans)

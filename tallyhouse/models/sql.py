"""DuckDB SQL for the rows each model covers and the values that don't depend on training."""

from tallyhouse.analytics.sql import CUSTOMER_PURCHASES
from tallyhouse.cleaning.sql import CLEAN_TRANSACTIONS, TIMESTAMPED_TRANSACTIONS
from tallyhouse.functions.sql import over, to_key, total_or_zero
from tallyhouse.marts.sql import CUSTOMER_FACTS, CUSTOMER_LTV
from tallyhouse.star.sql import DIM_CARDS, DIM_USERS, PURCHASES

HELD_OUT_LABELS = over(
    """
    SELECT src_order, id, label FROM purchases LEFT JOIN labels USING (id)
    QUALIFY year(date) = max(year(date)) OVER ()
    """,
    purchases=f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE NOT is_refund",
    labels=f"""
    SELECT id, bool_or(is_fraud) AS label
    FROM (SELECT {to_key("transaction_id")} AS id, is_fraud FROM fraud_reviews) GROUP BY id
    """,
)

CHURN_OUTCOMES = f"""
    SELECT user_id, (cutoff - max(date) FILTER (date <= cutoff))::INT AS recency_days,
        max(date) <= cutoff AS churned
    FROM (SELECT *, max(date) OVER () - 180 AS cutoff FROM ({CUSTOMER_PURCHASES}))
    GROUP BY user_id, cutoff HAVING min(date) <= cutoff
"""

BUYING_HABITS = f"""
    SELECT user_id, ln(count(*)) AS log_count, ln(1 + avg(amount)) AS log_ticket,
        count(*) FILTER (use_chip = 'Online') / count(*) AS online_share
    FROM ({CUSTOMER_FACTS}) WHERE amount >= 0 GROUP BY user_id
"""

HELD_OUT_REVENUE = over(
    f"""
    SELECT mcc_id, (origin + to_months(ahead::INT))::DATE AS month_start,
        {total_or_zero("amount", "age = ahead")} AS actual_revenue,
        {total_or_zero("amount", "age BETWEEN -12 AND -1")} / 12 AS baseline_revenue
    FROM (SELECT *, date_diff('month', origin, date) AS age, unnest(range(3)) AS ahead FROM dated)
    GROUP BY mcc_id, month_start HAVING min(age) < 0
    """,
    dated=f"""
    SELECT *, date_trunc('month', max(date) OVER ()) - INTERVAL 2 MONTHS AS origin
    FROM ({PURCHASES}) WHERE date IS NOT NULL AND mcc_id IS NOT NULL
    """,
)

RECOMMENDATION_PLACES = over(
    """
    SELECT user_id, unnest(generate_series(1, least(10, unused)))::INT AS place
    FROM (
        SELECT user_id,
            (SELECT count(DISTINCT merchant_id) FROM history) - count(DISTINCT merchant_id)
                AS unused
        FROM history GROUP BY user_id
    )
    """,
    history=f"""
    SELECT * FROM ({CUSTOMER_PURCHASES}) WHERE merchant_id IS NOT NULL
    QUALIFY year(date) < max(year(date)) OVER ()
    """,
)

SCORED_PURCHASES = f"""
    SELECT src_order, id, client_id, card_id, occurred_at, amount,
        client_id IN (SELECT id FROM ({DIM_USERS})) AS known_customer,
        card_id IN (SELECT id FROM ({DIM_CARDS}) WHERE card_on_dark_web = 'Yes') IS TRUE
            AS compromised_card
    FROM ({TIMESTAMPED_TRANSACTIONS}) WHERE NOT is_refund AND client_id IS NOT NULL
"""

SPEND_OBSERVATIONS = f"""
    SELECT 1 AS intercept, ln(yearly_income) AS log_income, credit_score / 100 AS credit_score,
        total_debt / yearly_income AS debt_ratio, num_credit_cards, ln(average) AS outcome
    FROM ({DIM_USERS})
        JOIN (SELECT user_key, avg_transaction_value AS average FROM ({CUSTOMER_LTV}))
        USING (user_key)
    WHERE average > 0 AND yearly_income > 0
        AND credit_score + total_debt + num_credit_cards IS NOT NULL
"""

"""DuckDB SQL equivalents of the marts, computed from the raw tables."""

from tallyhouse.cleaning.sql import CLEAN_TRANSACTIONS
from tallyhouse.functions.sql import mean, over, percent, total, total_or_zero
from tallyhouse.star.sql import (
    DIM_CARDS,
    DIM_MERCHANT,
    DIM_USERS,
    FACTS_TABLE,
    PURCHASES,
)

_SALES = f"""
    count(*) AS total_transactions, {total("amount")} AS total_revenue,
    {mean("amount")} AS avg_transaction_value
"""
_PERIOD = "year(date)::INT AS year, month(date)::INT AS month"

MERCHANT_FACTS = over(
    """
    SELECT facts.*, description AS mcc_description, county, state, country
    FROM facts JOIN merchants ON merchant_id = merchants.id
    """,
    facts=FACTS_TABLE,
    merchants=DIM_MERCHANT,
)

CUSTOMER_FACTS = over(
    """
    SELECT facts.*, customers.* RENAME (id AS user_id)
    FROM facts JOIN customers ON client_id = customers.id
    """,
    facts=FACTS_TABLE,
    customers=DIM_USERS,
)

MONTHLY_REVENUE = f"""
    SELECT {_PERIOD}, monthname(date) AS month_name, count(*) AS total_transactions,
        {total("amount")} AS total_revenue, 0::BIGINT AS total_refunds,
        0::DECIMAL(28,2) AS refund_amount
    FROM ({PURCHASES}) GROUP BY ALL
"""

FINANCE_REFUND_RATE = f"""
    SELECT *, {percent("refund_count", "total_transactions")} AS refund_rate
    FROM (
        SELECT {_PERIOD}, monthname(date) AS month_name, count(*) AS total_transactions,
            count(*) FILTER (is_refund) AS refund_count
        FROM ({FACTS_TABLE}) GROUP BY ALL
    )
"""

FINANCE_REVENUE_BY_STATE = f"""
    SELECT state, country, {_SALES}
    FROM ({MERCHANT_FACTS}) WHERE NOT is_refund AND state IS NOT NULL GROUP BY ALL
"""

FINANCE_REVENUE_BY_CATEGORY = f"""
    SELECT merchant_id AS category_id, mcc_description, {_SALES},
        count(*) FILTER (is_refund) AS refund_count
    FROM ({MERCHANT_FACTS}) WHERE mcc_description IS NOT NULL GROUP BY ALL
"""

CUSTOMER_LTV = f"""
    SELECT user_key, user_id, gender, employment_status, education_level, credit_score,
        yearly_income, count(*) AS total_transactions,
        {total("if(is_refund, 0, amount)")} AS lifetime_spend,
        {total_or_zero("amount", "is_refund")} AS total_refunded,
        {mean("if(is_refund, NULL, amount)")} AS avg_transaction_value,
        min(date) AS first_transaction_date, max(date) AS last_transaction_date
    FROM ({CUSTOMER_FACTS}) GROUP BY ALL
"""

CUSTOMER_CHANNEL_BEHAVIOUR = f"""
    SELECT *, {percent("transaction_count", "sum(transaction_count) OVER (PARTITION BY user_id)")}
        AS channel_pct
    FROM (
        SELECT user_key, user_id, use_chip AS channel, count(*) AS transaction_count,
            {total("amount")} AS total_spend, {mean("amount")} AS avg_spend
        FROM ({CUSTOMER_FACTS}) WHERE NOT is_refund GROUP BY ALL
    )
"""

CUSTOMER_ACTIVE_CARDS = over(
    """
    SELECT user_key, customers.id AS user_id, num_credit_cards AS reported_num_cards,
        count(*) AS cards_with_transactions,
        count(*) FILTER (card_on_dark_web = 'No') AS safe_cards,
        count(*) FILTER (card_on_dark_web = 'Yes') AS compromised_cards
    FROM cards JOIN customers ON client_id = customers.id
    WHERE cards.id IN (SELECT card_id FROM facts) GROUP BY ALL
    """,
    facts=FACTS_TABLE,
    cards=DIM_CARDS,
    customers=DIM_USERS,
)

CUSTOMER_SUSPICIOUS_TRANSACTIONS = over(
    """
    SELECT transaction_key, purchases.client_id, card_id, merchant_id, date, amount,
        card_on_dark_web, avg_amount, stdev_amount,
        (amount - avg_amount > 2 * stdev_amount IS TRUE)::INT AS is_amount_outlier,
        (card_on_dark_web = 'Yes' IS TRUE)::INT AS is_card_compromised,
        is_amount_outlier + is_card_compromised AS risk_score
    FROM purchases JOIN habits USING (client_id) JOIN cards ON card_id = cards.id
    """,
    purchases=PURCHASES,
    cards=DIM_CARDS,
    habits=f"""
    SELECT client_id, {mean("amount")} AS avg_amount, stddev_samp(amount) AS stdev_amount
    FROM purchases GROUP BY ALL
    """,
)

MERCHANT_VOLUME = f"""
    SELECT merchant_id, county, state, country, mcc_description, {_SALES},
        count(*) FILTER (is_refund) AS refund_count, count(DISTINCT client_id) AS unique_customers
    FROM ({MERCHANT_FACTS}) GROUP BY ALL
"""

MERCHANT_INDUSTRY_GROWTH = f"""
    SELECT *,
        lag(monthly_revenue) OVER (PARTITION BY category_id ORDER BY year NULLS FIRST, month)
            AS prev_month_revenue,
        {percent("monthly_revenue - prev_month_revenue", "prev_month_revenue", 28)}
            AS mom_growth_pct
    FROM (
        SELECT merchant_id AS category_id, mcc_description, {_PERIOD},
            {total("amount")} AS monthly_revenue, count(*) AS monthly_transactions
        FROM ({MERCHANT_FACTS}) WHERE NOT is_refund AND mcc_description IS NOT NULL GROUP BY ALL
    )
"""

MERCHANT_ERROR_RATES = f"""
    SELECT merchant_id, county, state, mcc_description, count(*) AS total_transactions,
        count(errors) AS error_count, {percent("count(errors)", "count(*)")} AS error_rate_pct
    FROM ({MERCHANT_FACTS}) JOIN (SELECT id, errors FROM ({CLEAN_TRANSACTIONS})) USING (id)
    GROUP BY ALL
"""

MERCHANT_GEO_REVENUE = f"""
    SELECT *, {percent("total_revenue", "sum(total_revenue) OVER ()", 7, 4)} AS pct_of_total_revenue
    FROM (
        SELECT country, state, county, count(DISTINCT merchant_id) AS merchant_count, {_SALES}
        FROM ({MERCHANT_FACTS}) WHERE NOT is_refund AND country IS NOT NULL GROUP BY ALL
    )
"""

MARTS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "finance_refund_rate": FINANCE_REFUND_RATE,
    "finance_revenue_by_state": FINANCE_REVENUE_BY_STATE,
    "finance_revenue_by_category": FINANCE_REVENUE_BY_CATEGORY,
    "customer_ltv": CUSTOMER_LTV,
    "customer_channel_behaviour": CUSTOMER_CHANNEL_BEHAVIOUR,
    "customer_active_cards": CUSTOMER_ACTIVE_CARDS,
    "customer_suspicious_transactions": CUSTOMER_SUSPICIOUS_TRANSACTIONS,
    "merchant_volume": MERCHANT_VOLUME,
    "merchant_industry_growth": MERCHANT_INDUSTRY_GROWTH,
    "merchant_error_rates": MERCHANT_ERROR_RATES,
    "merchant_geo_revenue": MERCHANT_GEO_REVENUE,
}

"""Expected live table contents once a stream has caught up, as DuckDB SQL over the raw tables."""

from tallyhouse.cleaning.sql import CLEAN_TRANSACTIONS, TIMESTAMPED_TRANSACTIONS
from tallyhouse.functions.sql import over, percent, total_or_zero
from tallyhouse.star.sql import DIM_CARDS

DAILY_REVENUE = f"""
    SELECT date, use_chip AS channel, count(*) AS total_transactions,
        count(*) FILTER (is_refund) AS refund_count,
        {total_or_zero("amount", "NOT is_refund")} AS gross_revenue,
        {total_or_zero("amount", "is_refund")} AS refund_amount,
        {percent("refund_count", "total_transactions")} AS refund_rate
    FROM ({CLEAN_TRANSACTIONS}) GROUP BY date, use_chip
"""

MERCHANT_ERROR_WINDOWS = f"""
    SELECT merchant_id, window_start, count(*) AS total_transactions, count(errors) AS error_count,
        {percent("count(errors)", "count(*)")} AS error_rate_pct
    FROM (SELECT *, date - unnest(range(7))::INT AS window_start FROM ({CLEAN_TRANSACTIONS}))
    WHERE merchant_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(errors) > 0
"""

CARD_SESSIONS = over(
    f"""
    SELECT card_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
        count(*) AS purchase_count, {total_or_zero("amount")} AS total_amount
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY card_id ORDER BY occurred_at) AS session
        FROM purchases
    )
    GROUP BY card_id, session
    """,
    purchases=f"""
    SELECT *, if(occurred_at - lag(occurred_at) OVER (PARTITION BY card_id ORDER BY occurred_at)
        <= INTERVAL 1800 SECONDS, 0, 1) AS opens
    FROM ({TIMESTAMPED_TRANSACTIONS})
    WHERE NOT is_refund AND card_id IS NOT NULL AND occurred_at IS NOT NULL
    """,
)

SUSPICIOUS_ALERTS = over(
    """
    SELECT purchases.*, (card_on_dark_web = 'Yes' IS TRUE)::INT AS is_card_compromised,
        is_amount_outlier + is_card_compromised AS risk_score
    FROM purchases JOIN cards ON card_id = cards.id WHERE risk_score > 0
    """,
    cards=DIM_CARDS,
    purchases=f"""
    SELECT src_order, id, client_id, card_id, date, amount,
        count(amount) OVER history AS history_count,
        (amount > avg(amount) OVER history + 2 * stddev_samp(amount) OVER history IS TRUE)::INT
            AS is_amount_outlier
    FROM ({CLEAN_TRANSACTIONS}) WHERE NOT is_refund AND client_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY client_id ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """,
)

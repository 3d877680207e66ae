"""DuckDB reference queries over the raw tables for the exact analytical reports."""

from tallyhouse.cleaning.sql import CLEAN_TRANSACTIONS
from tallyhouse.functions.sql import over, percent, ratio, strip, total_or_zero
from tallyhouse.marts import sql as marts
from tallyhouse.star.sql import (
    CATEGORY_NAMES,
    DIM_CARDS,
    DIM_USERS,
    FACTS_TABLE,
    PURCHASES,
)

CUSTOMER_PURCHASES = f"""
    SELECT * FROM ({marts.CUSTOMER_FACTS}) WHERE NOT is_refund AND date IS NOT NULL
"""

MONTHLY_NET_REVENUE = over(
    f"""
    SELECT now.*,
        sum(now.net_revenue) OVER (PARTITION BY now.year ORDER BY now.month)::DECIMAL(28,2)
            AS ytd_net_revenue,
        {percent("now.net_revenue - ago.net_revenue", "ago.net_revenue", 28)} AS yoy_growth_pct
    FROM months now LEFT JOIN months ago
        ON ago.year = now.year - 1 AND ago.month = now.month AND ago.net_revenue > 0
    """,
    months=f"""
    SELECT year(date)::INT AS year, month(date)::INT AS month,
        {total_or_zero("amount", "NOT is_refund")} AS gross_revenue,
        count(*) FILTER (is_refund) AS refund_count,
        {total_or_zero("amount", "is_refund")} AS refund_amount,
        {total_or_zero("amount")} AS net_revenue
    FROM ({FACTS_TABLE}) WHERE date IS NOT NULL GROUP BY ALL
    """,
)

MERCHANT_ROLLING_REVENUE = f"""
    SELECT *, sum(day_transactions) OVER recent::BIGINT AS transactions_30d,
        sum(day_revenue) OVER recent::DECIMAL(28,2) AS revenue_30d,
        sum(day_revenue) OVER (PARTITION BY merchant_id ORDER BY date)::DECIMAL(28,2)
            AS revenue_to_date
    FROM (
        SELECT merchant_id, date, count(*) AS day_transactions,
            {total_or_zero("amount")} AS day_revenue
        FROM ({FACTS_TABLE}) WHERE merchant_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
    )
    WINDOW recent AS (PARTITION BY merchant_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""

GEO_REVENUE_ROLLUP = f"""
    SELECT ['county', 'state', 'country', 'total'][bit_count(grouping(country, state, county)) + 1]
            AS geo_level,
        country, state, county, count(*) AS total_transactions,
        {total_or_zero("amount")} AS total_revenue, count(DISTINCT client_id) AS customer_count
    FROM (
        SELECT merchant_country AS country, merchant_state AS state, merchant_county AS county, *
        FROM ({CLEAN_TRANSACTIONS}) WHERE NOT is_refund
    )
    GROUP BY ROLLUP (country, state, county) HAVING count(*) > 0
"""

ERROR_TYPE_BREAKDOWN = over(
    f"""
    SELECT channel, error_type, count(*) AS error_count, channel_transactions,
        {percent("count(*)", "channel_transactions", 7, 4)} AS error_rate_pct,
        {total_or_zero("amount")} AS affected_amount
    FROM (SELECT DISTINCT * EXCLUDE (piece), {strip("piece")} AS error_type FROM pieces)
    WHERE error_type <> '' GROUP BY channel, error_type, channel_transactions
    """,
    pieces=f"""
    SELECT src_order, amount, use_chip AS channel, unnest(string_split(errors, ',')) AS piece,
        count(*) OVER (PARTITION BY use_chip) AS channel_transactions
    FROM ({CLEAN_TRANSACTIONS})
    """,
)

CATEGORY_REVENUE = over(
    f"""
    SELECT mcc_id, mcc_description, count(*) AS total_transactions,
        count(*) FILTER (is_refund) AS refund_count, count(DISTINCT merchant_id) AS merchant_count,
        count(DISTINCT client_id) AS customer_count, {total_or_zero("amount")} AS net_revenue,
        (list(amount ORDER BY amount) FILTER (amount >= 0))[
            (count(*) FILTER (amount >= 0) + 1) // 2] AS median_purchase
    FROM facts LEFT JOIN categories USING (mcc_id) GROUP BY ALL
    """,
    facts=FACTS_TABLE,
    categories=CATEGORY_NAMES,
)

CATEGORY_GROWTH = over(
    """
    SELECT *, CASE WHEN growth_pct IS NOT NULL
        THEN rank() OVER (PARTITION BY month_start ORDER BY growth_pct DESC NULLS LAST)
    END::INT AS growth_rank
    FROM compared
    """,
    purchases=f"""
    SELECT mcc_id, date_trunc('month', date)::DATE AS month_start, amount
    FROM ({PURCHASES}) WHERE date IS NOT NULL AND mcc_id IS NOT NULL
    """,
    calendar="""
    SELECT mcc_id, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM purchases), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM purchases GROUP BY mcc_id
    """,
    compared=f"""
    SELECT *, lag(revenue) OVER (PARTITION BY mcc_id ORDER BY month_start) AS prev_revenue,
        {percent("revenue - prev_revenue", "prev_revenue", 28)} AS growth_pct
    FROM (
        SELECT mcc_id, mcc_description, month_start, {total_or_zero("amount")} AS revenue
        FROM calendar LEFT JOIN purchases USING (mcc_id, month_start)
            LEFT JOIN ({CATEGORY_NAMES}) USING (mcc_id)
        GROUP BY ALL
    )
    """,
)

TOP_MERCHANTS_PER_CATEGORY = over(
    """
    SELECT mcc_description, row_number() OVER (
            PARTITION BY mcc_description ORDER BY total_revenue DESC, merchant_id
        )::INT AS place,
        merchant_id, total_revenue, total_transactions, unique_customers, error_rate_pct,
        sum(total_revenue) OVER (PARTITION BY mcc_description)::DECIMAL(28,2) AS category_revenue
    FROM volumes JOIN (SELECT merchant_id, error_rate_pct FROM error_rates) USING (merchant_id)
    WHERE mcc_description IS NOT NULL AND total_revenue IS NOT NULL QUALIFY place <= 10
    """,
    volumes=marts.MERCHANT_VOLUME,
    error_rates=marts.MERCHANT_ERROR_RATES,
)

CATEGORY_AFFINITY = over(
    """
    SELECT a.mcc_id AS mcc_a, b.mcc_id AS mcc_b, count(*) AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b,
        count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.basket = b.basket AND a.mcc_id < b.mcc_id
    GROUP BY a.mcc_id, b.mcc_id, a.baskets, b.baskets
    """,
    items=f"""
    SELECT *, count(*) OVER (PARTITION BY mcc_id) AS baskets
    FROM (
        SELECT DISTINCT client_id || strftime(date, '/%Y/%m') AS basket, mcc_id FROM ({PURCHASES})
        WHERE basket IS NOT NULL AND mcc_id IS NOT NULL
    )
    """,
)

CUSTOMER_OVERVIEW = over(
    """
    SELECT user_key, id AS user_id, coalesce(total_transactions, 0) AS total_transactions,
        coalesce(lifetime_spend, 0) AS lifetime_spend,
        coalesce(total_refunded, 0) AS total_refunded, last_transaction_date,
        coalesce(cards_with_transactions, 0) AS cards_with_transactions,
        coalesce(compromised_cards, 0) AS compromised_cards,
        (
            SELECT first(channel ORDER BY transaction_count DESC, channel) FROM channels
            WHERE channels.user_id = id AND channel IS NOT NULL
        ) AS main_channel,
        (SELECT count(*) FROM scored WHERE client_id = id AND risk_score >= 1) AS flagged_purchases
    FROM everybody LEFT JOIN lifetime USING (user_key) LEFT JOIN active USING (user_key)
    """,
    everybody=DIM_USERS,
    lifetime=marts.CUSTOMER_LTV,
    active=marts.CUSTOMER_ACTIVE_CARDS,
    channels=marts.CUSTOMER_CHANNEL_BEHAVIOUR,
    scored=marts.CUSTOMER_SUSPICIOUS_TRANSACTIONS,
)

CUSTOMER_SEGMENT_CUBE = f"""
    SELECT grouping(gender, employment_status, education_level)::INT AS rolled_up,
        gender, employment_status, education_level, count(*) AS customer_count,
        {total_or_zero("lifetime_spend")} AS total_spend,
        {total_or_zero("total_refunded")} AS total_refunded,
        {ratio("total_spend", "customer_count", 28, 2)} AS avg_lifetime_spend
    FROM ({marts.CUSTOMER_LTV})
    GROUP BY CUBE (gender, employment_status, education_level) HAVING count(*) > 0
"""

CUSTOMER_RFM_SCORES = over(
    """
    SELECT * EXCLUDE (everybody),
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everybody)::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everybody)::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // everybody)::INT AS m_score
    FROM (SELECT *, count(*) OVER () AS everybody FROM buyers)
    """,
    buyers=f"""
    SELECT user_id, (max(max(date)) OVER () - max(date))::INT AS recency_days,
        count(*) AS frequency, {total_or_zero("amount")} AS monetary
    FROM ({CUSTOMER_PURCHASES}) GROUP BY user_id
    """,
)

CUSTOMER_COHORT_RETENTION = over(
    f"""
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
        count(DISTINCT user_id) AS active_customers,
        {percent("active_customers", "cohort_size")} AS retention_pct,
        {total_or_zero("amount")} AS revenue
    FROM (
        SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM purchases
    )
    GROUP BY cohort_month, months_since, cohort_size
    """,
    purchases=f"""
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ({CUSTOMER_PURCHASES})
    """,
)

ISSUER_EXPOSURE = over(
    f"""
    SELECT issuer_bank_name, issuer_risk_rating, count(*) AS card_count,
        count(*) FILTER (unused) AS unused_cards,
        count(*) FILTER (compromised) AS compromised_cards,
        {total_or_zero("credit_limit")} AS total_limit,
        {total_or_zero("credit_limit", "compromised")} AS compromised_limit,
        {total_or_zero("spend")} AS total_spend,
        {total_or_zero("spend", "compromised")} AS compromised_spend
    FROM (
        SELECT *, card_on_dark_web = 'Yes' AS compromised,
            NOT EXISTS (FROM facts WHERE card_id = cards.id) AS unused,
            (SELECT sum(amount) FROM facts WHERE card_id = cards.id AND NOT is_refund) AS spend
        FROM cards
    )
    GROUP BY ALL
    """,
    facts=FACTS_TABLE,
    cards=DIM_CARDS,
)

CARD_MONTHLY_UTILIZATION = over(
    f"""
    SELECT months.*, {percent("net_spend", "credit_limit", 28)} AS utilization_pct,
        coalesce(months_over_limit, 0)::INT AS months_over_limit
    FROM months LEFT JOIN (
        SELECT card_id, month_start,
            row_number() OVER (PARTITION BY card_id, run ORDER BY month_start) AS months_over_limit
        FROM runs
    ) USING (card_id, month_start)
    """,
    months=f"""
    SELECT card_id, date_trunc('month', date)::DATE AS month_start, credit_limit,
        {total_or_zero("amount")} AS net_spend
    FROM ({FACTS_TABLE}) JOIN ({DIM_CARDS}) cards ON card_id = cards.id
    WHERE date IS NOT NULL AND card_type = 'Credit' AND credit_limit > 0 GROUP BY ALL
    """,
    runs="""
    SELECT card_id, month_start, 12 * year(month_start) + month(month_start)
        - row_number() OVER (PARTITION BY card_id ORDER BY month_start) AS run
    FROM months WHERE net_spend > credit_limit
    """,
)

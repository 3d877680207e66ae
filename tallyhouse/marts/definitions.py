"""Spark SQL view definitions for the twelve marts, resolved at query time.

A view created from a DataFrame is bound to the files present at creation and is dropped when the
application ends. These statements return the same rows. `{facts}`, `{customers}`, `{cards}`,
`{merchants}` and `{transactions}` are placeholders for the stored tables.
"""

from decimal import Decimal

from pyspark.sql.types import DecimalType

from tallyhouse.marts.customer import LTV_ATTRIBUTES, OUTLIER_DEVIATIONS
from tallyhouse.operators.joins import NUM_SALT_BUCKETS
from tallyhouse.schemas import HIGH_PRECISION_PERCENT, MEAN, PERCENT, TOTAL

# Number of most frequent (client, card) keys to salt, and purchases per salt bucket.
_BUSIEST, _PURCHASES_PER_SALT = 1000, 32


def _cast(expr: str, data_type: DecimalType = TOTAL) -> str:
    return f"CAST({expr} AS {data_type.simpleString()})"


def _truncating_divide(numerator: str, denominator: str, scale: int) -> str:
    """Build a division truncated to `scale` decimal places, so only the final cast rounds."""
    dividend = _cast(numerator)
    divisor = _cast(denominator)
    step = f"{divisor} * {Decimal(1).scaleb(-scale):f}"
    return _cast(
        f"try_divide({dividend} - try_mod({dividend}, {step}), {divisor})",
        DecimalType(34, 7),
    )


def _mean(total: str, count: str) -> str:
    return _cast(_truncating_divide(total, count, MEAN.scale + 1), MEAN)


def _percent(numerator: str, denominator: str, data_type: DecimalType = PERCENT) -> str:
    return _cast(
        f"{_truncating_divide(numerator, denominator, data_type.scale + 3)} * 100",
        data_type,
    )


def _gross_sales_sql(location_cols: str, known: str) -> str:
    return f"""
        SELECT {location_cols}, count(*) AS merchant_count, sum(purchases) AS total_transactions,
            {_cast("sum(revenue)")} AS total_revenue,
            {_mean("sum(revenue)", "sum(priced)")} AS avg_transaction_value
        FROM (
            SELECT merchant_id, count(*) AS purchases, count(amount) AS priced,
                sum(amount) AS revenue
            FROM {{facts}} WHERE NOT is_refund GROUP BY merchant_id
        ) JOIN {{merchants}} ON merchant_id = id
        WHERE {known} IS NOT NULL GROUP BY {location_cols}
    """


_MONTH = "year(date) AS year, month(date) AS month"
_MONTH_NAME = "date_format(make_date(2000, month, 1), 'MMMM') AS month_name"
_NET_SALES = """
    count(*) AS total_transactions, sum(amount) AS total_revenue,
    avg(amount) AS avg_transaction_value, count_if(is_refund) AS refund_count
"""

MART_VIEWS = {
    "monthly_revenue": f"""
        SELECT year, month, {_MONTH_NAME}, total_transactions, total_revenue, 0L AS total_refunds,
            {_cast("0")} AS refund_amount
        FROM (
            SELECT {_MONTH}, count(*) AS total_transactions, sum(amount) AS total_revenue
            FROM {{facts}} WHERE NOT is_refund GROUP BY ALL
        )
    """,
    "finance_refund_rate": f"""
        SELECT year, month, {_MONTH_NAME}, total_transactions, refund_count,
            {_percent("refund_count", "total_transactions")} AS refund_rate
        FROM (
            SELECT {_MONTH}, count(*) AS total_transactions, count_if(is_refund) AS refund_count
            FROM {{facts}} GROUP BY ALL
        )
    """,
    "finance_revenue_by_state": f"""
        SELECT * EXCEPT (merchant_count) FROM ({_gross_sales_sql("state, country", known="state")})
    """,
    "finance_revenue_by_category": f"""
        SELECT id AS category_id, description AS mcc_description, sales.* EXCEPT (merchant_id)
        FROM (SELECT merchant_id, {_NET_SALES} FROM {{facts}} GROUP BY ALL) sales
            JOIN {{merchants}} ON merchant_id = id
        WHERE description IS NOT NULL
    """,
    "customer_ltv": f"""
        SELECT user_key, id AS user_id, {", ".join(LTV_ATTRIBUTES)}, total_transactions,
            {_cast("spend")} AS lifetime_spend, {_cast("refunded")} AS total_refunded,
            {_mean("spend", "priced")} AS avg_transaction_value, first_transaction_date,
            last_transaction_date
        FROM (
            SELECT client_id, count(*) AS total_transactions,
                count(amount) FILTER (WHERE NOT is_refund) AS priced,
                sum(if(is_refund, 0, amount)) AS spend, sum(if(is_refund, amount, 0)) AS refunded,
                min(date) AS first_transaction_date, max(date) AS last_transaction_date
            FROM {{facts}} GROUP BY client_id
        ) JOIN {{customers}} ON client_id = id
    """,
    "customer_channel_behaviour": f"""
        SELECT user_key, user_id, channel, transaction_count, total_spend, avg_spend,
            {_percent("transaction_count", "all_channels")} AS channel_pct
        FROM (
            SELECT client_id AS user_id, use_chip AS channel, count(*) AS transaction_count,
                sum(amount) AS total_spend, avg(amount) AS avg_spend,
                sum(count(*)) OVER (PARTITION BY client_id) AS all_channels
            FROM {{facts}} WHERE NOT is_refund GROUP BY client_id, use_chip
        ) JOIN {{customers}} ON user_id = id
    """,
    "customer_active_cards": """
        SELECT user_key, id AS user_id, num_credit_cards AS reported_num_cards,
            cards_with_transactions, safe_cards, compromised_cards
        FROM (
            SELECT client_id, count(*) AS cards_with_transactions,
                count_if(card_on_dark_web = 'No') AS safe_cards,
                count_if(card_on_dark_web = 'Yes') AS compromised_cards
            FROM {cards} JOIN (SELECT DISTINCT card_id FROM {facts}) ON card_id = id
            GROUP BY client_id
        ) JOIN {customers} ON client_id = id
    """,
    # Pre-join spending stats and card flags per (client, card), so purchases are shuffled once.
    "customer_suspicious_transactions": f"""
        WITH purchases AS (SELECT * FROM {{facts}} WHERE NOT is_refund AND client_id IS NOT NULL),
        habits AS (
            SELECT client_id, avg(amount) AS avg_amount, stddev_samp(amount) AS stdev_amount
            FROM purchases GROUP BY client_id
        ),
        pairs AS (
            SELECT client_id, card_id, count(*) AS uses
            FROM purchases WHERE card_id IS NOT NULL GROUP BY client_id, card_id
        ),
        busiest AS (
            SELECT client_id, card_id, least(uses div {_PURCHASES_PER_SALT} + 1, {NUM_SALT_BUCKETS}) AS salts
            FROM pairs ORDER BY uses DESC, client_id, card_id LIMIT {_BUSIEST}
        ),
        profiles AS (
            SELECT /*+ BROADCAST(busiest) */ client_id, card_id, card_on_dark_web, avg_amount,
                stdev_amount, explode(sequence(0, least(coalesce(salts, 1), uses) - 1)) AS salt
            FROM pairs
                JOIN (SELECT /*+ REBALANCE */ * FROM habits) USING (client_id)
                JOIN (SELECT id AS card_id, card_on_dark_web FROM {{cards}}) USING (card_id)
                LEFT JOIN busiest USING (client_id, card_id)
        ),
        salted AS (
            SELECT /*+ BROADCAST(busiest) */ *,
                pmod(hash(transaction_key), coalesce(salts, 1)) AS salt
            FROM purchases LEFT JOIN busiest USING (client_id, card_id)
        ),
        scored AS (
            SELECT /*+ SHUFFLE_HASH(profiles) */ transaction_key, client_id, card_id, merchant_id,
                date, amount, card_on_dark_web, avg_amount, stdev_amount,
                if(amount - avg_amount > {OUTLIER_DEVIATIONS} * stdev_amount, 1, 0)
                    AS is_amount_outlier,
                if(card_on_dark_web = 'Yes', 1, 0) AS is_card_compromised
            FROM salted JOIN profiles USING (client_id, card_id, salt)
        )
        SELECT *, is_amount_outlier + is_card_compromised AS risk_score FROM scored
    """,
    "merchant_volume": f"""
        SELECT merchant_id, county, state, country, description AS mcc_description,
            sales.* EXCEPT (merchant_id)
        FROM (
            SELECT merchant_id, {_NET_SALES}, count(DISTINCT client_id) AS unique_customers
            FROM {{facts}} GROUP BY ALL
        ) sales JOIN {{merchants}} ON merchant_id = id
    """,
    "merchant_industry_growth": f"""
        SELECT id AS category_id, description AS mcc_description, months.* EXCEPT (merchant_id),
            {_percent("monthly_revenue - prev_month_revenue", "prev_month_revenue", TOTAL)}
                AS mom_growth_pct
        FROM (
            SELECT *, lag(monthly_revenue) OVER (PARTITION BY merchant_id ORDER BY year, month)
                AS prev_month_revenue
            FROM (
                SELECT merchant_id, {_MONTH}, sum(amount) AS monthly_revenue,
                    count(*) AS monthly_transactions
                FROM {{facts}} WHERE NOT is_refund GROUP BY ALL
            )
        ) months JOIN {{merchants}} ON merchant_id = id
        WHERE description IS NOT NULL
    """,
    "merchant_error_rates": f"""
        WITH flagged AS (
            SELECT id, merchant_id, nvl2(errors, 1, 0) AS own_errors FROM {{transactions}}
        ),
        shared_ids AS (
            SELECT /*+ REBALANCE */ id, count(*) AS id_rows, sum(own_errors) AS id_errors
            FROM flagged GROUP BY id HAVING count(*) > 1
        )
        SELECT merchant_id, county, state, description AS mcc_description, total_transactions,
            error_count, {_percent("error_count", "total_transactions")} AS error_rate_pct
        FROM (
            SELECT merchant_id, sum(coalesce(id_rows, 1)) AS total_transactions,
                sum(coalesce(id_errors, own_errors)) AS error_count
            FROM flagged LEFT JOIN shared_ids USING (id) GROUP BY merchant_id
        ) JOIN {{merchants}} ON merchant_id = id
    """,
    "merchant_geo_revenue": f"""
        WITH places AS ({_gross_sales_sql("country, state, county", known="country")})
        SELECT * EXCEPT (overall),
            {_percent("total_revenue", "overall", HIGH_PRECISION_PERCENT)} AS pct_of_total_revenue
        FROM (SELECT *, (SELECT sum(total_revenue) FROM places) AS overall FROM places)
    """,
}

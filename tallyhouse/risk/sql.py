"""DuckDB SQL reference queries for the risk reports, run against the raw tables."""

from tallyhouse.cleaning.sql import TIMESTAMPED_TRANSACTIONS
from tallyhouse.functions.sql import SPACE, over, percent, to_key, total_or_zero
from tallyhouse.marts.sql import CUSTOMER_SUSPICIOUS_TRANSACTIONS
from tallyhouse.risk.sequences import USA_ALIASES
from tallyhouse.star.sql import DIM_CARDS, DIM_USERS, FACTS_TABLE, PURCHASES


def _sortable_month(month_col: str) -> str:
    return f"""CASE WHEN regexp_full_match({month_col}, '(0[1-9]|1[0-2])/[0-9]{{4}}')
        THEN {month_col}[4:] || {month_col}[:2] END"""


CARD_MISUSE_FLAGS = over(
    f"""
    SELECT transaction_key, date, card_id, facts.client_id, cards.client_id AS owner_id, amount,
        (strftime(date, '%Y%m') > {_sortable_month("expires")}) IS TRUE AS after_expiry,
        (strftime(date, '%Y%m') < {_sortable_month("acct_open_date")}) IS TRUE AS before_opening,
        (facts.client_id <> cards.client_id) IS TRUE AS not_owner
    FROM facts JOIN cards ON card_id = cards.id
    WHERE after_expiry OR before_opening OR not_owner
    """,
    facts=FACTS_TABLE,
    cards=DIM_CARDS,
)

REFUND_PURCHASE_MATCHING = over(
    """
    SELECT *, nullif(count(purchase_src_order) OVER (PARTITION BY purchase_src_order), 0)
        AS refunds_on_purchase
    FROM (
        SELECT r.src_order, r.id, r.card_id, r.merchant_id, r.occurred_at, r.amount,
            p.src_order AS purchase_src_order, p.occurred_at AS purchase_at
        FROM transactions r LEFT JOIN transactions p
            ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount = -r.amount
            AND p.occurred_at BETWEEN r.occurred_at - INTERVAL 60 DAYS AND r.occurred_at
        WHERE r.is_refund
        QUALIFY 1 = row_number() OVER (
            PARTITION BY r.src_order ORDER BY p.occurred_at DESC, p.src_order DESC)
    )
    """,
    transactions=TIMESTAMPED_TRANSACTIONS,
)

DOUBLE_CHARGES = f"""
    SELECT src_order, id, card_id, merchant_id, amount, occurred_at,
        lag(id) OVER alike AS previous_id,
        date_diff('second', lag(occurred_at) OVER alike, occurred_at) AS seconds_apart
    FROM ({TIMESTAMPED_TRANSACTIONS})
    WHERE amount > 0 AND errors IS NULL AND card_id IS NOT NULL AND merchant_id IS NOT NULL
        AND occurred_at IS NOT NULL
    WINDOW alike AS (PARTITION BY card_id, merchant_id, amount ORDER BY occurred_at, src_order)
    QUALIFY previous_id <> id AND seconds_apart <= 300
"""


def _normalize_country(country_col: str) -> str:
    return f"if(upper({country_col}) IN {USA_ALIASES}, 'USA', upper({country_col}))"


IMPOSSIBLE_TRAVEL_ALERTS = f"""
    SELECT src_order, id, card_id, occurred_at, merchant_country, lag(id) OVER card AS previous_id,
        lag(merchant_country) OVER card AS previous_country,
        date_diff('second', lag(occurred_at) OVER card, occurred_at) AS seconds_apart
    FROM ({TIMESTAMPED_TRANSACTIONS})
    WHERE NOT is_refund AND (use_chip ILIKE '%chip%' OR use_chip ILIKE '%swipe%')
        AND card_id IS NOT NULL AND occurred_at IS NOT NULL AND merchant_country IS NOT NULL
    WINDOW card AS (PARTITION BY card_id ORDER BY occurred_at, src_order)
    QUALIFY {_normalize_country("merchant_country")} <> {_normalize_country("previous_country")} AND seconds_apart <= 7200
"""

CARD_VELOCITY_ALERTS = over(
    f"""
    SELECT a.src_order, a.id, a.card_id, a.occurred_at, count(*) AS purchases_in_hour,
        {total_or_zero("b.amount")} AS amount_in_hour,
        count(DISTINCT b.merchant_id) AS merchants_in_hour
    FROM purchases a JOIN purchases b ON a.card_id = b.card_id
        AND b.occurred_at BETWEEN a.occurred_at - INTERVAL 1 HOUR AND a.occurred_at
    GROUP BY ALL HAVING count(*) >= 5
    """,
    purchases=f"SELECT * FROM ({TIMESTAMPED_TRANSACTIONS}) WHERE NOT is_refund",
)

TRAILING_AMOUNT_OUTLIERS = f"""
    SELECT transaction_key, client_id, date, amount, count(*) OVER history AS history_count,
        avg(amount) OVER history AS history_mean, stddev_samp(amount) OVER history AS history_stdev
    FROM ({PURCHASES}) WHERE client_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
    WINDOW history AS (PARTITION BY client_id ORDER BY date
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY history_count >= 5 AND amount > history_mean + 2 * history_stdev
"""

TRIMMED_CUSTOMER_BASELINES = over(
    """
    WITH RECURSIVE steps AS (
        SELECT client_id, 0 AS step, list(amount) AS kept, count(*) AS size
        FROM amounts GROUP BY client_id
        UNION ALL
        SELECT client_id, step + 1, list_filter(kept, lambda x: x <= ceiling), size
        FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS ceiling FROM steps)
        WHERE list_max(kept) > ceiling
    )
    SELECT client_id, len(kept) AS kept_count, size - len(kept) AS removed_count, step AS rounds,
        list_avg(kept) AS baseline_mean, list_stddev_samp(kept) AS baseline_stdev,
        list_max(kept) AS max_kept_amount
    FROM steps QUALIFY step = max(step) OVER (PARTITION BY client_id)
    """,
    amounts=f"SELECT * FROM ({PURCHASES}) WHERE client_id IS NOT NULL AND amount IS NOT NULL",
)

CARD_VISITS = f"""
    SELECT card_id, merchant_id, (card_on_dark_web = 'Yes') IS TRUE AS compromised,
        count(*) AS purchases
    FROM ({PURCHASES}) JOIN ({DIM_CARDS}) cards ON card_id = cards.id
    WHERE merchant_id IS NOT NULL GROUP BY ALL
"""

COMPROMISED_CARD_MERCHANTS = over(
    """
    SELECT *, compromised_cards / expected_cards AS lift
    FROM (
        SELECT merchant_id, count(*) AS card_count,
            count(*) FILTER (compromised) AS compromised_cards,
            count(*) * (
                SELECT count(DISTINCT card_id) FILTER (compromised) / count(DISTINCT card_id)
                FROM visits
            ) AS expected_cards
        FROM visits GROUP BY merchant_id HAVING compromised_cards > 0
    )
    """,
    visits=CARD_VISITS,
)

COMPROMISE_RISK_PROPAGATION = over(
    """
    WITH RECURSIVE scores AS (
        SELECT 0 AS step, node_type, node_id, start AS score FROM nodes
        UNION ALL
        SELECT step + 1, nodes.node_type, nodes.node_id, 0.85 * sum(score * share) + 0.15 * start
        FROM scores JOIN edges USING (node_type, node_id)
            JOIN nodes ON nodes.node_id = neighbour AND nodes.node_type <> scores.node_type
        WHERE step < 10 GROUP BY step, nodes.node_type, nodes.node_id, start
    )
    SELECT node_type, node_id, score FROM scores WHERE step = 10
    """,
    visits=CARD_VISITS,
    edges="""
    SELECT *, purchases / sum(purchases) OVER (PARTITION BY node_type, node_id) AS share
    FROM (
        SELECT 'card' AS node_type, card_id AS node_id, merchant_id AS neighbour, purchases,
            compromised::INT AS seed
        FROM visits
        UNION ALL SELECT 'merchant', merchant_id, card_id, purchases, 0 FROM visits
    )
    """,
    nodes="""
    SELECT node_type, node_id, seed / greatest(sum(seed) OVER (), 1) AS start
    FROM (SELECT DISTINCT node_type, node_id, seed FROM edges)
    """,
)

LINKED_CUSTOMER_GROUPS = over(
    """
    WITH RECURSIVE reached AS (
        SELECT id AS user_id, id AS origin FROM customers
        UNION
        SELECT b.id, origin
        FROM reached JOIN traits a ON a.id = user_id JOIN traits b USING (kind, value)
        WHERE origin < b.id
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
    """,
    customers=DIM_USERS,
    traits=f"""
    SELECT id, 'address' AS kind, regexp_replace(lower(address), '{SPACE}+', ' ', 'g') AS value
    FROM customers WHERE address <> ''
    UNION
    SELECT client_id, 'card', card_number FROM ({DIM_CARDS})
    WHERE card_number <> '' AND client_id IN (SELECT id FROM customers)
    """,
)

_SUSPICIOUS = f"SELECT transaction_key FROM ({CUSTOMER_SUSPICIOUS_TRANSACTIONS})"
_RULES = {
    "amount_outlier": f"key IN ({_SUSPICIOUS} WHERE is_amount_outlier = 1)",
    "compromised_card": f"key IN ({_SUSPICIOUS} WHERE is_card_compromised = 1)",
    "error_recorded": "errors IS NOT NULL",
    "trailing_amount_outliers": f"key IN (SELECT #1 FROM ({TRAILING_AMOUNT_OUTLIERS}))",
    "card_velocity_alerts": f"src_order IN (SELECT #1 FROM ({CARD_VELOCITY_ALERTS}))",
    "card_misuse_flags": f"key IN (SELECT #1 FROM ({CARD_MISUSE_FLAGS}))",
    "double_charges": f"src_order IN (SELECT #1 FROM ({DOUBLE_CHARGES}))",
}

ALERT_RULE_BACKTEST = over(
    f"""
    SELECT rule_name, count(*) FILTER (flagged) AS alerts,
        count(*) FILTER (flagged AND label) AS true_alerts,
        count(*) FILTER (flagged AND NOT label) AS false_alerts,
        count(*) FILTER (NOT flagged AND label) AS missed_frauds,
        count(*) FILTER (flagged AND label AND flags = 1) AS sole_catches,
        {total_or_zero("amount", "flagged AND label")} AS caught_amount,
        {percent("true_alerts", "true_alerts + false_alerts")} AS precision_pct,
        {percent("true_alerts", "true_alerts + missed_frauds")} AS recall_pct
    FROM (SELECT unnest({list(_RULES)}) AS rule_name) LEFT JOIN (
        SELECT amount, label, unnest({list(_RULES)}) AS rule_name, unnest(outcomes) AS flagged,
            list_sum(outcomes::INT[]) AS flags
        FROM purchases LEFT JOIN labels USING (id)
    ) USING (rule_name) GROUP BY rule_name
    """,
    purchases=f"""
    SELECT id, amount, [{", ".join(_RULES.values())}] AS outcomes
    FROM (SELECT *, row_number() OVER (ORDER BY id, src_order) AS key FROM ({TIMESTAMPED_TRANSACTIONS}))
    WHERE NOT is_refund
    """,
    labels=f"""
    SELECT id, bool_or(is_fraud) AS label
    FROM (SELECT {to_key("transaction_id")} AS id, is_fraud FROM fraud_reviews) GROUP BY id
    """,
)

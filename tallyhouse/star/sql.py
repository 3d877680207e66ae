"""DuckDB SQL definitions of the curated tables, derived from the raw tables."""

from tallyhouse.cleaning.sql import (
    CLEAN_CARDS,
    CLEAN_MCC,
    CLEAN_TRANSACTIONS,
    CLEAN_USERS,
)
from tallyhouse.functions.sql import over

DIM_CARDS = f"SELECT * EXCLUDE (src_order, num_cards_issued) FROM ({CLEAN_CARDS})"

CATEGORY_NAMES = f"""
    SELECT code AS mcc_id, arg_min(description, src_order) AS mcc_description
    FROM ({CLEAN_MCC}) GROUP BY code
"""

DIM_MERCHANT = over(
    """
    SELECT merchant_id AS id, mcc_description AS description, merchant_county AS county,
        merchant_state AS state, merchant_country AS country, zip
    FROM transactions LEFT JOIN categories ON mcc = mcc_id
    WHERE merchant_id IS NOT NULL
    QUALIFY src_order = min(src_order) OVER (PARTITION BY merchant_id)
    """,
    transactions=CLEAN_TRANSACTIONS,
    categories=CATEGORY_NAMES,
)

DIM_USERS = over(
    """
    SELECT row_number() OVER (ORDER BY id) AS user_key, * EXCLUDE (src_order, current_age)
    FROM users WHERE src_order IN (SELECT min(src_order) FROM users GROUP BY id)
    """,
    users=CLEAN_USERS,
)

FACTS_TABLE = f"""
    SELECT row_number() OVER (ORDER BY id, src_order) AS transaction_key, id, date, client_id,
        card_id, merchant_id, mcc AS mcc_id, amount, is_refund, use_chip
    FROM ({CLEAN_TRANSACTIONS})
"""

PURCHASES = f"SELECT * FROM ({FACTS_TABLE}) WHERE NOT is_refund"

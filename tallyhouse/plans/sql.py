"""DuckDB reference queries that compute the warehouse jobs' outputs from the raw tables."""

from tallyhouse import schemas
from tallyhouse.cleaning import sql as cleaning
from tallyhouse.functions.sql import over, total, total_or_zero
from tallyhouse.marts.sql import MARTS
from tallyhouse.star.sql import DIM_CARDS, DIM_MERCHANT, DIM_USERS, FACTS_TABLE

_CARD_COLUMNS = ", ".join(schemas.DIM_CARDS.columns)
_USER_ATTRIBUTES = ", ".join(list(schemas.DIM_USERS.columns)[2:])


def _delivered_rows_sql(parse_sql: str, entity: str) -> str:
    """Build SQL for an entity's valid delivery rows, parsed by the initial export's rules."""
    query = over(parse_sql, **{f"{entity}_data": f"SELECT * FROM {entity}_updates"})
    return f"SELECT r.*, delivered_on FROM ({query}) r JOIN {entity}_updates USING (src_order)"


def _dimension_with_updates_sql(dimension_sql: str, parse_sql: str, entity: str) -> str:
    """Build SQL that unions a dimension with the first row per id in each delivery."""
    return f"""
        SELECT * FROM ({dimension_sql})
        UNION ALL BY NAME
        SELECT * FROM ({_delivered_rows_sql(parse_sql, entity)})
        QUALIFY src_order = min(src_order) OVER (PARTITION BY id, delivered_on)
    """


def _key_stats_sql(cards: str, merchants: str, customers: str, facts: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{spec.name}' AS table_name, count(*) AS row_count,
            count(DISTINCT key) AS distinct_keys, min(key) AS min_key, max(key) AS max_key
        FROM (SELECT {spec.unique[0]} AS key FROM ({query}))
        """
        for spec, query in zip(
            schemas.CURATED_TABLES, (cards, merchants, customers, facts)
        )
    )


BUILD_STAR_SCHEMA = _key_stats_sql(DIM_CARDS, DIM_MERCHANT, DIM_USERS, FACTS_TABLE)

PUBLISH_MARTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS view_name, (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count,
        count(*) AS row_count
    FROM ({query})
    """ for name, query in MARTS.items())

CONTROL_TOTALS = f"""
    SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS row_count,
        {total("amount")} AS net_amount, min(transaction_key) AS min_key,
        max(transaction_key) AS max_key
    FROM ({FACTS_TABLE}) GROUP BY ALL
"""

MERGED_TRANSACTIONS = f"""
    SELECT * FROM (
        SELECT * FROM ({cleaning.PARSED_TRANSACTIONS})
        UNION ALL BY NAME {_delivered_rows_sql(cleaning.PARSED_TRANSACTIONS, "transactions")}
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, date, client_id, card_id, merchant_id
        ORDER BY delivered_on NULLS FIRST, src_order)
"""

MERGE_TRANSACTION_DELIVERIES = f"""
    SELECT row_number() OVER (ORDER BY delivered_on NULLS FIRST, id, src_order) AS transaction_key,
        id, date, client_id, card_id, merchant_id, mcc AS mcc_id, amount, is_refund, use_chip,
        delivered_on
    FROM ({MERGED_TRANSACTIONS})
"""

RESTATE_MONTHLY_REVENUE = f"""
    SELECT *, sum(added_transactions) OVER so_far::BIGINT AS total_transactions,
        sum(added_revenue) OVER so_far::DECIMAL(28,2) AS total_revenue
    FROM (
        SELECT delivered_on, year(date)::INT AS year, month(date)::INT AS month,
            count(*) AS added_transactions, {total_or_zero("amount")} AS added_revenue
        FROM ({MERGED_TRANSACTIONS}) WHERE NOT is_refund GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY year, month ORDER BY delivered_on NULLS FIRST)
    QUALIFY delivered_on IS NOT NULL
"""

UPSERT_DIM_CARDS = f"""
    SELECT {_CARD_COLUMNS}, delivered_on AS last_delivered_on,
        CASE WHEN first_value(delivered_on) OVER records IS NOT NULL THEN 'inserted'
            WHEN first_value(struct_pack({_CARD_COLUMNS})) OVER records
                IS DISTINCT FROM struct_pack({_CARD_COLUMNS}) THEN 'updated'
            ELSE 'unchanged' END AS change_type
    FROM ({_dimension_with_updates_sql(DIM_CARDS, cleaning.PARSED_CARDS, "cards")})
    WINDOW records AS (PARTITION BY id ORDER BY delivered_on NULLS FIRST)
    QUALIFY lead(id) OVER records IS NULL
"""

UPSERT_DIM_USERS = f"""
    SELECT row_number() OVER (ORDER BY first_delivered_on NULLS FIRST, id) AS user_key, id,
        {_USER_ATTRIBUTES}, delivered_on AS last_delivered_on
    FROM (
        SELECT *, first_value(delivered_on) OVER records AS first_delivered_on
        FROM ({_dimension_with_updates_sql(DIM_USERS, cleaning.PARSED_USERS, "users")})
        WINDOW records AS (PARTITION BY id ORDER BY delivered_on NULLS FIRST)
        QUALIFY lead(id) OVER records IS NULL
    )
"""


def _combined_export_sql(order_by: str, *tables: str) -> str:
    feed_queries = (
        f"SELECT *, {index} AS feed FROM {table}" for index, table in enumerate(tables)
    )
    union_sql = " UNION ALL BY NAME ".join(feed_queries)
    src_order_expr = f"row_number() OVER (ORDER BY {order_by}, src_order) AS src_order"
    return f"SELECT * EXCLUDE (delivered_on, feed) REPLACE ({src_order_expr}) FROM ({union_sql})"


def with_deliveries_applied(statement: str) -> str:
    """Rewrite a statement to read the exports plus all deliveries, in deduplication precedence."""
    feeds = ("transactions_data", "transactions_updates", "transactions_onboarding")
    exports = {
        "transactions_data": _combined_export_sql("feed, delivered_on", *feeds),
        "cards_data": _combined_export_sql(
            "delivered_on DESC NULLS LAST", "cards_data", "cards_updates"
        ),
        "users_data": _combined_export_sql(
            "delivered_on DESC NULLS LAST", "users_data", "users_updates"
        ),
    }
    rewritten = over(statement, **{name: f"FROM all_{name}" for name in exports})
    return over(rewritten, **{f"all_{name}": query for name, query in exports.items()})


WAREHOUSE_INCREMENTAL_REFRESH = with_deliveries_applied(BUILD_STAR_SCHEMA)

DIM_USERS_HISTORY = f"""
    SELECT id, row_number() OVER versions::INT AS version, delivered_on AS valid_from,
        lead(delivered_on) OVER versions AS valid_to, valid_to IS NULL AS is_current,
        {_USER_ATTRIBUTES}
    FROM (
        SELECT * FROM ({_dimension_with_updates_sql(DIM_USERS, cleaning.PARSED_USERS, "users")})
        QUALIFY struct_pack({_USER_ATTRIBUTES}) IS DISTINCT FROM
            lag(struct_pack({_USER_ATTRIBUTES}))
            OVER (PARTITION BY id ORDER BY delivered_on NULLS FIRST)
    )
    WINDOW versions AS (PARTITION BY id ORDER BY delivered_on NULLS FIRST)
"""

MONTHLY_SPEND_BY_EMPLOYMENT = over(
    f"""
    SELECT year(date)::INT AS year, month(date)::INT AS month, status AS employment_status,
        count(DISTINCT client_id) AS customer_count, count(*) AS total_transactions,
        {total_or_zero("amount")} AS total_spend,
        {total_or_zero("amount", "status IS DISTINCT FROM employment_status")}
            AS since_changed_spend
    FROM purchases JOIN history ON id = client_id AND is_current GROUP BY 1, 2, 3
    """,
    history=DIM_USERS_HISTORY,
    purchases=f"""
    SELECT date, client_id, amount, employment_status AS status
    FROM ({MERGE_TRANSACTION_DELIVERIES}) JOIN history ON history.id = client_id
    WHERE NOT is_refund AND coalesce(valid_from, date) <= date
    QUALIFY version = max(version) OVER (PARTITION BY transaction_key)
    """,
)

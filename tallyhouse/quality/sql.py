"""DuckDB SQL equivalents of the profiles and audits, computed from the raw tables."""

from collections.abc import Iterable

from tallyhouse import schemas
from tallyhouse.cleaning import sql as cleaning
from tallyhouse.functions.sql import over, strip, total_or_zero
from tallyhouse.marts.sql import MARTS
from tallyhouse.star.sql import DIM_CARDS, DIM_MERCHANT, DIM_USERS, FACTS_TABLE

_CLEAN_QUERIES = {
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS,
    "clean_cards": cleaning.CLEAN_CARDS,
    "clean_users": cleaning.CLEAN_USERS,
    "clean_mcc": cleaning.CLEAN_MCC,
}
# Per raw table: the query for its rows with valid keys, and its deduplication key columns.
_PARSED_SOURCES = {
    "transactions_data": (
        cleaning.PARSE_TRANSACTION_VALUES,
        "id, occurred_at::DATE, client_id, card_id, merchant_id",
    ),
    "cards_data": (cleaning.PARSED_CARDS, "id"),
    "users_data": (cleaning.PARSED_USERS, ", ".join(schemas.CLEAN_USERS.data_columns)),
    "mcc_data": (cleaning.PARSED_MCC, ", ".join(schemas.CLEAN_MCC.data_columns)),
}


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({query})" for query in queries)


def _drop_reasons_sql(table: str) -> str:
    parsed_sql, dedup_keys = _PARSED_SOURCES[table]
    return f"""
        SELECT '{table}' AS table_name, src_order,
            CASE WHEN kept_src_order IS NULL THEN 'bad_key'
                WHEN kept_src_order < src_order THEN 'duplicate' END AS reason,
            kept_src_order
        FROM {table} LEFT JOIN (
            SELECT src_order, min(src_order) OVER (PARTITION BY {dedup_keys}) AS kept_src_order
            FROM ({parsed_sql})
        ) USING (src_order)
    """


def _id_conflicts_sql(table: str, spec: schemas.TableSpec, key: str) -> str:
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in sorted(spec.data_columns)
    )
    return f"""
        SELECT '{table}' AS table_name, {key} AS id, count(*) AS version_count,
            min(src_order) AS first_src_order, concat_ws(',', {conflict_exprs}) AS differing_columns
        FROM {table} GROUP BY {key} HAVING count(*) > 1
    """


PROFILE_ROW_COUNTS = _union_all(
    f"""
    SELECT '{spec.layer}' AS layer, '{spec.name}' AS table_name, count(*) AS row_count FROM ({query})
    """
    for spec, query in zip(
        schemas.CORE_TABLES,
        (
            *(f"SELECT * FROM {table}" for table in _PARSED_SOURCES),
            *_CLEAN_QUERIES.values(),
            *(DIM_CARDS, DIM_MERCHANT, DIM_USERS, FACTS_TABLE),
        ),
    )
)

PROFILE_UNREADABLE_VALUES = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        regexp_replace({name}, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
        min({name}) AS example
    FROM {table} WHERE ({parse_expr}) IS NULL AND {strip(name)} <> '' GROUP BY shape
    """
    for table, parse_exprs in cleaning.TYPED_VALUES.items()
    for name, parse_expr in parse_exprs.items()
)

PROFILE_DUPLICATES = _union_all(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
        count(*) AS distinct_rows, (SELECT count(*) FROM {table}) - count(*) AS surplus_rows
    FROM (SELECT DISTINCT * EXCLUDE (src_order) FROM {table})
    """ for table in _PARSED_SOURCES)

PROFILE_DROPPED_ROWS = _union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS raw_rows,
        count(*) FILTER (reason = 'bad_key') AS bad_key_rows,
        count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
        count(*) FILTER (reason IS NULL) AS kept_rows
    FROM ({_drop_reasons_sql(table)})
    """ for table in _PARSED_SOURCES)

QUARANTINE_DROPPED_ROWS = f"SELECT * FROM ({_union_all(map(_drop_reasons_sql, _PARSED_SOURCES))}) WHERE reason IS NOT NULL"

PROFILE_STRING_LENGTHS = over(
    _union_all(
        f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name,
            max(length({name}))::INT AS max_length
        FROM {table}
        """
        for table, spec in (
            ("clean_cards", schemas.CLEAN_CARDS),
            ("clean_users", schemas.CLEAN_USERS),
        )
        for name, dtype in spec.columns.items()
        if dtype == schemas.TEXT
    ),
    **_CLEAN_QUERIES,
)

PROFILE_DISTRIBUTIONS = over(
    _union_all(
        f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::VARCHAR AS value,
            count(*) AS row_count
        FROM {table} GROUP BY {name}
        """
        for table, names in (
            ("clean_transactions", "is_refund use_chip"),
            ("clean_cards", "card_brand card_type issuer_bank_type issuer_risk_rating"),
            ("clean_users", "employment_status education_level gender"),
            ("users_data", "employment_status education_level"),
        )
        for name in names.split()
    ),
    **_CLEAN_QUERIES,
)

PROFILE_PATTERNS = _union_all(
    f"SELECT '{name}' AS column_name, * FROM users_data WHERE contains(lower({name}), '{marker}')"
    for name, marker in (
        ("per_capita_income", "k"),
        ("total_debt", "$"),
        ("yearly_income", ","),
    )
)

TOP_MERCHANT_COUNTRIES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, merchant_country NULLS LAST)::INT AS place,
        merchant_country, count(*) AS row_count
    FROM ({cleaning.CLEAN_TRANSACTIONS}) GROUP BY merchant_country QUALIFY place <= 10
"""

FACT_REFERENCE_AUDIT = over(
    _union_all(
        f"""
        SELECT '{foreign_key}' AS column_name, count(*) FILTER (is_known) AS matched_rows,
            count(*) FILTER (value IS NULL) AS null_rows,
            count(value) FILTER (NOT is_known) AS orphan_rows,
            count(DISTINCT value) FILTER (NOT is_known) AS orphan_keys,
            {total_or_zero("amount", "NOT is_known")} AS unmatched_amount
        FROM (
            SELECT {foreign_key} AS value, amount,
                coalesce({foreign_key} IN (SELECT {dim_key} FROM ({dim_sql})), false) AS is_known
            FROM facts
        )
        """
        for foreign_key, dim_key, dim_sql in (
            ("client_id", "id", DIM_USERS),
            ("card_id", "id", DIM_CARDS),
            ("merchant_id", "id", DIM_MERCHANT),
            ("mcc_id", "code", cleaning.CLEAN_MCC),
        )
    ),
    facts=FACTS_TABLE,
)

CONFLICTING_ID_REPORT = over(
    _union_all(
        [
            _id_conflicts_sql("clean_transactions", schemas.CLEAN_TRANSACTIONS, "id"),
            _id_conflicts_sql("clean_users", schemas.CLEAN_USERS, "id"),
            _id_conflicts_sql("clean_mcc", schemas.CLEAN_MCC, "code"),
        ]
    ),
    **_CLEAN_QUERIES,
)

MERCHANT_LOCATION_CONFLICTS = over(
    f"""
    SELECT merchant_id, count(DISTINCT place) AS location_count,
        first(place ORDER BY place_rows DESC, src_order)[1] AS top_county,
        first(place ORDER BY place_rows DESC, src_order)[2] AS top_state,
        first(place ORDER BY place_rows DESC, src_order)[3] AS top_country,
        count(*) AS total_transactions, count(*) FILTER (misplaced) AS misplaced_transactions,
        {total_or_zero("amount", "misplaced")} AS misplaced_amount
    FROM (
        SELECT merchant_id, src_order, amount,
            [merchant_county, merchant_state, merchant_country] AS place,
            count(*) OVER (PARTITION BY merchant_id, place) AS place_rows,
            place IS DISTINCT FROM [county, state, country] AS misplaced
        FROM transactions JOIN merchants ON merchant_id = merchants.id
    )
    GROUP BY merchant_id HAVING location_count > 1
    """,
    transactions=cleaning.CLEAN_TRANSACTIONS,
    merchants=DIM_MERCHANT,
)

MART_REVENUE_RECONCILIATION = over(
    "SELECT *, (fact_total - mart_total)::DECIMAL(28,2) AS gap FROM totals",
    facts=FACTS_TABLE,
    totals=_union_all(
        f"""
        SELECT '{mart}' AS mart_name, '{basis}' AS basis, {total_or_zero(name)} AS mart_total,
            (SELECT {total_or_zero("amount")} FROM facts WHERE '{basis}' = 'net' OR NOT is_refund)
                AS fact_total
        FROM ({MARTS[mart]})
        """
        for mart, name, basis in (
            ("monthly_revenue", "total_revenue", "gross"),
            ("finance_revenue_by_state", "total_revenue", "gross"),
            ("finance_revenue_by_category", "total_revenue", "net"),
            ("customer_ltv", "lifetime_spend", "gross"),
            ("customer_channel_behaviour", "total_spend", "gross"),
            ("merchant_volume", "total_revenue", "net"),
            ("merchant_industry_growth", "monthly_revenue", "gross"),
            ("merchant_geo_revenue", "total_revenue", "gross"),
        )
    ),
)


def _drift_values_sql(entity: str, categorical_cols: str, money_cols: str) -> str:
    """Build SQL to unpivot a table's baseline and deliveries, plus a placeholder per delivery."""
    parsed_sql, dedup_keys = _DELIVERY_SOURCES[entity]
    columns = [*categorical_cols.split(), *money_cols.split()]
    updates_sql = over(parsed_sql, **{f"{entity}_data": f"FROM {entity}_updates"})
    return f"""
        SELECT 'clean_{entity}' AS table_name, delivered_on, src_order,
            unnest({columns}) AS column_name,
            unnest({[name in money_cols.split() for name in columns]}) AS money,
            unnest([{", ".join(f"{name}::VARCHAR" for name in columns)}]) AS value
        FROM (
            FROM ({_CLEAN_QUERIES[f"clean_{entity}"]})
            UNION ALL BY NAME SELECT DISTINCT delivered_on FROM {entity}_updates
            UNION ALL BY NAME
            FROM (SELECT r.*, delivered_on FROM ({updates_sql}) r JOIN {entity}_updates USING (src_order))
            QUALIFY src_order = min(src_order) OVER (PARTITION BY delivered_on, {dedup_keys})
        )
    """


_DELIVERY_SOURCES = {
    "transactions": (
        cleaning.PARSED_TRANSACTIONS,
        "id, date, client_id, card_id, merchant_id",
    ),
    "cards": (cleaning.PARSED_CARDS, "id"),
    "users": (cleaning.PARSED_USERS, ", ".join(schemas.CLEAN_USERS.data_columns)),
}
_DRIFT_COLUMNS = [
    ("transactions", "is_refund use_chip merchant_country", "amount"),
    (
        "cards",
        "card_brand card_type issuer_bank_type issuer_risk_rating",
        "credit_limit",
    ),
    (
        "users",
        "employment_status education_level gender",
        "per_capita_income yearly_income total_debt",
    ),
]

DELIVERY_DRIFT_REPORT = over(
    """
    SELECT table_name, day AS delivered_on, column_name, sum(own)::BIGINT AS row_count,
        sum(if(value IS NULL, own, 0)) / nullif(sum(own), 0) AS null_share,
        sum(if(value IS NULL, loaded, 0)) / nullif(sum(loaded), 0) AS baseline_null_share,
        if(money, max(abs(running)), sum(abs(gap)) / 2) AS distance
    FROM (
        SELECT *, sum(gap) OVER (
            PARTITION BY table_name, day, column_name ORDER BY try_cast(value AS DECIMAL(18,2))
        ) AS running
        FROM gaps
    ) GROUP BY table_name, day, column_name, money
    """,
    compared=" UNION ALL ".join(
        _drift_values_sql(*config) for config in _DRIFT_COLUMNS
    ),
    counts="""
    SELECT table_name, day, column_name, money, value,
        count(src_order) FILTER (delivered_on = day) AS own,
        count(src_order) FILTER (delivered_on IS NULL) AS loaded
    FROM compared JOIN (SELECT DISTINCT table_name, delivered_on AS day FROM compared)
        USING (table_name)
    WHERE day = coalesce(delivered_on, day) GROUP BY ALL
    """,
    gaps="""
    SELECT *, CASE WHEN value IS NOT NULL THEN
        own / nullif(sum(own) OVER alike, 0) - loaded / nullif(sum(loaded) OVER alike, 0) END AS gap
    FROM counts WINDOW alike AS (PARTITION BY table_name, day, column_name, value IS NULL)
    """,
)

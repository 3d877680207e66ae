"""DuckDB SQL equivalents of the cleaning jobs, run against the raw tables."""

from collections.abc import Iterable, Mapping

from tallyhouse import schemas
from tallyhouse.cleaning import vocabulary
from tallyhouse.functions.sql import (
    SPACE,
    let,
    over,
    strip,
    title_case,
    to_double,
    to_integer,
    to_key,
    to_money,
)


def _format_in_list(values: Iterable[str]) -> str:
    return (
        "(" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + ")"
    )


def _map_label(
    text: str,
    variants_by_label: Mapping[str, Iterable[str]],
    default: str = "'Unknown'",
) -> str:
    cases = (
        f"WHEN word IN {_format_in_list(variants)} THEN '{label}'"
        for label, variants in variants_by_label.items()
    )
    return let("word", text, f"CASE {' '.join(cases)} ELSE {default} END")


def _parse_month_label(text: str, pattern: str, date_format: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN strftime(try_strptime({text}, '{date_format}'), '%m/%Y') END"""


def _build_label_mapping(table: str, labels: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {name} AS raw_value, {label} AS label, row_count
        FROM (SELECT {name}, count(*) AS row_count FROM {table} GROUP BY ALL)"""
        for name, label in labels.items()
    )


def _deduplicate(query: str) -> str:
    return f"SELECT min(src_order) AS src_order, * EXCLUDE (src_order) FROM ({query}) GROUP BY ALL"


def _format_select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _strip_currency(text: str) -> str:
    return f"translate({text}, '$,', '')"


def _drop_float_suffix(text: str) -> str:
    return strip(f"regexp_replace({text}, '[.]0$', '')")


def _parse_dollars(text: str) -> str:
    scaled_amount = to_money(f"translate({text}, '$,kK', '')", 3)
    return f"if(regexp_matches({text}, '[kK]'), {scaled_amount}, {to_money(_strip_currency(text))})"


_OCCURRED_AT = let(
    "t",
    strip("date"),
    r"""CASE WHEN NOT regexp_matches(t, '^0000|/0000') AND regexp_full_match(t,
            '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?')
        THEN try_strptime(replace(t, 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
    END""",
)
_CREDIT_LIMIT = let(
    "written",
    f"lower({_strip_currency(strip('credit_limit'))})",
    f"""CASE WHEN suffix(written, 'k') THEN {to_money("written[:-2]", 3)}
        WHEN {to_double("written")} >= 0 THEN {to_money("written")} END""",
)

# Parsing expressions for the non-string columns, keyed by raw table.
TYPED_VALUES = {
    "transactions_data": {
        "id": to_key("id"),
        "date": _OCCURRED_AT,
        **{
            name: to_integer(name)
            for name in ("client_id", "card_id", "merchant_id", "mcc")
        },
        "amount": to_money(_strip_currency("amount")),
    },
    "cards_data": {
        **{name: to_key(name) for name in ("id", "client_id")},
        **{
            name: to_integer(name)
            for name in ("num_cards_issued", "year_pin_last_changed")
        },
        "credit_limit": _CREDIT_LIMIT,
    },
    "users_data": {
        "id": to_key("id"),
        **{
            name: to_integer(name)
            for name in ("current_age", "retirement_age", "birth_year")
        },
        **{
            name: to_integer(name)
            for name in ("birth_month", "credit_score", "num_credit_cards")
        },
        **{name: to_double(name) for name in ("latitude", "longitude")},
        **{
            name: _parse_dollars(name)
            for name in ("per_capita_income", "yearly_income", "total_debt")
        },
    },
    "mcc_data": {"code": to_key("""regexp_replace(trim(code, '"'), '^MCC', '')""")},
}

_STATE = f"upper({strip('r.merchant_state')})"
_COUNTY = strip(r"regexp_replace(merchant_city, '\bCounty\b', '', 'g')")
_LOCATION = f"""
    if(merchant_city IS NULL, 'Unknown', {title_case(_COUNTY)}) AS merchant_county,
    CASE WHEN {_STATE} IN {_format_in_list(vocabulary.US_STATES)} THEN {_STATE} END AS merchant_state,
    CASE WHEN {_STATE} IN {_format_in_list(vocabulary.US_STATES)} THEN 'USA'
        WHEN {_STATE} NOT IN ('', 'UNKNOWN', 'NAN') THEN {title_case(_STATE)}
    END AS merchant_country,
    nullif({_drop_float_suffix("r.zip")}, '') AS zip
"""

PARSE_TRANSACTION_VALUES = over(
    """
    SELECT * RENAME (date AS occurred_at), coalesce(amount < 0, false) AS is_refund
    FROM typed WHERE id IS NOT NULL
    """,
    typed=f"""
    SELECT src_order, {_format_select_list(TYPED_VALUES["transactions_data"])} FROM transactions_data
    """,
)

NORMALIZE_MERCHANT_LOCATIONS = f"""
    SELECT merchant_city AS raw_city, r.merchant_state AS raw_state, r.zip AS raw_zip,
        {_LOCATION}, row_count
    FROM (
        SELECT merchant_city, merchant_state, zip, count(*) AS row_count
        FROM transactions_data GROUP BY ALL
    ) r
"""

PARSED_TRANSACTIONS = over(
    f"""
    SELECT src_order, v.id, v.occurred_at::DATE AS date, v.client_id, v.card_id, v.amount,
        v.is_refund, replace({strip("use_chip")}, ' Transaction', '') AS use_chip, v.merchant_id,
        {_LOCATION}, v.mcc,
        CASE WHEN errors NOT IN ('', 'nan', 'None') THEN errors END AS errors, v.occurred_at
    FROM parsed v JOIN transactions_data r USING (src_order)
    """,
    parsed=PARSE_TRANSACTION_VALUES,
)

TIMESTAMPED_TRANSACTIONS = f"""
    SELECT * FROM ({PARSED_TRANSACTIONS})
    QUALIFY src_order = min(src_order) OVER (PARTITION BY id, date, client_id, card_id, merchant_id)
"""

CLEAN_TRANSACTIONS = f"SELECT * EXCLUDE (occurred_at) FROM ({TIMESTAMPED_TRANSACTIONS})"

_CARD_LABELS = {
    "card_brand": _map_label(
        f"translate(lower({strip('card_brand')}), ' -', '')", vocabulary.CARD_BRANDS
    ),
    "card_type": _map_label(
        f"translate(lower({strip('card_type')}), ' -_', '')",
        vocabulary.CARD_TYPES,
        "if(regexp_matches(word, 'prepaid|prepayed|prepiad|pp'), 'Prepaid Debit', 'Unknown')",
    ),
    "issuer_bank_type": """CASE
        WHEN issuer_bank_type ILIKE '%national%' THEN 'National'
        WHEN issuer_bank_type ILIKE '%online%' THEN 'Online'
        WHEN issuer_bank_type ILIKE '%regional%' THEN 'Regional'
        ELSE 'Unknown' END""",
    "issuer_risk_rating": _map_label(
        f"lower({strip('issuer_risk_rating')})", vocabulary.RISK_RATINGS
    ),
}
_RAW_BANK_NAME = f"""CASE
    WHEN regexp_matches(upper(r.issuer_bank_state), '{"|".join(vocabulary.BANK_KEYWORDS)}')
        THEN upper({strip("r.issuer_bank_state")})
    WHEN upper({strip("r.issuer_bank_name")}) NOT IN ('', 'NO', 'NONE', 'NAN')
        THEN upper({strip("r.issuer_bank_name")})
    END"""
_BANK = _map_label(_RAW_BANK_NAME, vocabulary.BANK_NAMES, "word")
_ISSUER = {
    "issuer_bank_name": _BANK,
    "issuer_bank_state": _map_label(_BANK, vocabulary.BANK_STATES, "NULL"),
}

NORMALIZE_CARD_LABELS = _build_label_mapping("cards_data", _CARD_LABELS)

REPAIR_CARD_ISSUERS = f"""
    SELECT r.issuer_bank_name AS raw_name, r.issuer_bank_state AS raw_state,
        {_format_select_list(_ISSUER)}, row_count
    FROM (
        SELECT issuer_bank_name, issuer_bank_state, count(*) AS row_count
        FROM cards_data GROUP BY ALL
    ) r
"""

PARSE_CARD_TERMS = f"""
    SELECT src_order, {_CREDIT_LIMIT} AS credit_limit,
        coalesce(
            {_parse_month_label("expires", "[A-Za-z]{3}-[0-9]{2}", "%b-%y")}, nullif({strip("expires")}, '')
        ) AS expires,
        coalesce(
            {_parse_month_label("opened", "[A-Za-z]{3}-[0-9]{2}", "%b-%y")},
            {_parse_month_label("opened", "[A-Za-z]{3} [0-9]{1,2} [0-9]{4}", "%b %d %Y")}
        ) AS acct_open_date
    FROM (SELECT *, {strip("acct_open_date")} AS opened FROM cards_data)
"""

PARSED_CARDS = over(
    """
    SELECT src_order, id, client_id, card_brand, card_type, card_number, expires, cvv, has_chip,
        num_cards_issued, credit_limit, acct_open_date, year_pin_last_changed, card_on_dark_web,
        issuer_bank_name, issuer_bank_state, issuer_bank_type, issuer_risk_rating
    FROM typed JOIN (SELECT * EXCLUDE (credit_limit) FROM terms) USING (src_order)
    WHERE id IS NOT NULL AND client_id IS NOT NULL
    """,
    terms=PARSE_CARD_TERMS,
    typed=f"""
    SELECT src_order, {_format_select_list(TYPED_VALUES["cards_data"])}, cvv,
        {_drop_float_suffix("card_number")} AS card_number,
        {title_case(strip("has_chip"))} AS has_chip,
        {title_case(strip("card_on_dark_web"))} AS card_on_dark_web,
        {_format_select_list(_CARD_LABELS | _ISSUER)}
    FROM cards_data r
    """,
)

CLEAN_CARDS = f"""
    SELECT * FROM ({PARSED_CARDS}) QUALIFY src_order = min(src_order) OVER (PARTITION BY id)
"""

_EDUCATION_LAST_PART = strip("string_split(education_level, ',')[-1]")
_USER_LABELS = {
    "employment_status": _map_label(
        f"lower({strip('employment_status')})", vocabulary.EMPLOYMENT_STATUSES, "NULL"
    ),
    "education_level": _map_label(
        f"regexp_replace(lower({_EDUCATION_LAST_PART}), '{SPACE}+', ' ', 'g')",
        vocabulary.EDUCATION_LEVELS,
    ),
}

NORMALIZE_USER_LABELS = _build_label_mapping("users_data", _USER_LABELS)

PARSED_USERS = over(
    f"SELECT {', '.join(schemas.CLEAN_USERS.columns)} FROM typed WHERE id IS NOT NULL",
    typed=f"""
    SELECT src_order, {_format_select_list(TYPED_VALUES["users_data"] | _USER_LABELS)},
        {title_case(strip("gender"))} AS gender, {strip("address")} AS address
    FROM users_data
    """,
)

CLEAN_USERS = _deduplicate(PARSED_USERS)

_DESCRIPTION = """replace(coalesce(description, ''), '"', '')"""

PARSED_MCC = over(
    "SELECT * FROM typed WHERE code IS NOT NULL",
    typed=f"""
    SELECT src_order, {_format_select_list(TYPED_VALUES["mcc_data"])},
        {title_case(strip(_DESCRIPTION))} AS description,
        {strip("coalesce(notes, 'N/A')")} AS notes,
        lower({strip("coalesce(updated_by, 'unknown')")}) AS updated_by
    FROM mcc_data
    """,
)

CLEAN_MCC = _deduplicate(PARSED_MCC)

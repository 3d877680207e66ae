"""Tests for the cleaning rules and jobs. The card numbers and misspellings are synthetic."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, concat_ws, lit, sort_array

from tallyhouse import schemas
from tallyhouse.cleaning import (
    CARDS,
    CATEGORIES,
    TRANSACTIONS,
    USERS,
    cards,
    queries,
    sql,
    users,
)
from tallyhouse.cleaning.categories import category_code
from tallyhouse.cleaning.transactions import channel, county
from tallyhouse.functions.text import drop_float_suffix
from tests.support import assert_rule, parametrize_jobs_with_sql, table

RULE_CASES = {
    channel: {
        " Swipe Transaction\t": "Swipe",
        "chip transaction": "chip transaction",
        None: None,
    },
    county: {
        "Ash County": "Ash",
        "ash county": "Ash County",
        "Countyline": "Countyline",
        "éCounty": "Écounty",
        "o'dun": "O'Dun",
        "ONLINE": "Online",
        "": "",
        None: "Unknown",
    },
    drop_float_suffix: {
        "501.0": "501",
        "501.0 ": "501.0",
        "5.0.0": "5.0",
        "5.0\n": "5.0",
    },
    cards.card_brand: {
        "V!SA": "Visa",
        "ame x": "Amex",
        "master_card": "Unknown",
        None: "Unknown",
    },
    cards.card_type: {
        "credit_card": "Credit",
        "Apple": "Prepaid Debit",
        "gift": "Unknown",
    },
    cards.bank_type: {
        "International": "National",
        "regional online": "Online",
        None: "Unknown",
    },
    cards.risk_rating: {"Low Risk": "Low", " MED": "Medium", "med risk": "Unknown"},
    cards.credit_limit: {
        "$24,295": 24295,
        "1.234565K": Decimal("1234.57"),
        "-5k": -5000,
        "-0": 0,
        **dict.fromkeys(["-500", "$-0.001", "ten thousand", "k5", "5kk", "k"]),
    },
    cards.expiry_month: {
        "Dec-68": "12/2068",
        "jAN-69": "01/1969",
        " Dec-22": "Dec-22",
        "Foo-22": "Foo-22",
        " ": None,
    },
    cards.opening_month: {
        " Sep-98": "09/1998",
        "FEB 03 2010": "02/2010",
        **dict.fromkeys(["Feb 30 2010", "Feb  3 2010", "09/2002", "not available"]),
    },
    users.dollars: {
        "$59,696": 59696,
        "45.5K": 45500,
        "k5k": 5000,
        "-500": -500,
        "unknown": None,
    },
    users.employment_status: {"Empl0yed": "Employed", " Ret.": "Retired", "3": None},
    users.education_level: {
        "3,Retired, Masters": "Master",
        "HIGH \tSCHOOL": "High School",
        **dict.fromkeys(["master,", "master’s degree", None], "Unknown"),
    },
    category_code: {
        '"""5411"""': 5411,
        "MCC 5411": 5411,
        "mcc5411": None,
        " MCC5411": None,
    },
}


@pytest.mark.parametrize("rule", RULE_CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    assert_rule(spark, rule, RULE_CASES[rule])


def parse_and_collect(spark, cleaner, rows, *columns):
    raw_df = table(spark, cleaner.source, rows)
    return cleaner.parse(raw_df).orderBy(schemas.SRC_ORDER).select(*columns).collect()


def test_merchant_state_is_split_into_state_and_country(spark):
    rows = [
        {"merchant_state": state} for state in (" ny", "ITALY", "PR", "unknown", None)
    ]
    assert parse_and_collect(
        spark, TRANSACTIONS, rows, "merchant_state", "merchant_country"
    ) == [
        ("NY", "USA"),
        (None, "Italy"),
        (None, "Pr"),
        (None, None),
        (None, None),
    ]


def test_only_negative_amounts_after_rounding_are_refunds(spark):
    rows = [{"amount": amount} for amount in ("$-0.005", "-0.004", "0", "($5)", None)]
    flags = [
        flag for (flag,) in parse_and_collect(spark, TRANSACTIONS, rows, "is_refund")
    ]
    assert flags == [True, False, False, False, False]


def test_issuer_name_and_state_are_normalized(spark):
    expected_by_input = {
        ("pnc bk", "TX"): ("PNC BANK", "PA"),
        ("No", "Chase Bk"): ("CHASE BANK", "NY"),
        ("Acme", "TX"): ("ACME", None),
        ("No", "Wells Fargo"): (None, None),
    }
    columns = ("issuer_bank_name", "issuer_bank_state")
    rows = [dict(zip(columns, raw_values)) for raw_values in expected_by_input]
    assert parse_and_collect(spark, CARDS, rows, *columns) == list(
        expected_by_input.values()
    )


def test_category_defaults_fill_nulls_but_not_empty_strings(spark):
    rows = [
        {},
        {"description": '"men\'s ready-to-wear"', "notes": "", "updated_by": " DESK"},
    ]
    assert parse_and_collect(
        spark, CATEGORIES, rows, "description", "notes", "updated_by"
    ) == [
        ("", "N/A", "unknown"),
        ("Men'S Ready-To-Wear", "", "desk"),
    ]


@pytest.mark.parametrize(
    "cleaner, rows, kept",
    [
        (
            TRANSACTIONS,
            [
                {"id": "1", "date": "2022-01-01 10:00", "amount": "10"},
                {"id": "1.9", "date": "1/1/2022", "amount": "20"},
                {"id": "1", "date": "2022-01-02"},
                {"id": "one"},
            ],
            [1, 3],
        ),
        (
            CARDS,
            [
                {"id": "1"},
                {"id": "1", "client_id": "5"},
                {"id": "1", "client_id": "6", "cvv": "1"},
            ],
            [2],
        ),
        (
            USERS,
            [{"id": "1", "gender": "m"}, {"id": "01", "gender": " M"}, {"id": "1"}],
            [1, 3],
        ),
    ],
    ids=["transactions", "cards", "users"],
)
def test_deduplication_keeps_first_valid_row(
    spark, warehouse, caplog, cleaner, rows, kept
):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        stored_df = cleaner.store(table(spark, cleaner.source, rows), warehouse)
    assert stored_df.agg(sort_array(collect_list(schemas.SRC_ORDER))).first()[0] == kept
    assert f"{len(rows)} rows read, {len(kept)} kept" in caplog.text


@parametrize_jobs_with_sql(
    (queries.clean_transactions, sql.CLEAN_TRANSACTIONS),
    (queries.clean_cards, sql.CLEAN_CARDS),
    (queries.clean_users, sql.CLEAN_USERS),
    (queries.clean_mcc, sql.CLEAN_MCC),
    (queries.parse_transaction_values, sql.PARSE_TRANSACTION_VALUES),
    (queries.parse_card_terms, sql.PARSE_CARD_TERMS),
    (queries.normalize_merchant_locations, sql.NORMALIZE_MERCHANT_LOCATIONS),
    (queries.normalize_card_labels, sql.NORMALIZE_CARD_LABELS),
    (queries.normalize_user_labels, sql.NORMALIZE_USER_LABELS),
    (queries.repair_card_issuers, sql.REPAIR_CARD_ISSUERS),
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)


# Every known spelling, listed independently of the production vocabulary to catch typos in either.
SPELLING_VARIANTS = {
    cards.card_brand: {
        "Amex": "americanexpress|amex|amx",
        "Discover": "disc|discover",
        "Mastercard": "mastercard|mc",
        "Visa": "v|v!sa|vis|visa|visacard|vissa|vvisa",
    },
    cards.card_type: {
        "Credit": "cardcredit|cc|cedit|cr|crdeit|cred|credit|creditcard|credt",
        "Debit": "bankdebit|d|db|deb|debiit|debit|debitcard|debti|deibt",
        "Prepaid Debit": "pp|prepaid|prepayed|prepiad",
    },
    cards.risk_rating: {
        "Low": "low|low risk",
        "Medium": "med|medium|medium risk",
        "High": "high|high risk",
    },
    users.employment_status: {
        "Employed": "empl0yed|employed",
        "Retired": "ret.|retird|retired",
        "Self-Employed": "self employed|self-employd|self-employed",
        "Student": "student|studnt",
        "Unemployed": "un-employed|unemployd|unemployed",
    },
    users.education_level: {
        "High School": "high school|highschool|hs",
        "Associate": "assoc degree|associate|associate degree",
        "Bachelor": "ba/bs|bachelor|bachelor degree|bachelor's degree|bachelors",
        "Master": "master|master degree|master's degree|masters|ms/ma",
        "Doctorate": "doctorate|doctorate degree",
    },
    lambda name: concat_ws("/", *cards.normalize_issuer(name, lit("")).values()): {
        "ALLY BANK/MI": "ally|ally bank|ally bk",
        "BANK OF AMERICA/NC": "bank of america|bk of america",
        "CAPITAL ONE/VA": "capital one",
        "CHASE BANK/NY": "chase|chase bank|chase bk",
        "CITIBANK/NY": "citi|citibank",
        "DISCOVER BANK/IL": "discover|discover bank|discover bk",
        "JPMORGAN CHASE/NY": "jp morgan|jp morgan chase|jpmorgan chase",
        "PNC BANK/PA": "pnc|pnc bank|pnc bk",
        "TRUIST/NC": "truist",
        "U.S. BANK/MN": "u.s. bank|u.s. bk|us bk",
        "WELLS FARGO/CA": "wells fargo",
    },
}


@pytest.mark.parametrize("rule", SPELLING_VARIANTS)
def test_spelling_variants_map_to_canonical_labels(spark, rule):
    expected = {
        text: label
        for label, variants in SPELLING_VARIANTS[rule].items()
        for text in variants.split("|")
    }
    assert_rule(spark, rule, expected)

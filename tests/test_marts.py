"""Tests for the twelve marts, using reference SQL and hand-computed results on a small star schema."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.marts import merchant, queries, sql
from tallyhouse.plans.views import publish_views
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, parametrize_jobs_with_sql, table

JANUARY = date(2020, 1, 10)
MARCH = date(2020, 3, 5)
SALES_COLUMNS = (
    "date",
    "client_id",
    "card_id",
    "merchant_id",
    "amount",
    "use_chip",
    "errors",
)
SALES_ROWS = [
    (JANUARY, 10, 100, 1, 10, "Chip", "Bad PIN"),
    *[(JANUARY, 10, 100, 1, 10, "Chip", None)] * 4,
    (MARCH, 10, 101, 1, 100, "Online", None),
    (MARCH, 10, 100, 1, -20, "Chip", None),
    (JANUARY, 20, 200, 2, 50, "Swipe", None),
    (MARCH, 99, 999, 3, 30, "Online", None),
]
NET_MEAN = Decimal("18.571429")

# Mart name -> (subset of columns to compare, all expected rows).
EXPECTED_RESULTS = {
    "monthly_revenue": (
        "month_name total_transactions total_revenue total_refunds refund_amount",
        [("January", 6, 100, 0, 0), ("March", 2, 130, 0, 0)],
    ),
    "finance_refund_rate": (
        "month total_transactions refund_count refund_rate",
        [(1, 6, 0, 0), (3, 3, 1, Decimal("33.33"))],
    ),
    "finance_revenue_by_state": (
        "state total_transactions total_revenue avg_transaction_value",
        [("NY", 6, 150, 25)],
    ),
    "finance_revenue_by_category": (
        "category_id total_transactions total_revenue avg_transaction_value refund_count",
        [(1, 7, 130, NET_MEAN, 1), (2, 1, 50, 50, 0)],
    ),
    "customer_ltv": (
        "user_id total_transactions lifetime_spend total_refunded last_transaction_date",
        [(10, 7, 150, -20, MARCH), (20, 1, 50, 0, JANUARY)],
    ),
    "customer_channel_behaviour": (
        "channel transaction_count avg_spend channel_pct",
        [
            ("Chip", 5, 10, Decimal("83.33")),
            ("Online", 1, 100, Decimal("16.67")),
            ("Swipe", 1, 50, 100),
        ],
    ),
    "customer_active_cards": (
        "user_id reported_num_cards cards_with_transactions safe_cards compromised_cards",
        [(10, 3, 2, 1, 1), (20, 1, 1, 1, 0)],
    ),
    "customer_suspicious_transactions": (
        "transaction_key avg_amount is_amount_outlier is_card_compromised risk_score",
        [
            *((key, 25, 0, 0, 0) for key in range(1, 6)),
            (6, 25, 1, 1, 2),
            (8, 50, 0, 0, 0),
        ],
    ),
    "merchant_volume": (
        "merchant_id total_transactions total_revenue avg_transaction_value unique_customers",
        [(1, 7, 130, NET_MEAN, 1), (2, 1, 50, 50, 1), (3, 1, 30, 30, 1)],
    ),
    "merchant_industry_growth": (
        "category_id month monthly_revenue prev_month_revenue mom_growth_pct",
        [(1, 1, 50, None, None), (1, 3, 100, 50, 100), (2, 1, 50, None, None)],
    ),
    "merchant_error_rates": (
        "merchant_id total_transactions error_count error_rate_pct",
        [(1, 7, 1, Decimal("14.29")), (2, 1, 0, 0), (3, 1, 0, 0)],
    ),
    "merchant_geo_revenue": (
        "county merchant_count total_transactions total_revenue pct_of_total_revenue",
        [("Ash", 1, 6, 150, 75), ("Lucca", 1, 1, 50, 25)],
    ),
}


@pytest.fixture(scope="module")
def small_star(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("star"))

    def seed_table(spec, columns, rows):
        warehouse.table(spec).replace(
            table(spark, spec, (dict(zip(columns, row)) for row in rows))
        )

    sales = [
        (key, key, row[4] < 0, *row) for key, row in enumerate(SALES_ROWS, start=1)
    ]
    for spec in (schemas.FACTS, schemas.CLEAN_TRANSACTIONS):
        seed_table(spec, ("transaction_key", "id", "is_refund", *SALES_COLUMNS), sales)
    seed_table(
        schemas.DIM_USERS,
        ("user_key", "id", "num_credit_cards"),
        [(1, 10, 3), (2, 20, 1), (3, 30, 1)],
    )
    seed_table(
        schemas.DIM_CARDS,
        ("id", "client_id", "card_on_dark_web"),
        [(100, 10, "No"), (101, 10, "Yes"), (102, 10, "No"), (200, 20, "No")],
    )
    seed_table(
        schemas.DIM_MERCHANT,
        ("id", "description", "county", "state", "country"),
        [
            (1, "Food", "Ash", "NY", "USA"),
            (2, "Food", "Lucca", None, "Italy"),
            (3, None, "Online"),
        ],
    )
    publish_views(warehouse)
    return warehouse


@pytest.mark.parametrize("name", sql.MARTS)
def test_mart_matches_hand_computed_results(small_star, name):
    columns, expected = EXPECTED_RESULTS[name]
    spark = small_star.spark
    for mart_df in (getattr(queries, name)(spark, small_star.root), spark.table(name)):
        assert_same_rows(mart_df.select(*columns.split()).collect(), expected)


def test_transactions_with_duplicate_id_share_errors(spark):
    rows = [
        dict(id=1, merchant_id=5),
        dict(id=1, merchant_id=5),
        dict(id=1, errors=" "),
    ]
    counts_df = merchant.count_errors(table(spark, schemas.CLEAN_TRANSACTIONS, rows))
    assert counts_df.filter("merchant_id = 5").collect() == [
        (5, 6, 2, Decimal("33.33"))
    ]


@parametrize_jobs_with_sql(
    *((getattr(queries, name), query) for name, query in sql.MARTS.items())
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)

"""Tests for incremental deliveries of transactions, cards and customers."""

import shutil
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.cleaning import CARDS, CUSTOMERS
from tallyhouse.functions.sql import over
from tallyhouse.layers import StoredLayers
from tallyhouse.marts import queries as marts
from tallyhouse.marts.sql import MERCHANT_ERROR_RATES, MERCHANT_VOLUME, MONTHLY_REVENUE
from tallyhouse.plans import deliveries, dimensions, queries, sql
from tests.faults import SimulatedCrash, stop_at_load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs_with_sql,
    table,
)

EARLY, LATE = date(2024, 1, 8), date(2024, 1, 15)


@parametrize_jobs_with_sql(
    (queries.merge_transaction_deliveries, sql.MERGE_TRANSACTION_DELIVERIES),
    (queries.restate_monthly_revenue, sql.RESTATE_MONTHLY_REVENUE),
    (queries.upsert_dim_cards, sql.UPSERT_DIM_CARDS),
    (queries.upsert_dim_users, sql.UPSERT_DIM_USERS),
    (queries.dim_users_history, sql.DIM_USERS_HISTORY),
    (queries.monthly_spend_by_employment, sql.MONTHLY_SPEND_BY_EMPLOYMENT),
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)


def as_single_export_sql(query: str) -> str:
    """Rewrite a query to treat all delivered transactions as part of the initial export."""
    all_transactions_sql = """
        SELECT * EXCLUDE (delivered_on)
            REPLACE (row_number() OVER (ORDER BY delivered_on NULLS FIRST, src_order) AS src_order)
        FROM (FROM transactions_data UNION ALL BY NAME FROM transactions_updates)
    """
    return over(
        over(query, transactions_data="FROM everything"),
        everything=all_transactions_sql,
    )


def test_incremental_refresh_matches_full_refresh_after_crash(
    spark, warehouse, awkward_dir
):
    with stop_at_load(schemas.FACTS, f"delivery-{LATE}"), pytest.raises(SimulatedCrash):
        queries.warehouse_incremental_refresh(spark, awkward_dir, warehouse.root)
    keys_df = queries.warehouse_incremental_refresh(spark, awkward_dir, warehouse.root)

    assert_matches_sql(keys_df, sql.WAREHOUSE_INCREMENTAL_REFRESH, awkward_dir)
    for job, query in (
        (marts.merchant_volume, MERCHANT_VOLUME),
        (marts.merchant_error_rates, MERCHANT_ERROR_RATES),
    ):
        assert_matches_sql(
            job(spark, warehouse.root), sql.with_deliveries_applied(query), awkward_dir
        )


def test_incremental_refresh_completes_partial_updates_and_matches_rebuild(
    spark, warehouse, awkward_dir
):
    standalone_jobs = (queries.merge_transaction_deliveries, queries.upsert_dim_cards)
    for job in (
        queries.build_star_schema,
        *standalone_jobs,
        queries.warehouse_incremental_refresh,
    ):
        keys_df = job(spark, awkward_dir, warehouse.root)
    assert_matches_sql(keys_df, sql.WAREHOUSE_INCREMENTAL_REFRESH, awkward_dir)
    clean_df, facts_df = map(
        warehouse.read, (schemas.CLEAN_TRANSACTIONS, schemas.FACTS)
    )
    assert clean_df.select(schemas.SRC_ORDER).distinct().count() == facts_df.count()

    for spec in (schemas.DIM_CARDS, schemas.DIM_USERS, schemas.DIM_MERCHANT):
        rebuilt_df = StoredLayers(warehouse).derive(spec).drop("user_key")
        assert_same_rows(
            rebuilt_df.collect(), warehouse.read(spec).drop("user_key").collect()
        )


def test_incremental_refresh_skips_missing_deliveries(spark, awkward_dir, tmp_path):
    ignore_deliveries = shutil.ignore_patterns("*_updates*", "*_onboarding*")
    shutil.copytree(awkward_dir, tmp_path / "data", ignore=ignore_deliveries)
    keys_df = queries.warehouse_incremental_refresh(spark, str(tmp_path / "data"))
    assert_matches_sql(keys_df, sql.BUILD_STAR_SCHEMA, awkward_dir)


def test_restatement_recovers_from_crash_between_log_and_table_writes(
    spark, warehouse, awkward_dir
):
    with stop_at_load(deliveries.MONTHLY_REVENUE, f"delivery-{EARLY}"), pytest.raises(
        SimulatedCrash
    ):
        queries.restate_monthly_revenue(spark, awkward_dir, warehouse.root)
    for _ in range(2):
        log_df = queries.restate_monthly_revenue(spark, awkward_dir, warehouse.root)
    assert_matches_sql(log_df, sql.RESTATE_MONTHLY_REVENUE, awkward_dir)
    monthly_revenue_df = warehouse.read(deliveries.MONTHLY_REVENUE)
    assert_matches_sql(
        monthly_revenue_df, as_single_export_sql(MONTHLY_REVENUE), awkward_dir
    )


def make_delivery(spark, cleaner, delivered_on, *rows):
    return deliveries.Delivery(
        delivered_on, cleaner.clean(table(spark, cleaner.source, rows))
    )


def test_older_card_delivery_only_inserts_missing_cards(spark, warehouse):
    for delivered_on, ids in ((LATE, "1"), (EARLY, "12")):
        rows = (dict(id=card_id, client_id=str(delivered_on.day)) for card_id in ids)
        dimensions.upsert_cards(
            warehouse, make_delivery(spark, CARDS, delivered_on, *rows)
        )
    cards_df = warehouse.read(dimensions.DELIVERED_CARDS).select("id", "client_id")
    assert sorted(cards_df.collect()) == [(1, LATE.day), (2, EARLY.day)]


def test_customer_surrogate_keys_are_stable_across_out_of_order_deliveries(
    spark, warehouse
):
    for delivered_on, ids in ((LATE, "95"), (EARLY, "59317"), (LATE, "95")):
        rows = (
            dict(id=customer_id, credit_score=str(delivered_on.day))
            for customer_id in ids
        )
        dimensions.upsert_customers(
            warehouse, make_delivery(spark, CUSTOMERS, delivered_on, *rows)
        )
    customers_df = warehouse.read(schemas.DIM_USERS).select(
        "user_key", "id", "credit_score"
    )
    assert sorted(customers_df.collect()) == [
        (1, 5, 15),
        (2, 9, 15),
        (3, 1, 8),
        (4, 3, 8),
        (5, 7, 8),
    ]


def test_scd2_rejects_out_of_order_delivery(spark, warehouse):
    newer_delivery = make_delivery(spark, CUSTOMERS, LATE, dict(id="1", gender="F"))
    dimensions.apply_scd2_changes(warehouse, newer_delivery)
    with pytest.raises(ValueError, match="already has"):
        dimensions.apply_scd2_changes(
            warehouse, make_delivery(spark, CUSTOMERS, EARLY, dict(id="1"))
        )

"""Tests for the full refresh, failure recovery, published views and the masked export.

All failures, card numbers and secrets are synthetic.
"""

import hmac
from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.layers import Layers
from tallyhouse.marts.definitions import MART_VIEWS
from tallyhouse.marts.sql import MARTS
from tallyhouse.plans import incremental, masking, queries, refresh, sql, stages, views
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.awkward import DELIVERY_DAYS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs_with_sql,
    physical_plan,
    table,
    write_lines,
    write_table,
)


@parametrize_jobs_with_sql(
    (queries.build_star_schema, sql.BUILD_STAR_SCHEMA),
    (queries.publish_marts, sql.PUBLISH_MARTS),
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    session = spark.newSession()
    queries.publish_marts(session, awkward_dir)
    return session


@pytest.mark.parametrize("name", MARTS)
def test_published_view_matches_mart_sql(published, awkward_dir, name):
    assert_matches_sql(published.sql(f"SELECT * FROM {name}"), MARTS[name], awkward_dir)


def test_failed_view_does_not_block_other_views(spark, warehouse, caplog):
    warehouse.table(schemas.FACTS).replace(table(spark, schemas.FACTS, []))
    view_names = views.publish_views(warehouse)
    assert view_names == ["monthly_revenue", "finance_refund_rate"]
    assert "customer_ltv could not be published" in caplog.text


def test_second_refresh_overwrites_all_tables(spark, warehouse, tmp_path, caplog):
    export_path = tmp_path / "in/transactions_data.csv"
    for amount in ("$1.00", "$2.00"):
        write_lines(
            export_path, "id,date,amount", *[f"1,2022-01-05,{amount}"] * 2, "x,,"
        )
        counts_df = refresh.refresh_warehouse(warehouse, export_path.parent)
    assert "transactions_data.csv is damaged" in caplog.text
    assert "users_data.csv is missing" in caplog.text
    assert counts_df.count() == 12
    assert_same_rows(
        counts_df.filter("row_count > 0").select("table_name", "row_count").collect(),
        [("transactions_data", 3), ("transactions", 1), ("facts_table", 1)],
    )
    assert spark.sql("SELECT total_revenue FROM monthly_revenue").collect() == [(2,)]


def test_views_reflect_updates_and_refreshes_across_sessions(
    spark, warehouse, tmp_path
):
    def run_full_refresh(amount):
        for spec in schemas.RAW_TABLES:
            write_table(
                tmp_path, spec, [dict(id="7", client_id="7", amount=amount, gender="F")]
            )
        refresh.refresh_from_raw(warehouse, Layers(spark, tmp_path))

    def query_ltv(session):
        return session.sql("SELECT gender, lifetime_spend FROM customer_ltv").collect()

    run_full_refresh("1")
    views.publish_views(warehouse)
    reader = spark.newSession()
    assert sorted(
        views.register_published_views(Warehouse(reader, warehouse.root))
    ) == sorted(MARTS)
    assert query_ltv(reader) == [("F", 1)]

    update_row = dict(id="7", client_id="7", card_id="1", amount="2", gender="M")
    for spec in (schemas.TRANSACTION_UPDATES, schemas.USER_UPDATES):
        write_table(tmp_path, spec, [update_row | dict(delivered_on=DELIVERY_DAYS[0])])
    incremental.apply_deliveries(warehouse, Layers(spark, tmp_path))
    assert query_ltv(reader) == query_ltv(spark) == [("M", 3)]
    run_full_refresh("5")
    assert query_ltv(reader) == [("F", 5)]


def test_refresh_raises_with_name_of_failed_view(warehouse, tmp_path, monkeypatch):
    write_lines(tmp_path / "in/mcc_data.csv", "code")
    monkeypatch.setitem(
        MART_VIEWS, "merchant_volume", "SELECT no_such_column FROM {facts}"
    )
    with pytest.raises(stages.StageFailed, match="mart.merchant_volume"):
        refresh.refresh_warehouse(warehouse, tmp_path / "in")


def test_refresh_raises_when_directory_has_no_exports(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_warehouse(warehouse, tmp_path)


def test_interrupted_refresh_resumes_on_next_run(
    spark, warehouse, sample_dir, monkeypatch
):
    original_write_files = Table.write_files
    written_specs = []

    def fail_first_fact_load(self, df, path):
        written_specs.append(self.spec)
        if self.spec is schemas.FACTS and written_specs.count(self.spec) == 1:
            original_write_files(self, df.filter("is_refund"), path)
            raise RuntimeError("stopped")
        original_write_files(self, df, path)

    monkeypatch.setattr(Table, "write_files", fail_first_fact_load)
    source = Layers(spark, sample_dir)
    with pytest.raises(stages.StageFailed, match="curated.facts_table") as exc_info:
        refresh.refresh_from_raw(warehouse, source)
    assert not warehouse.table(schemas.FACTS).exists()
    assert written_specs.index(schemas.FACTS) == 7

    refresh.refresh_from_raw(warehouse, source, exc_info.value.run_id)
    assert written_specs[8:] == [schemas.FACTS]
    totals_df = refresh.compute_control_totals(warehouse.read(schemas.FACTS))
    assert_matches_sql(totals_df, sql.CONTROL_TOTALS, sample_dir)


@pytest.mark.parametrize(
    "failures, attempts, succeeds",
    [
        (
            [
                ConnectionError(),
                RuntimeError("ExecutorLostFailure (executor 3 exited)"),
            ],
            3,
            True,
        ),
        ([TimeoutError()] * 4, 3, False),
        ([ValueError()], 1, False),
    ],
)
def test_only_transient_failures_are_retried(
    warehouse, monkeypatch, failures, attempts, succeeds
):
    monkeypatch.setattr(stages, "RETRY_PAUSE_SECONDS", 0)
    calls = []

    def flaky_load(spec):
        calls.append(spec)
        if len(calls) <= len(failures):
            raise failures[len(calls) - 1]

    if succeeds:
        stages.load_layer(warehouse, [schemas.FACTS], flaky_load, "run")
    else:
        with pytest.raises(stages.StageFailed):
            stages.load_layer(warehouse, [schemas.FACTS], flaky_load, "run")
    assert len(calls) == attempts


@pytest.mark.parametrize(
    "secret", [b"made up", b"made up and longer than one block " * 3]
)
def test_masked_export_does_not_leak_card_numbers_or_secret(spark, tmp_path, secret):
    masks = {"9900001111222234": "************2234", "12é45": "*2é45", "1234": "****"}
    rows = [
        dict(id=i, card_number=text, cvv="987")
        for i, text in enumerate([*masks, "", None])
    ]
    cards_df = table(spark, schemas.DIM_CARDS, rows)
    exported_df = masking.export_masked_cards(cards_df, str(tmp_path), secret)

    tokens = (
        hmac.new(secret, number.encode(), "sha256").hexdigest() for number in masks
    )
    actual = exported_df.orderBy("id").select("masked_number", "card_token").collect()
    assert actual == [*zip(masks.values(), tokens), (None, None), (None, None)]
    for path in Path(tmp_path).rglob("*.parquet"):
        assert spark.read.parquet(str(path)).columns == list(
            masking.MASKED_CARDS.columns
        )
    padded_key = bytes(byte ^ 0x36 for byte in secret[:7]).hex()
    assert padded_key not in physical_plan(masking.mask_cards(cards_df, secret)).lower()


def test_masked_export_overwrites_previous_export(spark, tmp_path):
    cards_df = table(spark, schemas.DIM_CARDS, [dict(id=1, card_number="99001")])
    for secret in (b"made up, old", b"made up, new"):
        masking.export_masked_cards(cards_df, str(tmp_path), secret)
    (card,) = spark.read.parquet(masking.get_export_path(tmp_path)).collect()
    assert card.card_token == hmac.new(secret, b"99001", "sha256").hexdigest()


def test_mask_cards_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        masking.mask_cards(table(spark, schemas.DIM_CARDS, []), b"")

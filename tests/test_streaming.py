"""Streaming tests covering late data, duplicate files, restarts and mid-batch failures."""

import os
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.cleaning import TRANSACTIONS
from tallyhouse.cleaning.sql import TIMESTAMPED_TRANSACTIONS
from tallyhouse.layers import Layers
from tallyhouse.marts.sql import CUSTOMER_LTV
from tallyhouse.sources.ingest import (
    load_table,
    rejected_lines_spec,
    with_folder_column,
)
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import (
    alerts,
    batches,
    exports,
    marts,
    sessions,
    sql,
    transactions,
)
from tests.faults import stop_at_load
from tests.support import (
    assert_matches_sql,
    physical_plan,
    table,
    write_lines,
    write_table,
)

UPDATERS = (
    marts.update_daily_revenue,
    marts.update_lifetime_value,
    marts.update_error_windows,
    sessions.update_card_sessions,
    alerts.update_alerts,
)
LIVE_TABLES = {
    transactions.LIVE_TRANSACTIONS: TIMESTAMPED_TRANSACTIONS,
    marts.DAILY_REVENUE: sql.DAILY_REVENUE,
    marts.LIFETIME_VALUE: CUSTOMER_LTV,
    marts.ERROR_WINDOWS: sql.MERCHANT_ERROR_WINDOWS,
    sessions.CARD_SESSIONS: sql.CARD_SESSIONS,
    alerts.ALERTS: sql.SUSPICIOUS_ALERTS,
}


@pytest.fixture(scope="module")
def streamed(scattered, awkward_dir, tmp_path_factory):
    """Stream the edge-case transactions into a warehouse in micro-batches, with compaction."""
    warehouse = Warehouse(scattered, tmp_path_factory.mktemp("live"))
    layers = Layers(scattered, awkward_dir)
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse.table(schemas.DIM_USERS).replace(layers.numbered_customers())
    warehouse.table(schemas.DIM_CARDS).replace(layers.cards())
    raw_table = pq.read_table(Path(awkward_dir) / "transactions_data.parquet")

    def run_stream(**files):
        for name, rows in files.items():
            pq.write_table(rows, landing_dir / f"{name}.parquet")
        stream = transactions.read_transaction_stream(scattered, str(landing_dir))
        transactions.process_transactions(
            stream, warehouse, UPDATERS, True
        ).awaitTermination()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "COMPACT_BEYOND_LOADS", 2)
        run_stream(first=raw_table[:1200], first_twice=raw_table[:100])
        with stop_at_load(transactions.LIVE_TRANSACTIONS), pytest.raises(
            StreamingQueryException
        ):
            run_stream(second=raw_table[1200:1230])
        run_stream()
        with stop_at_load(alerts.SPENDING_HISTORY), pytest.raises(
            StreamingQueryException
        ):
            run_stream(third=raw_table[1230:-60], sent_again=raw_table[1000:1300])
        run_stream(fourth=raw_table[-60:])
    return warehouse


@pytest.mark.parametrize("spec", LIVE_TABLES, ids=str)
def test_live_table_matches_batch_result(streamed, awkward_dir, spec):
    assert_matches_sql(streamed.read(spec), LIVE_TABLES[spec], awkward_dir)


@pytest.mark.parametrize(
    "spec",
    [transactions.LIVE_TRANSACTIONS, marts.MERCHANT_DAILY_COUNTS, alerts.ALERTS],
    ids=str,
)
def test_append_only_tables_are_compacted(streamed, spec):
    assert len(streamed.table(spec).labels()) <= 3


@pytest.mark.parametrize("update", UPDATERS[1:], ids=lambda update: update.__name__)
def test_micro_batch_reads_only_affected_partitions(streamed, monkeypatch, update):
    plans = []
    row = dict(client_id=1, card_id=1, merchant_id=1, amount=1, is_refund=False)
    event_time = datetime(2022, 5, 15)
    row |= dict(occurred_at=event_time, date=event_time.date())
    batch_df = table(streamed.spark, schemas.TIMED_TRANSACTIONS, [row])
    monkeypatch.setattr(
        Table, "append", lambda _, df, label: plans.append(physical_plan(df))
    )
    monkeypatch.setattr(Table, "read_load", lambda _, label: batch_df)
    update(streamed, batch_df, "probe")
    assert re.search(r"PartitionFilters: \[[^]]*\(part#\d+ = \d+\)", plans[-1])


def test_backlog_is_processed_in_batches_of_configured_size(spark, warehouse, tmp_path):
    for id_ in "12":
        (tmp_path / "in" / id_).mkdir(parents=True)
        write_table(tmp_path / "in" / id_, schemas.RAW_TRANSACTIONS, [dict(id=id_)])
    stream = transactions.read_transaction_stream(
        spark, f"{tmp_path}/in", batch_bytes=1
    )
    transactions.process_transactions(
        stream, warehouse, [], True, []
    ).awaitTermination()
    assert len(warehouse.table(transactions.LIVE_TRANSACTIONS).labels()) == 2


def test_starting_stream_leaves_session_config_unchanged(streamed):
    assert not any(
        streamed.spark.conf.get(name, None) for name in batches.STATE_SETTINGS
    )


def test_late_purchase_merges_two_sessions(spark, warehouse):
    start, middle, end = (
        datetime(2022, 1, 1, *time) for time in ((9, 0), (9, 30), (10, 0))
    )
    after_gap = datetime(2022, 1, 1, 10, 30, 1)
    for label, event_times in (("first", [start, end, after_gap]), ("late", [middle])):
        rows = (
            dict(card_id=1, occurred_at=ts, amount=1, is_refund=False)
            for ts in event_times
        )
        batch_df = table(spark, schemas.TIMED_TRANSACTIONS, rows)
        sessions.update_card_sessions(warehouse, batch_df, label)
    actual = sorted(warehouse.read(sessions.CARD_SESSIONS).collect())
    assert actual == [(1, start, end, 3, 3), (1, after_gap, after_gap, 1, 1)]


def test_each_export_is_loaded_exactly_once_in_arrival_order(warehouse, tmp_path):
    spec = schemas.RAW_MCC

    def run_stream():
        exports.start_export_ingestion(
            warehouse, f"{tmp_path}/in/*", spec, True
        ).awaitTermination()

    write_lines(tmp_path / "in/b/mcc_data.csv", "header", "1,,,", "cut short", "2,,,")
    with stop_at_load(exports.arrivals_spec(spec)), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_lines(tmp_path / "in/a/mcc_data.csv", "header", "3,,,")
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(tmp_path / "in/a/mcc_data.csv", (old_mtime, old_mtime))
    write_lines(tmp_path / "in/c/mcc_data.csv", "header")
    run_stream()
    run_stream()

    report_df = exports.build_arrival_report(warehouse, spec)
    assert sorted(report_df.collect()) == [("a", 1, 0), ("b", 2, 1), ("c", 0, 0)]
    stored_df = warehouse.read(with_folder_column(spec)).orderBy(schemas.SRC_ORDER)
    assert stored_df.select("folder", "code").collect() == [
        ("b", "1"),
        ("b", "2"),
        ("a", "3"),
    ]


def test_streamed_rows_are_ordered_after_batch_loaded_rows_even_on_replay(
    warehouse, tmp_path
):
    spec = schemas.RAW_TRANSACTIONS
    initial_lines = ("header", "1,,,,$1,,,,,,,", "2,,,,$2,,,,,,,")
    write_lines(tmp_path / "first/transactions_data.csv", *initial_lines)
    load_table(warehouse, f"{tmp_path}/first", spec)
    write_lines(
        tmp_path / "in/a/transactions_data.csv", "header", "2,,,,$999,,,,,,,", "cut"
    )
    with stop_at_load(rejected_lines_spec(spec)), pytest.raises(
        StreamingQueryException
    ):
        exports.start_export_ingestion(
            warehouse, f"{tmp_path}/in/*", spec, True
        ).awaitTermination()
    exports.start_export_ingestion(
        warehouse, f"{tmp_path}/in/*", spec, True
    ).awaitTermination()

    raw_df = warehouse.read(spec)
    assert sorted(row.src_order for row in raw_df.collect()) == [2, 3, 5]
    assert warehouse.read(rejected_lines_spec(spec)).collect() == [("a", 6, "cut")]
    assert sorted(row.amount for row in TRANSACTIONS.clean(raw_df).collect()) == [1, 2]


def test_error_windows_aggregate_only_days_near_an_error(spark, warehouse, monkeypatch):
    original_days_around = marts._days_around
    aggregated_months = set()

    def capture_months(*dfs):
        days_df = original_days_around(*dfs)
        aggregated_months.update(row.date.month for row in days_df.collect())
        return days_df

    monkeypatch.setattr(marts, "_days_around", capture_months)
    rows = [
        dict(merchant_id=1, date=datetime(2022, month, 15).date())
        for month in range(1, 13)
    ]
    rows[4]["errors"] = "Bad PIN"
    marts.update_error_windows(
        warehouse, table(spark, schemas.TIMED_TRANSACTIONS, rows), "first"
    )
    assert aggregated_months == {5}
    assert warehouse.read(marts.ERROR_WINDOWS).count() == marts.ERROR_WINDOW_DAYS


def test_stateful_operator_emits_only_previously_seen_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    batch_sizes, landing_dir = [], tmp_path / "in"

    def capture_batch_sizes(stream, warehouse, name, _, until_caught_up):
        def record_size(batch_df, _):
            batch_sizes.append(batch_df.count())

        return batches.for_each_batch(
            stream, warehouse, name, record_size, until_caught_up
        )

    monkeypatch.setattr(transactions, "for_each_batch", capture_batch_sizes)
    for ids in ("1231", "345"):
        (landing_dir / ids).mkdir(parents=True)
        write_table(
            landing_dir / ids, schemas.RAW_TRANSACTIONS, [dict(id=id_) for id_ in ids]
        )
        stream = transactions.read_transaction_stream(spark, str(landing_dir))
        transactions.process_transactions(
            stream, warehouse, [], True, []
        ).awaitTermination()
    assert batch_sizes == [4, 3 + 1]


def test_state_checkpoint_has_no_changelog_to_replay_on_restart(streamed):
    state_paths = Path(streamed.progress_folder("transactions"), "state").rglob("*")
    suffixes = {path.suffix for path in state_paths}
    assert ".sst" in suffixes and ".changelog" not in suffixes

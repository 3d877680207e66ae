"""Tests for warehouse tables, table constraints and scratch directories."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.schemas import LONG, TEXT, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files, scratch
from tallyhouse.sources.constraints import ConstraintError
from tallyhouse.sources.scratch import create_small_df
from tallyhouse.sources.warehouse import DELETED

NOTES = TableSpec(
    "layer",
    "notes",
    dict(key=LONG, note=TEXT),
    required=("note",),
    unique=("key",),
    serial="key",
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_small_df(spark, rows, "key long, note string")


def collect_sorted_rows(table):
    return sorted(table.read().collect())


def test_warehouse_read_raises_for_table_that_was_never_loaded(warehouse):
    assert collect_sorted_rows(warehouse.table(NOTES)) == []
    with pytest.raises(LookupError, match="layer.notes"):
        warehouse.read(NOTES)


def test_replace_preserves_snapshot_for_existing_readers(warehouse, notes):
    table = warehouse.table(NOTES)
    snapshot_df = table.replace(notes((1, "old"), (2, "old")), "first")
    table.replace(notes((1, "new")), "second")
    assert collect_sorted_rows(table) == [(1, "new")]
    assert snapshot_df.count() == 2
    assert [path.rpartition("-")[2] for path in table.obsolete_folders()] == ["first"]


def test_append_is_idempotent_per_label(warehouse, notes):
    table = warehouse.table(NOTES)
    for label, row in (("a", (1, "x")), ("b", (2, "y")), ("a", (3, "z"))):
        table.append(notes(row), label)
    assert collect_sorted_rows(table) == [(1, "x"), (2, "y")]
    assert table.read_load("b").collect() == [(2, "y")]


def test_label_with_path_traversal_is_rejected(warehouse, notes):
    with pytest.raises(ValueError, match="label"):
        warehouse.table(NOTES).replace(notes((1, "x")), "../elsewhere")


def test_merge_key_upserts_and_deletes_persist_after_compaction(warehouse, notes):
    table = warehouse.table(replace(NOTES, merge_key=("key",), serial=None))
    table.replace(notes((1, "old"), (2, "old"), (3, "old")))
    table.append(notes((1, "new"), (4, "new")), "a")
    table.append(notes((1, "newer"), (2, "")).withColumn(DELETED, col("key") == 2), "b")
    expected = [(1, "newer"), (3, "old"), (4, "new")]
    assert (
        collect_sorted_rows(table)
        == sorted(warehouse.spark.sql(table.as_sql()).collect())
        == expected
    )
    table.compact()
    assert (collect_sorted_rows(table), table.labels()) == (expected, ["b"])


def test_compaction_skips_large_base_load_and_preserves_tombstones(warehouse, notes):
    table = warehouse.table(
        replace(NOTES, merge_key=("key",), serial=None, partition="key % 3")
    )
    table.replace(notes(*((key, f"old {key}") for key in range(5000))), "large")
    table.append(notes((1, "gone")).withColumn(DELETED, lit(True)), "a")
    table.append(notes((2, "new")), "b")
    table.compact(beyond_loads=2)
    assert table.labels() == ["large", "b"]
    assert collect_sorted_rows(table)[:3] == [(0, "old 0"), (2, "new"), (3, "old 3")]


@pytest.mark.parametrize(
    "rows, problem",
    [
        ([(1, None)], "note has nulls"),
        ([(1, "x"), (None, "x")], "key has nulls or repeats"),
        ([(1, "x"), (3, "x"), (3, "y")], "key has nulls or repeats"),
        ([(1, "x"), (3, "x")], "key doesn't run from 1"),
    ],
)
def test_load_with_constraint_violation_is_not_published(
    warehouse, notes, rows, problem
):
    table = warehouse.table(NOTES)
    table.replace(notes((1, "good")))
    with pytest.raises(ConstraintError, match=problem):
        table.replace(notes(*rows))
    assert collect_sorted_rows(table) == [(1, "good")]


def test_load_with_missing_rows_is_not_published(warehouse, notes):
    with pytest.raises(ConstraintError, match="1 rows in place of 2"):
        warehouse.table(NOTES).replace(notes((1, "x")), expected_rows=2)
    assert not warehouse.table(NOTES).exists()


def test_verify_detects_duplicate_keys_across_loads(warehouse, notes):
    table = warehouse.table(NOTES)
    for label in "ab":
        table.append(notes((1, label)), label)
    with pytest.raises(ConstraintError, match="repeats"):
        table.verify()


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_path = scratch.scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_paths = run_concurrently(spark, scratch.scratch_folder, [spark, spark])
    assert all(
        path.startswith(scratch.get_scratch_dir(spark) + "/") for path in scoped_paths
    )
    assert [files.exists(spark, path) for path in (outer_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_only_materialized_results_can_be_released(spark):
    materialized_df = scratch.materialize(spark.range(3, numPartitions=1))
    (path,) = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(path))
    scratch.release(materialized_df)
    assert not files.exists(spark, path)


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
        scratch.get_scratch_dir(session)

"""Tests for query plan properties, such as skew handling and shuffles, that only matter at scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.cleaning import CLEANERS, TRANSACTIONS
from tallyhouse.layers import Layers, StoredLayers
from tallyhouse.marts import queries as marts
from tallyhouse.marts.definitions import MART_VIEWS
from tallyhouse.models.recommendations import lookup_ranking_ranges
from tallyhouse.operators.dedup import drop_existing_keys
from tallyhouse.operators.joins import (
    lookup_join,
    null_safe_join,
    make_salted_lookup_join,
)
from tallyhouse.operators.ordered import (
    number_rows_by_file_position,
    number_range_partitioned_rows,
    with_preceding_aggregates,
)
from tallyhouse.plans.queries import build_star_schema
from tallyhouse.plans.views import publish_views
from tallyhouse.risk.sequences import find_velocity_alerts
from tallyhouse.schemas import DIM_CARDS, FACTS, RAW_TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, physical_plan, table


@pytest.fixture(scope="module")
def touchy(spark):
    """Return a session with auto-broadcast disabled and a 10 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return session


@pytest.fixture(scope="module")
def skewed(touchy):
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return touchy.range(90_000, numPartitions=8).select("id", key.alias("key"))


def max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("join", [lookup_join, null_safe_join])
def test_hot_key_is_split_when_joined_to_its_own_aggregate(skewed, join):
    assert (
        max_partition_share(join(skewed, skewed.groupBy("key").count(), ["key"])) < 0.1
    )


@pytest.fixture
def static(spark):
    """Return a session with auto-broadcast and AQE disabled, so Spark cannot split hot keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    return session


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_splits_hot_key_without_aqe(static, hot_key):
    df = static.range(30_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    lookup_df = static.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = make_salted_lookup_join(df, ["key"], ["id"])(
        df, lookup_df, "key", "left"
    )
    assert max_partition_share(joined_df) < 0.06
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


def test_key_with_one_percent_of_rows_is_salted(static):
    df = static.range(100_000).selectExpr("id", "if(id % 100 = 0, 0, id) AS key")
    lookup_df = static.range(1).toDF("key")
    assert (
        max_partition_share(
            make_salted_lookup_join(df, ["key"], ["id"])(df, lookup_df, "key")
        )
        < 0.1
    )


def test_top_rank_lookups_are_spread_across_partitions(static):
    ranges_df = static.range(5000).selectExpr(
        "id AS user_id", "1L AS first", "3 + id % 2 AS last"
    )
    result_df = lookup_ranking_ranges(ranges_df, static.range(100).toDF("position"))
    assert max_partition_share(result_df) < 0.1
    assert dict(result_df.groupBy("position").count().collect()) == {
        1: 5000,
        2: 5000,
        3: 5000,
        4: 2500,
    }


def test_requested_ranking_positions_are_not_broadcast(spark):
    ranges_df = spark.range(100).selectExpr(
        "id AS user_id", "1L AS first", "1000000L AS last"
    )
    result_df = lookup_ranking_ranges(ranges_df, spark.range(10**8).toDF("position"))
    assert "Broadcast" not in physical_plan(result_df)


def test_velocity_alerts_spread_same_second_burst_across_partitions(static):
    card_expr = "if(id % 3 = 0, 0, id) AS card_id"
    other_exprs = ("1L AS merchant_id", "1.00 AS amount", "false AS is_refund")
    time_expr = "TIMESTAMP_NTZ '2022-01-01' AS occurred_at"
    df = static.range(9000).selectExpr(
        "id", "id AS src_order", card_expr, time_expr, *other_exprs
    )
    assert max_partition_share(find_velocity_alerts(df)) < 0.1


def test_published_view_spreads_hot_client_and_card_across_partitions(static):
    warehouse = Warehouse.at(static)
    key_expr = "if(id % 3 = 0, 0, id)"
    columns = (
        "id AS transaction_key",
        f"{key_expr} AS client_id",
        f"{key_expr} AS card_id",
    )
    df = (
        static.range(15_000)
        .where("id > 0")
        .selectExpr("id", *columns, "false AS is_refund")
    )
    for spec in (FACTS, DIM_CARDS):
        warehouse.table(spec).replace(df.unionByName(table(static, spec, []), True))
    name = "customer_suspicious_transactions"
    publish_views(warehouse, {name: MART_VIEWS[name]})
    assert max_partition_share(static.table(name)) < 0.06


def test_hot_key_is_split_in_running_sums(skewed):
    assert (
        max_partition_share(
            with_preceding_aggregates(skewed, ["key"], ["id"], {"sum": col("id")})
        )
        < 0.15
    )


@pytest.mark.parametrize("name", MART_VIEWS)
def test_mart_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_dir, name):
    plan = physical_plan(getattr(marts, name)(spark, sample_dir))
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_plan_deduplicates_before_shuffle_and_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(marts.monthly_revenue(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("Exchange") == 2
    assert "merchant_city" not in plan
    assert not re.search(r"Filter .*RLIKE", plan)


def test_filters_are_pushed_down_to_fact_table_scan(spark, sample_dir, tmp_path):
    build_star_schema(spark, sample_dir, str(tmp_path))
    plan = physical_plan(marts.monthly_revenue(spark, str(tmp_path)))
    assert "Not(EqualTo(is_refund,true))" in plan
    assert (
        "ReadSchema: struct<date:date,amount:decimal(18,2),is_refund:boolean>" in plan
    )


@pytest.mark.parametrize("cleaner", CLEANERS, ids=lambda cleaner: cleaner.target.name)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample_dir, capsys, cleaner):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    Layers(session, sample_dir).clean(cleaner).explain("codegen")
    output = capsys.readouterr().out
    assert not re.search(r"- Project \[.*RLIKE", output)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output))) < 8000


def test_transactions_are_deduplicated_and_sorted_in_one_range_shuffle(
    static, sample_dir
):
    clean_df = TRANSACTIONS.clean_in_ranges(
        Layers(static, sample_dir).raw(RAW_TRANSACTIONS)
    )
    assert re.findall(r"Exchange (\w+)", physical_plan(clean_df)) == [
        "rangepartitioning"
    ]


def test_hot_transaction_id_spans_range_partitions_and_is_numbered_correctly(static):
    def make_transaction(index):
        """Build a row such that a third of all rows share an id and another third are duplicates."""
        id_, card_id = [(500, index % 2000), (900, 1), (index * 7 % 1999, 1)][index % 3]
        return dict(id=f"{id_}.0" if index % 2 else str(id_), card_id=str(card_id))

    rows = [make_transaction(index) for index in range(9000)]
    distinct_keys = dict.fromkeys(
        (int(float(row["id"])), int(row["card_id"])) for row in rows
    )
    sorted_keys = sorted(distinct_keys, key=lambda key: key[0])
    raw_df = table(static, RAW_TRANSACTIONS, rows)
    assert max_partition_share(TRANSACTIONS.clean_in_ranges(raw_df).select("id")) < 0.1
    assert_same_rows(
        TRANSACTIONS.numbered(raw_df, "number", ["card_id"]).collect(),
        ((number, *key) for number, key in enumerate(sorted_keys, 1)),
    )


def test_rows_are_numbered_in_order_when_not_range_partitioned(static):
    numbered_df = number_range_partitioned_rows(
        static.range(200).repartition(5, "id"), ["id"], "number"
    )
    assert_same_rows(numbered_df.collect(), enumerate(range(200), 1))


def test_facts_are_numbered_from_stored_clean_files_without_shuffle(scattered):
    warehouse = Warehouse.at(scattered)
    ids = [index * 7 % 100 for index in range(150)]
    TRANSACTIONS.store(
        table(scattered, RAW_TRANSACTIONS, ({"id": str(i)} for i in ids)), warehouse
    )
    facts_df = StoredLayers(warehouse).derive(FACTS)
    assert all("/clean/transactions/" in path for path in facts_df.inputFiles())
    assert not re.search(r"Exchange \w+partitioning", physical_plan(facts_df))
    assert_same_rows(
        facts_df.select("transaction_key", "id").collect(), enumerate(range(100), 1)
    )


@pytest.mark.parametrize("files", [[[1, 3, 2, 4]], [[1, 3], [2, 4]]])
def test_unsorted_or_overlapping_files_are_not_numbered_by_position(
    spark, tmp_path, files
):
    for index, ids in enumerate(files):
        pq.write_table(pa.table({"id": ids}), tmp_path / f"{index}.parquet")
    assert (
        number_rows_by_file_position(
            spark.read.parquet(str(tmp_path)), ["id"], "number"
        )
        is None
    )


def test_existing_rows_are_not_shuffled_for_small_delivery_from_large_feed(static):
    static.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    feed_df = materialize(static.range(100_000).selectExpr("id", "id % 1000 AS day"))
    new_df = drop_existing_keys(feed_df.where("day = 7"), static.range(99_000), ["id"])
    assert re.search(r"BroadcastHashJoin .*LeftSemi", physical_plan(new_df))
    assert new_df.collect() == [(99_007, 7)]


def test_published_view_shuffles_purchase_rows_only_once(static):
    warehouse = Warehouse.at(static)
    columns = ("id AS transaction_key", "id % 5 AS client_id", "id % 7 + 1 AS card_id")
    df = static.range(1, 101).selectExpr("id", *columns, "false AS is_refund")
    for spec in (FACTS, DIM_CARDS):
        warehouse.table(spec).replace(df.unionByName(table(static, spec, []), True))
    name = "customer_suspicious_transactions"
    publish_views(warehouse, {name: MART_VIEWS[name]})
    scored_df = static.table(name).select("transaction_key")
    # One exchange for the purchases, and one for the client and card lookup data.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*salt", physical_plan(scored_df)))
        == 2
    )
    assert_same_rows(scored_df.collect(), zip(range(1, 101)))


def test_hot_key_detection_parses_only_sampled_ids(static, monkeypatch):
    raw_df = table(static, RAW_TRANSACTIONS, [dict(id="1")])
    plans = []
    original_first = type(raw_df).first

    def capture_plan(df):
        plans.append(physical_plan(df))
        return original_first(df)

    monkeypatch.setattr(type(raw_df), "first", capture_plan)
    TRANSACTIONS.clean_in_ranges(raw_df)
    after_sampling, before_sampling = plans[0].split("Sample ")
    assert "RLIKE" in after_sampling and "RLIKE" not in before_sampling

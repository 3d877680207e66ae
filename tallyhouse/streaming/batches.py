"""Micro-batch processing with effectively exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.session import default_settings, is_local
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Table, Warehouse

# Compact a table's newest loads once its load count exceeds this threshold.
COMPACT_BEYOND_LOADS = 20
# Hash bucket count for tables keyed by customer or card. A batch reads only its keys' buckets.
KEY_BUCKETS = 32

# State never expires, so it is kept on disk in RocksDB. Each batch checkpoints its new SST files,
# which a restart only has to download. Changelog checkpointing would have to reinsert every key.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def bucket_partition_expr(key: str) -> str:
    """Return the `partition` expression for a table that is hash-partitioned by `key`."""
    return f"pmod(hash({key}), {KEY_BUCKETS})"


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark silently skips files more than a week older than the newest one.
    With `batch_bytes`, a backlog is read in batches of about that size, oldest files first.
    """
    reader = spark.readStream.option("maxFileAge", "100000d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    available_now: bool,
) -> StreamingQuery:
    """Start or resume a stream that calls `process_batch` with each batch and its label.

    The checkpoint is stored in the warehouse to keep batch IDs and load labels in sync.
    With `available_now`, the stream stops after processing the files that have already landed.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, f"{name}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = stream.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.start(checkpointLocation=warehouse.progress_folder(name))


def write_batch(table: Table, rows: DataFrame, label: str) -> None:
    """Write a batch's new or changed rows, unless the batch has already been written.

    Only earlier batches are compacted, so a replay still finds this batch as a separate load.
    """
    if not table.has(label):
        table.compact(COMPACT_BEYOND_LOADS)
        table.append(rows, label)


def merge_with_stored(
    table: Table,
    increments: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Combine a batch's aggregates with the stored aggregates for the same merge keys."""
    merge_key = table.spec.merge_key
    stored = table.read_matching(increments.select(*merge_key))
    return (
        increments.select(*merge_key, *aggregations)
        .unionByName(stored.select(*merge_key, *aggregations))
        .groupBy(*merge_key)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )

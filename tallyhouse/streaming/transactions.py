"""Clean and deduplicate a stream of raw transactions and update downstream tables from it."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import TRANSACTIONS
from tallyhouse.schemas import RAW_TRANSACTIONS, SRC_ORDER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import file_stream_reader, for_each_batch, write_batch
from tallyhouse.streaming.dedup import deduplicate_batch, with_duplicate_markers

LIVE_TRANSACTIONS = replace(TRANSACTIONS.target, layer="live")

# Callback that updates a table from a batch's new clean transactions, using the batch's label.
Updater = Callable[[Warehouse, DataFrame, str], None]


def read_transaction_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream raw transactions from Parquet files in `landing_dir` and its subdirectories."""
    reader = file_stream_reader(spark, batch_bytes).schema(RAW_TRANSACTIONS.schema)
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def process_transactions(
    raw_stream: DataFrame,
    warehouse: Warehouse,
    updaters: Sequence[Updater] = (),
    until_caught_up: bool = False,
    columns: Collection[str] = tuple(LIVE_TRANSACTIONS.columns),
) -> StreamingQuery:
    """Maintain the live clean table and pass every new transaction to each updater exactly once.

    Deduplication keeps the first record to arrive, breaking ties within a batch by the lowest
    `src_order`. The updaters share one cleaning pass. A stream that only feeds updaters can set
    `columns` to limit what is stored besides the deduplication key. Neither `updaters` nor
    `columns` may change for the lifetime of the warehouse.
    """
    dedup_key = TRANSACTIONS.identity
    unused = LIVE_TRANSACTIONS.columns.keys() - {
        SRC_ORDER,
        "is_refund",
        *dedup_key,
        *columns,
    }
    spec = replace(
        LIVE_TRANSACTIONS, columns=LIVE_TRANSACTIONS.columns_without(*unused)
    )
    table = warehouse.table(spec)

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            # The rows are already written, but Spark commits state only for a fully consumed batch.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(table, deduplicate_batch(batch, dedup_key), label)
        new = table.read_load(label)
        run_concurrently(
            warehouse.spark, lambda update: update(warehouse, new, label), updaters
        )

    stream = with_duplicate_markers(
        TRANSACTIONS.readable(raw_stream).drop(*unused), dedup_key
    )
    return for_each_batch(
        stream, warehouse, "transactions", process_batch, until_caught_up
    )

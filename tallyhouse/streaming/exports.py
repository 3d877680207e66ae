"""Ingest CSV exports into a raw table as they land in watched folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import LONG, RAW_TRANSACTIONS, SRC_ORDER, TEXT, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import export_glob, number_lines, with_file_metadata
from tallyhouse.sources.ingest import (
    with_folder_counts,
    rejected_lines_spec,
    with_folder_column,
)
from tallyhouse.sources.readers import ParseResult, parse_strict
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.batches import file_stream_reader, for_each_batch, write_batch


def arrivals_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the table that logs each ingested export and its last `src_order`."""
    return TableSpec("arrivals", spec.name, dict(folder=TEXT, last_line=LONG))


def _previous_high_water_mark(label: str, table: Table, column: str) -> int:
    """Return the maximum of `column` across loads other than `label`, or 0.

    Values increase with each load, so the search stops at the latest non-empty load.
    """
    other_loads = (
        table.read_load(other) for other in reversed(table.labels()) if other != label
    )
    return next(
        filter(None, (load.agg(F.max(column)).first()[0] for load in other_loads)), 0
    )


def start_export_ingestion(
    warehouse: Warehouse,
    folder_glob: str,
    spec: TableSpec = RAW_TRANSACTIONS,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream exports from folders matching `folder_glob` into the raw table.

    Malformed lines are quarantined. Each export must appear atomically, for example via a rename.
    Source order follows arrival order and continues from the high-water mark of any earlier
    refresh or load.
    """
    spark = warehouse.spark
    arrivals_table = warehouse.table(arrivals_spec(spec))
    target_tables = [
        warehouse.table(with_folder_column(spec)),
        warehouse.table(rejected_lines_spec(spec)),
    ]

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        if arrivals_table.has(label):
            return
        high_water_mark = max(
            _previous_high_water_mark(label, table, SRC_ORDER)
            for table in target_tables
        )
        lines = number_lines(batch_df, folder_glob, spec)
        lines = lines.withColumn(SRC_ORDER, col(SRC_ORDER) + high_water_mark)
        writes = zip(target_tables, parse_strict(lines, spec))
        run_concurrently(
            spark, lambda table_and_rows: write_batch(*table_and_rows, label), writes
        )
        # Write the arrivals table last, because it marks the batch as committed.
        last_lines = lines.groupBy("folder").agg(F.max(SRC_ORDER).alias("last_line"))
        write_batch(arrivals_table, last_lines, label)

    text_stream = file_stream_reader(spark).text(
        export_glob(folder_glob, spec), lineSep="\n"
    )
    return for_each_batch(
        with_file_metadata(text_stream),
        warehouse,
        spec.name,
        ingest_batch,
        available_now,
    )


def build_arrival_report(
    warehouse: Warehouse, spec: TableSpec = RAW_TRANSACTIONS
) -> DataFrame:
    """Count the stored rows and rejected lines for each folder ingested so far."""
    folders = warehouse.table(arrivals_spec(spec)).read().select("folder").distinct()
    stored = ParseResult(
        warehouse.table(with_folder_column(spec)).read(),
        warehouse.table(rejected_lines_spec(spec)).read(),
    )
    return with_folder_counts(folders, stored).toDF(
        "folder", "loaded_rows", "rejected_lines"
    )

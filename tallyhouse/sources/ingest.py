"""Ingest folders of CSV exports into the raw layer."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from tallyhouse.functions.measures import or_zero
from tallyhouse.schemas import LONG, RAW_TABLES, TEXT, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import export_file_name, list_drop_folders, read_lines
from tallyhouse.sources.readers import ParseResult, parse_lenient, parse_strict
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Warehouse


def with_folder_column(spec: TableSpec) -> TableSpec:
    """Extend a raw table spec with a `folder` column for each row's source drop folder."""
    return spec.plus(folder=TEXT)


def rejected_lines_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table for a raw table's rejected lines."""
    return TableSpec(
        "rejected", spec.name, dict(folder=TEXT, src_order=LONG, line=TEXT)
    )


def with_folder_counts(folders: DataFrame, stored: ParseResult) -> DataFrame:
    """Add `row_count` and `rejected_count` to a DataFrame with one row per `folder`."""
    for name, df in (("row_count", stored.rows), ("rejected_count", stored.rejected)):
        counts = df.groupBy("folder").agg(count("*").alias(name))
        folders = folders.join(counts, "folder", "left").withColumn(name, or_zero(name))
    return folders


def load_table(
    warehouse: Warehouse,
    folder_glob: str,
    spec: TableSpec,
    parse: Callable[[DataFrame, TableSpec], ParseResult] = parse_strict,
    label: str = "load",
) -> ParseResult:
    """Replace a raw table and its rejected lines using one parser, and return both as stored."""
    with scratch_scope():
        parsed = parse(read_lines(warehouse.spark, folder_glob, spec), spec)
        rejected = warehouse.table(rejected_lines_spec(spec)).replace(
            parsed.rejected, label
        )
        return ParseResult(
            warehouse.table(with_folder_column(spec)).replace(parsed.rows, label),
            rejected,
        )


def _parse_with_fallback(
    lines: DataFrame, export_stats: DataFrame, spec: TableSpec
) -> ParseResult:
    strict = parse_strict(
        lines.join(export_stats.filter(~col("damaged")), "export", "left_semi"), spec
    )
    lenient = parse_lenient(
        lines.join(export_stats.filter("damaged"), "export", "left_semi"), spec
    )
    return ParseResult(strict.rows.unionByName(lenient.rows), lenient.rejected)


def load_table_with_fallback(
    warehouse: Warehouse,
    folder_glob: str,
    spec: TableSpec,
    label: str = "load",
    multiline: bool = True,
) -> DataFrame:
    """Replace a raw table, parsing valid exports strictly and malformed ones leniently.

    Every export is validated before any row is written, so the fallback needs no rollback.
    The table is published only if loaded and rejected counts reconcile with the source count.
    Quoted fields may contain line breaks unless `multiline` is disabled.

    Returns one row per export with its folder, its header's `src_order` as `export`, its status
    (`loaded` or `fallback`), and `row_count` and `rejected_count` computed from the stored data.
    """
    lines = read_lines(warehouse.spark, folder_glob, spec, multiline)
    is_data_line = ~col("is_header")
    export_stats = materialize(
        lines.groupBy("folder", "export").agg(
            bool_or(is_data_line & ~col("fits")).alias("damaged"),
            count_if(is_data_line & (col("line") != "")).alias("records"),
        )
    )
    record_count, has_malformed = export_stats.agg(
        or_zero(F.sum("records")), bool_or("damaged")
    ).first()
    parsed = (
        _parse_with_fallback(lines, export_stats, spec)
        if has_malformed
        else parse_strict(lines, spec)
    )
    rejected = warehouse.table(rejected_lines_spec(spec)).replace(
        parsed.rejected, label
    )
    expected_rows = record_count - rejected.count()
    stored = warehouse.table(with_folder_column(spec)).replace(
        parsed.rows, label, expected_rows
    )

    report = with_folder_counts(export_stats, ParseResult(stored, rejected))
    status = when(col("damaged"), "fallback").otherwise("loaded")
    return report.select(
        "folder", "export", status.alias("status"), "row_count", "rejected_count"
    )


def load_folders(
    warehouse: Warehouse, folder_glob: str, label: str = "load", multiline: bool = True
) -> DataFrame:
    """Replace all four raw tables from the drop folders that match `folder_glob`.

    Returns one row per folder and expected file, with status `missing` if the file is absent.
    Other files are ignored.
    """
    spark = warehouse.spark
    drop_folders = list_drop_folders(spark, folder_glob)

    def load_and_report(spec: TableSpec) -> DataFrame:
        report = load_table_with_fallback(
            warehouse, folder_glob, spec, label, multiline
        )
        return drop_folders.join(report, "folder", "left").select(
            "folder",
            lit(export_file_name(spec)).alias("file_name"),
            coalesce("status", lit("missing")).alias("status"),
            or_zero("row_count").alias("row_count"),
            or_zero("rejected_count").alias("rejected_count"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, load_and_report, RAW_TABLES)
    )

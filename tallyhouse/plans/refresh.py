"""Full refresh: rebuild the raw, clean and curated tables and the marts from CSV exports.

Each layer is built from the persisted upstream layer. Loads are labelled with the run id, so
restarting an interrupted run with the same id skips the completed loads.
"""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse import schemas
from tallyhouse.cleaning import CLEANERS
from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.measures import total
from tallyhouse.layers import Layers, StoredLayers
from tallyhouse.marts.definitions import MART_VIEWS
from tallyhouse.operators.keys import compute_key_stats
from tallyhouse.plans.stages import StageFailed, load_layer
from tallyhouse.plans.views import publish_views
from tallyhouse.quality import profiles
from tallyhouse.schemas import TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.exports import export_file_name
from tallyhouse.sources.ingest import load_table_with_fallback
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


def load_raw_layer(warehouse: Warehouse, export_dir: str, run_id: str) -> None:
    """Overwrite the raw tables from `export_dir`. A missing export produces an empty table.

    Quoted fields may contain line breaks, and a malformed export falls back to the lenient reader.
    """
    spark = warehouse.spark
    escaped_dir = files.escape_glob(export_dir)
    names = {spec: export_file_name(spec) for spec in schemas.RAW_TABLES}
    found = [
        spec
        for spec, name in names.items()
        if files.exists(spark, f"{export_dir}/{name}")
    ]
    if not found:
        raise FileNotFoundError(
            f"{export_dir} holds none of {', '.join(names.values())}."
        )

    def load_table(spec: TableSpec) -> None:
        if spec not in found:
            log.warning("%s is missing from %s", names[spec], export_dir)
        report = load_table_with_fallback(warehouse, escaped_dir, spec, run_id).first()
        if report and report.status == "fallback":
            log.warning(
                "%s is damaged: %d lines rejected", names[spec], report.rejected_count
            )

    load_layer(warehouse, schemas.RAW_TABLES, load_table, run_id)


def load_clean_layer(warehouse: Warehouse, source: Layers, run_id: str) -> None:
    """Overwrite the clean tables from the raw tables in `source`."""
    cleaners = {cleaner.target: cleaner for cleaner in CLEANERS}

    def load_table(spec: TableSpec) -> None:
        cleaners[spec].store(source.raw(cleaners[spec].source), warehouse, run_id)

    load_layer(warehouse, list(cleaners), load_table, run_id)


def load_curated_layer(warehouse: Warehouse, run_id: str) -> None:
    """Overwrite the dimensions and then the facts from the stored clean tables, validating keys."""
    clean = StoredLayers(warehouse)

    def load_table(spec: TableSpec) -> None:
        expected_rows = clean.transactions().count() if spec is schemas.FACTS else None
        warehouse.table(spec).replace(clean.derive(spec), run_id, expected_rows)

    *dimension_specs, fact_spec = schemas.CURATED_TABLES
    load_layer(warehouse, dimension_specs, load_table, run_id)
    load_layer(warehouse, [fact_spec], load_table, run_id)


def refresh_from_raw(
    warehouse: Warehouse, source: Layers, run_id: str | None = None
) -> None:
    """Rebuild the clean and curated layers from raw tables."""
    run_id = run_id or new_run_id()
    load_clean_layer(warehouse, source, run_id)
    load_curated_layer(warehouse, run_id)


def refresh_warehouse(
    warehouse: Warehouse, export_dir: str, run_id: str | None = None
) -> DataFrame:
    """Rebuild all twelve tables from `export_dir` and publish the marts.

    Returns per-table row counts. Raises StageFailed, naming the first table or view that fails.
    """
    run_id = run_id or new_run_id()
    log.info("Refreshing %s as run %s", warehouse.root, run_id)
    load_raw_layer(warehouse, str(export_dir).rstrip("/"), run_id)
    refresh_from_raw(warehouse, StoredLayers(warehouse), run_id)
    published = publish_views(warehouse)
    if missing := [name for name in MART_VIEWS if name not in published]:
        raise StageFailed(f"mart.{missing[0]}", run_id)
    return count_warehouse_rows(warehouse)


def count_warehouse_rows(warehouse: Warehouse) -> DataFrame:
    """Return the layer, name and row count of each of the twelve tables, read from storage."""
    return profiles.count_rows_by_table(
        {spec: warehouse.read(spec) for spec in schemas.CORE_TABLES}
    )


def compute_curated_key_stats(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and primary key statistics of each stored curated table."""
    return profiles.union_profiles(
        {
            spec.name: compute_key_stats(warehouse.read(spec), spec.unique[0])
            for spec in schemas.CURATED_TABLES
        }
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly row count, net amount and key range to detect dropped or duplicated rows."""
    return facts.groupBy(*year_and_month()).agg(
        count("*").alias("row_count"),
        total("amount").alias("net_amount"),
        F.min("transaction_key").alias("min_key"),
        F.max("transaction_key").alias("max_key"),
    )

"""Quarantine tables for raw rows dropped by cleaning, so they can be inspected and resubmitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyhouse.cleaning import Cleaner
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import LONG, SRC_ORDER, TEXT, TableSpec
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def get_quarantine_spec(cleaner: Cleaner) -> TableSpec:
    """Return the spec of the quarantine table for this cleaner's dropped rows."""
    columns = dict(cleaner.source.columns, reason=TEXT, kept_src_order=LONG)
    return TableSpec("quarantine", cleaner.source.name, columns)


def find_quarantine_candidates(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Find raw rows with invalid keys or a duplicate id, using only the key columns.

    All other rows have a unique id and are kept by cleaning, so audits can skip them.
    """
    row_id = when(cleaner.has_keys(), col(cleaner.keys[0])).alias("row_id")
    counts = cleaner.parse(raw).groupBy(row_id).count()
    candidate_ids = materialize(
        counts.filter(isnull("row_id") | (col("count") > 1)).select("row_id")
    )
    keyed = cleaner.parse_beside_raw(raw).select("raw.*", row_id)
    return materialize(
        null_safe_join(keyed, candidate_ids, ["row_id"], "left_semi").drop("row_id")
    )


def get_dropped_rows(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return dropped raw rows unchanged, with a `reason` and, for duplicates, `kept_src_order`."""
    raw = find_quarantine_candidates(raw, cleaner)
    duplicate_groups = (
        cleaner.readable(raw)
        .groupBy(*cleaner.identity)
        .agg(F.min(SRC_ORDER).alias("kept_src_order"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(*cleaner.identity, lit(True).alias("readable"), "kept_src_order")
    )
    parsed = cleaner.parse_beside_raw(raw).withColumn("readable", cleaner.has_keys())
    joined = null_safe_join(
        parsed, duplicate_groups, [*cleaner.identity, "readable"], "left"
    )
    reason = when(~col("readable"), "bad_key").when(
        col(SRC_ORDER) != col("kept_src_order"), "duplicate"
    )
    classified = joined.select("raw.*", reason.alias("reason"), "kept_src_order")
    return classified.filter(col("reason").isNotNull())


def write_quarantine(
    raw: DataFrame, cleaner: Cleaner, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the cleaner's quarantine table and return the stored rows."""
    return warehouse.table(get_quarantine_spec(cleaner)).replace(
        get_dropped_rows(raw, cleaner)
    )

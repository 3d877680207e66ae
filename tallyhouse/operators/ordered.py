"""Row numbers and running aggregates without sending a table, or one key's rows, to a single task.

Rows are range-partitioned into evenly sized, sorted blocks, so a hot key can span several blocks.
Each block is processed independently and needs only one summary row per preceding block.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.measures import or_zero
from tallyhouse.sources.scratch import materialize, create_small_df

# `monotonically_increasing_id` holds a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def _materialize_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort within partitions and materialize with `_block` (partition id) and row `_position`."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    position_cols = {"_block": spark_partition_id(), "_position": position}
    return materialize(df.sortWithinPartitions(*order_by).withColumns(position_cols))


def _sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by`, adding an ascending `_block` id and `_position` within it.

    Block boundaries come from sampling, so the result is materialized to keep them stable.
    """
    return _materialize_blocks(df.repartitionByRange(*order_by), order_by)


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _row_number(sizes: Mapping[int, int], start: int) -> Column:
    """Compute the global row number from block sizes, with one block per shuffle partition."""
    offsets = np.cumsum(
        [start, *(sizes.get(block, 0) for block in range(max(sizes, default=0)))]
    )
    return lit(offsets)[col("_block")] + col("_position")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from `start`. `order_by` must have no ties."""
    blocks = _sort_into_blocks(df, order_by)
    row_number = _row_number(dict(blocks.groupBy("_block").count().collect()), start)
    return blocks.select(row_number.alias(output_col), *df.columns)


def number_range_partitioned_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows already partitioned into ascending ranges of `order_by`, without shuffling them.

    The sort columns must be non-null integers. Partition boundaries are validated, with a fallback
    to the full sort in `number_rows` if the ranges overlap or are out of order.
    """
    blocks = _materialize_blocks(df, order_by)
    first, last = (
        array(*(agg(key, "_position") for key in order_by)) for agg in (min_by, max_by)
    )
    agg_exprs = count("*").alias("size"), first.alias("first"), last.alias("last")
    ranges = sorted(blocks.groupBy("_block").agg(*agg_exprs).collect())
    if any(prev.last > curr.first for prev, curr in pairwise(ranges)):
        return number_rows(blocks.select(df.columns), order_by, output_col)
    row_number = _row_number({block["_block"]: block.size for block in ranges}, 1)
    return blocks.select(row_number.alias(output_col), *df.columns)


def number_rows_by_file_position(
    scan: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame | None:
    """Number rows by file position, for a Parquet scan whose files are sorted ranges of `order_by`.

    The sort columns must be non-null integers. Only they are read to validate the order within and
    across splits, without shuffling the rows. Return None if the rows are out of order.
    """
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    position_cols = {
        "_file": file_path,
        "_split": col("_metadata.file_block_start"),
        "_index": row_index,
    }
    sorted_keys = (
        scan.withColumns(position_cols)
        .select(*position_cols, *order_by)
        .sortWithinPartitions(*order_by)
    )
    first, last = (
        array(*(agg(key, "_index") for key in order_by)) for agg in (min_by, max_by)
    )
    split_stats = (
        sorted_keys.withColumn("_lead", monotonically_increasing_id() - col("_index"))
        .groupBy("_file", "_split")
        .agg(
            first.alias("first"),
            last.alias("last"),
            count("*").alias("size"),
            F.min("_index").alias("start"),
            (F.min("_lead") == F.max("_lead")).alias("is_sorted"),
        )
    )
    ranges = sorted(split_stats.collect(), key=lambda split: split.first)
    if any(prev.last > curr.first for prev, curr in pairwise(ranges)):
        return None
    offsets, next_row_number = {}, 1
    for split in ranges:
        offset = next_row_number - split.start
        if not split.is_sorted or offsets.setdefault(split["_file"], offset) != offset:
            return None
        next_row_number += split.size
    offsets_df = create_small_df(
        scan.sparkSession, offsets.items(), "_file string, _shift long"
    )
    indexed = scan.withColumns(position_cols).join(broadcast(offsets_df), "_file")
    return indexed.select(
        (col("_shift") + col("_index")).alias(output_col), *scan.columns
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key.

    Each entry in `sums` becomes a running sum starting from 0. Each entry in `latest` takes the
    last preceding non-null value, which gives a lag or an as-of join. Keys must not be null,
    and `order_by` must have no ties within a key.
    """
    sums, latest = dict(sums or {}), dict(latest or {})
    blocks = _sort_into_blocks(df, [*keys, *order_by])
    block_keys = [*keys, "_block"]

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: F.sum(name).over(window) for name in sums} | {
            name: F.last(name, ignorenulls=True).over(window) for name in latest
        }

    # Only the first and last key of a block can have rows in other blocks, so both broadcasts
    # hold at most two rows per shuffle partition.
    first_key = struct(*(min_by(key, "_position").alias(key) for key in keys))
    last_key = struct(*(max_by(key, "_position").alias(key) for key in keys))
    boundary_keys = blocks.groupBy("_block").agg(inline(array(first_key, last_key)))
    boundary_aggs = (
        blocks.join(broadcast(boundary_keys), block_keys, "left_semi")
        .withColumns(sums | latest)
        .groupBy(*block_keys)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                max_by(name, when(col(name).isNotNull(), col("_position"))).alias(name)
                for name in latest
            ),
        )
    )
    carry_df = boundary_aggs.withColumns(
        aggregate_over(_preceding_rows_window(keys, "_block"))
    ).select(*block_keys, struct(*sums, *latest).alias("_carried"))

    local_aggs = aggregate_over(_preceding_rows_window(block_keys, "_position"))
    carry = col("_carried")
    return (
        blocks.repartition(*block_keys)
        .sortWithinPartitions(*block_keys, "_position")
        .withColumns(sums | latest)
        .withColumns(local_aggs)
        .join(broadcast(carry_df), block_keys, "left")
        .select(
            *df.columns,
            *((or_zero(name) + or_zero(carry[name])).alias(name) for name in sums),
            *(coalesce(name, carry[name]).alias(name) for name in latest),
        )
    )

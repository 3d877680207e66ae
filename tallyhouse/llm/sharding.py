"""A reproducible shuffle into equal shards, by a Feistel permutation of global row numbers.

The permutation is a formula of the row number, the row count and a seed, so a row's shard and slot
can be computed without looking at any other row. Only built-in functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.tasks import (
    unique_column_name,
    low_disk_write_conf,
    with_struct_fields,
)
from tallyhouse.operators.ordered import number_rows

_FEISTEL_ROUND_PAIRS = 3


def permute(number: Column, count: int, seed: int = 0) -> Column:
    """Map the numbers 0 to `count` - 1 one to one onto themselves, in a pseudo-random order.

    The Feistel network permutes the smallest near-square grid that holds them (Black and Rogaway,
    2002). A number that lands in a surplus cell walks on along its cycle, and can't meet more
    surplus cells than there are: fewer than the square root of `count`.
    """
    width = math.isqrt(max(count - 1, 0)) + 1
    height = max(-(-count // width), 1)
    double_steps = lit(list(range(_FEISTEL_ROUND_PAIRS)))

    def double_step(cell: Column, step: Column) -> Column:
        def moved(half: Column, by: Column, size: int, side: int) -> Column:
            shift = pmod(xxhash64(lit(seed), step, lit(side), by), lit(size))
            return (half + shift) % size

        across = cell % width
        down = moved(call_function("div", cell, lit(width)), across, height, 0)
        return down * width + moved(across, down, width, 1)

    def walk_on(cell: Column, _: Column) -> Column:
        return when(cell < count, cell).otherwise(
            aggregate(double_steps, cell, double_step)
        )

    def walk(cell: Column) -> Column:
        surplus = sequence(lit(0), lit(width * height - count))
        return when(cell < count, cell).otherwise(aggregate(surplus, cell, walk_on))

    return aggregate(double_steps, number.cast("long"), double_step, walk)


def assign_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add each row's `shard`, from 0, and its `slot` there, from 0 without gaps.

    Row counts of shards differ by one at most. Rows are numbered by `order`, by default `doc_id`
    and a hash of `text`, so the result doesn't depend on how the input is partitioned. Nulls sort
    first. Rows that tie, repeated ones included, each get a slot of their own, in either order.
    The length of a text plays no part. Columns named `shard` or `slot` are replaced, others pass
    through, and an empty table stays empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    order = order or ["doc_id", xxhash64("text")]
    keys = [f"key_{place}" for place in range(len(order))]
    with low_disk_write_conf(rows.sparkSession):
        keyed = rows.select(*order, struct("*")).toDF(*keys, "row")
        numbered = number_rows(keyed, keys, "number", start=0)

    name = unique_column_name(rows, "position")
    placed = numbered.select(
        "row.*", permute(col("number"), numbered.count(), seed).alias(name)
    )
    shard = (col(name) % shards).cast("int").alias("shard")
    slot = call_function("div", col(name), lit(shards)).alias("slot")
    return with_struct_fields(placed, struct(shard, slot)).drop(name)


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new `folder` with one `shard=N` folder per shard, its rows in the order of slots.

    A large shard is written by many tasks; its files hold consecutive slots in the order of names.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)

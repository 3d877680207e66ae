"""Exact distinct counts of integer keys, using bitmaps to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count,
    lit,
    pmod,
    shiftright,
)

from tallyhouse.functions.measures import or_zero


def compute_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Compute the row count, distinct non-null key count, and minimum and maximum key.

    Adjacent keys are packed into 64-bit bitmaps before the shuffle, which makes it 64 times
    smaller for contiguous keys.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, lit(64)).cast("int")
    )
    bitmaps = df.groupBy(shiftright(key, 6)).agg(
        count("*").alias("rows"),
        bit_or(bit).alias("bits"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )
    return bitmaps.agg(
        or_zero(F.sum("rows")).alias("row_count"),
        or_zero(F.sum(bit_count("bits"))).alias("distinct_keys"),
        F.min("lowest").alias("min_key"),
        F.max("highest").alias("max_key"),
    )

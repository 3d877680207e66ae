"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, floor, log1p, signum, when

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize

# Bins are about 1% wide, so roughly 12,000 of them cover every 28-digit value.
_BINS_PER_LOG_UNIT = 100


def _log_bin(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def _running_count(keys: Sequence[str], order_by: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_by))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_col: str | None = None,
) -> DataFrame:
    """Compute a column per quantile q for each key: the ceil(q * n)-th smallest of n values.

    Nulls are ignored and duplicate values are counted first. A bounded-size histogram then locates
    the bin containing each target rank, and only values in those bins are ranked. If given,
    `count_col` names an output column for n.
    """
    counts = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    binned = counts.withColumn("bin", _log_bin(col(value_col)))
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    histogram = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns({"up_to": _running_count(keys, "bin"), "size": group_size})
    )

    def reaches_quantile(count: Column, quantile: Fraction) -> Column:
        return count * quantile.denominator >= col("size") * quantile.numerator

    count_below = col("up_to") - col("count")
    bin_matches = [
        reaches_quantile(col("up_to"), q) & ~reaches_quantile(count_below, q)
        for q in quantiles.values()
    ]
    target_bins = histogram.filter(array_contains(array(*bin_matches), True))
    target_bins = target_bins.select(*keys, "bin", "size", count_below.alias("below"))
    ranked = null_safe_join(binned, target_bins, [*keys, "bin"]).withColumn(
        "up_to", col("below") + _running_count([*keys, "bin"], value_col)
    )
    return ranked.groupBy(*keys).agg(
        *([F.max("size").alias(count_col)] if count_col else []),
        *(
            F.min(when(reaches_quantile(col("up_to"), quantile), col(value_col))).alias(
                name
            )
            for name, quantile in quantiles.items()
        )
    )

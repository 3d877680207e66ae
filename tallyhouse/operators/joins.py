"""Skew-resistant and null-safe joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

# A key is salted if it would fill a shuffle partition alone, or holds this fraction of the rows.
HOT_KEY_THRESHOLD = 0.005
# Salt buckets per hot key. Spark further splits any that are still too large.
NUM_SALT_BUCKETS = 256
_SAMPLE_FRACTION = 0.05
# Below this sample count, a value is too rare, or its estimate too noisy, to be worth salting.
_MIN_SAMPLE_COUNT = 10

_JOIN_KEY = "_join_key"
_SALT = "_salt"

# `lookup_join`, or a drop-in replacement returned by `make_salted_lookup_join`.
Lookup = Callable[..., DataFrame]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join against a lookup table that grows with the data.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits hot keys across
    tasks. Skew handling requires both sides to come directly from a shuffle, which a lookup just
    aggregated on the join key does not. The rebalance hint adds that shuffle.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def _frequent_values(key: str, top_k: int) -> Column:
    """Return the values that each account for at least 1 / `top_k` of the rows."""
    max_tracked = min(max(10 * top_k, 10_000), 1_000_000)
    top_values = call_function("approx_top_k", col(key), lit(top_k), lit(max_tracked))
    min_count = greatest(count("*") / top_k, lit(_MIN_SAMPLE_COUNT))
    return F.filter(top_values, lambda entry: entry["count"] >= min_count)[
        "item"
    ].alias(key)


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[str, list]:
    """Estimate from a sample which values of each key column would fill a shuffle partition.

    The number of values per key is capped at the larger of the partition count and
    1 / `HOT_KEY_THRESHOLD`. If the keys must be derived first, `parse` does so on the sample only.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = max(num_partitions, round(1 / HOT_KEY_THRESHOLD))
    sampled = parse(rows.sample(_SAMPLE_FRACTION, seed=0))
    hot_values = sampled.agg(*(_frequent_values(key, top_k) for key in keys)).first()
    return {key: hot_values[key] or [] for key in keys}


def make_salted_lookup_join(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> Lookup:
    """Build a `lookup_join` that salts hot values of its first join key, which must be in `keys`.

    Spark only splits partitions above a size threshold; salting works at any size. Rows with a hot
    value are salted by their `spread_by` columns, and the lookup row is replicated once per salt.
    Finding hot values scans `rows` eagerly. They only affect performance, so a sample is enough.
    """
    hot_values = find_hot_keys(rows, keys)

    def salted_join(
        left: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        key, *other_keys = [on] if isinstance(on, str) else on
        if not hot_values[key]:
            return lookup_join(left, lookup, on, how)
        num_buckets = when(
            col(key).isin(hot_values[key]) | isnull(key), NUM_SALT_BUCKETS
        ).otherwise(1)
        replicated = lookup.withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        salted = left.withColumn(_SALT, pmod(F.hash(*spread_by), num_buckets))
        return salted.join(replicated, [key, *other_keys, _SALT], how).drop(_SALT)

    return salted_join


def null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys compare equal.

    The join key is packed into a struct, whose field comparison is null-safe. No other operator
    shares the shuffle on that struct, so Spark can always split hot keys here.
    """
    join_key = struct(*on)
    keyed = other.withColumn(_JOIN_KEY, join_key).drop(*on)
    return (
        rows.withColumn(_JOIN_KEY, join_key).join(keyed, _JOIN_KEY, how).drop(_JOIN_KEY)
    )

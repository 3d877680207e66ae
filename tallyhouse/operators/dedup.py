"""Deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import SRC_ORDER
from tallyhouse.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_col`.

    For a count of up to 1000, Spark also applies the group limit before the shuffle, so a hot key
    shuffles only `count` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= count)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = SRC_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row, nulls included. Null keys compare equal."""
    return top_n_per_group(df, keys, [order_by], 1, "_place").drop("_place")


def drop_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in the much larger table `existing`. Null keys compare equal.

    The first key must be a non-null id. `existing` is filtered to the id range of `df`, which skips
    most files of a table sorted by id. It is then semi-joined to the ids of `df`, which avoids
    shuffling it as long as they are small enough to broadcast. `df` is read several times.
    """
    # Materialize the ids so that Spark estimates their own size, not that of the scan behind `df`.
    ids = materialize(df.select(keys[0]))
    min_id, max_id = ids.agg(F.min(keys[0]), F.max(keys[0])).first()
    in_range = existing.select(*keys).filter(
        col(keys[0]).between(lit(min_id), lit(max_id))
    )
    return null_safe_join(
        df, in_range.join(ids, keys[0], "left_semi"), keys, "left_anti"
    )

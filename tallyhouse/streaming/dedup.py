"""Deduplicate a stream, keeping the first row per key regardless of how late duplicates arrive.

`dropDuplicates` keeps an arbitrary row within a batch and shuffles all rows for a key to one task.
Here the state store tracks only keys, which are pre-aggregated map-side. It emits a duplicate
marker for each key in a batch that was seen in an earlier batch, and the batch keeps the first row
of every unmarked key. The cost of a batch is therefore independent of how much is already loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, desc_nulls_last, isnull

from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.schemas import SRC_ORDER

_IS_DUPLICATE_MARKER = "_is_veto"


def with_duplicate_markers(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row for each key that recurs in a later batch. Requires update output mode."""
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    arrivals = stream.select(*keys, SRC_ORDER, current_timestamp().alias("batch"))
    seen_keys = arrivals.groupBy(*keys).agg(
        F.min(SRC_ORDER).alias(SRC_ORDER),
        (F.min("batch") != F.max("batch")).alias(_IS_DUPLICATE_MARKER),
    )
    return stream.unionByName(
        seen_keys.filter(_IS_DUPLICATE_MARKER), allowMissingColumns=True
    )


def deduplicate_batch(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row of each unmarked key in a batch from `with_duplicate_markers`."""
    first_rows = top_n_per_group(
        batch_df, keys, [desc_nulls_last(_IS_DUPLICATE_MARKER), SRC_ORDER], 1, "_place"
    )
    return first_rows.filter(isnull(_IS_DUPLICATE_MARKER)).drop(
        _IS_DUPLICATE_MARKER, "_place"
    )

"""Item co-occurrence counts, computed without materializing each group's pairs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array


def count_cooccurrences(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Count the `groups` containing each pair of integer items `item_a` <= `item_b`.

    When the two are equal, `groups` is the item's own count and `led_groups` counts the groups in
    which it is the smallest item. Summing `led_groups` gives the total number of groups.

    Items are deduplicated per group before the shuffle, so group size is bounded by item
    cardinality rather than row count. Each batch of groups yields one partial count per pair.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            itemsets = batch.column(0)
            sizes = itemsets.value_lengths().to_numpy()
            items, codes = np.unique(itemsets.flatten().to_numpy(), return_inverse=True)
            end_offsets = np.cumsum(sizes)
            min_item_counts = np.bincount(
                codes[end_offsets - sizes], minlength=len(items)
            )
            # Itemsets are sorted, so each item pairs with those from its index to the set's end.
            suffix_lengths = np.repeat(end_offsets, sizes) - np.arange(len(codes))
            indices_by_item = np.split(
                np.argsort(codes), np.cumsum(np.bincount(codes))[:-1]
            )
            for code, indices in enumerate(indices_by_item):
                lengths = suffix_lengths[indices]
                offsets = np.arange(lengths.sum()) - np.repeat(
                    np.cumsum(lengths) - lengths, lengths
                )
                pair_counts = np.bincount(codes[np.repeat(indices, lengths) + offsets])
                paired_codes = np.flatnonzero(pair_counts)
                yield pa.record_batch(
                    {
                        "item_a": np.full(len(paired_codes), items[code]),
                        "item_b": items[paired_codes],
                        "groups": pair_counts[paired_codes],
                        "led_groups": np.where(
                            paired_codes == code, min_item_counts[code], 0
                        ),
                    }
                )

    members = sort_array(collect_set(col(item_col).cast("long"))).alias("members")
    return (
        df.filter(col(item_col).isNotNull())
        .groupBy(*group_cols)
        .agg(members)
        .select("members")
        .mapInArrow(
            count_batches, "item_a long, item_b long, groups long, led_groups long"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("groups").alias("groups"), F.sum("led_groups").alias("led_groups"))
    )

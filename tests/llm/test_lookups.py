from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import buckets
from tallyhouse.llm.lookups import KeyedTable, lookup_values
from tallyhouse.llm.tasks import expose_library
from tests.support import assert_same_rows


def test_missing_keys_return_zero_for_every_field():
    records = np.array([[7, 2**64 - 1], [1, 2], [3, 2**63 + 1]], np.uint64)
    keys = np.array([2**64 - 1, 5, 7], np.uint64)
    assert lookup_values(keys, records).tolist() == [[2, 0, 1], [2**63 + 1, 0, 3]]
    assert lookup_values(keys, records[:, :0]).tolist() == [[0, 0, 0], [0, 0, 0]]


@pytest.mark.parametrize("copies", [1, 3])
def test_lookup_handles_hot_duplicate_and_missing_keys(scattered, copies):
    expose_library(scattered)
    partitioner = partial(buckets.bucket_of, count=6)
    numbers = np.arange(0, 300, 2)
    keys = buckets.mix64(numbers)
    lookup_table = pa.table(
        buckets.pack(partitioner(keys), keys, numbers, numbers + 1000)
    )

    def get_lookup_keys(block):
        return buckets.mix64(block["number"].to_numpy())

    def attach_values(block, lookup_results):
        (values,), indices = lookup_results.to(get_lookup_keys(block))
        return pa.table(
            {"number": block["number"], "value": values[indices].view(np.int64)}
        )

    number_col = when(col("id") % 3 == 0, 4).otherwise(col("id")).alias("number")
    requests_df = scattered.range(400).select(
        (col("id") % 7).alias("bucket"), number_col
    )
    result_df = KeyedTable(
        scattered.createDataFrame(lookup_table), 3, partitioner
    ).look_up(
        requests_df.groupBy("bucket"),
        get_lookup_keys,
        [2],
        attach_values,
        "number long, value long",
        copies,
    )
    requested_numbers = [i if i % 3 else 4 for i in range(400)]
    assert_same_rows(
        result_df.collect(),
        ((n, n + 1000 if n in numbers else 0) for n in requested_numbers),
    )

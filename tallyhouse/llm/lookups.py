"""Bulk key lookups against a table of packed records that is too large to broadcast.

Each request group deduplicates its keys before the shuffle, so frequent keys do not cause skew.
Each request id holds the group id in its high 32 bits and the key's index in the group's sorted
keys in its low 32 bits. Responses contain only indices and values, and only for matched keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, sequence

from tallyhouse.llm import buckets


def lookup_values(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return the value fields of the unpacked record matching each key, or 0 for missing keys."""
    indices = pc.index_in(keys, pa.array(records[0])).fill_null(-1).to_numpy()
    return np.pad(records[1:], [(0, 0), (0, 1)]).take(indices, axis=1)


class LookupResults:
    """Lookup responses for a single request group."""

    def __init__(self, rows: pa.Table, num_fields: int):
        self._places, *self._values = buckets.unpack(rows, num_fields + 1)

    def to(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fields of the distinct requested keys (0 if missing) and each key's index."""
        sort_order, starts = buckets.group_by_hash(keys)
        indices = np.empty_like(sort_order)
        indices[sort_order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        fields = np.zeros((len(self._values), len(starts)), np.uint64)
        for field, values in zip(fields, self._values):
            field[self._places.view(np.int64)] = values
        return fields, indices


@dataclass(frozen=True)
class KeyedTable:
    """A lookup table of `PACKED_SCHEMA` records with `width` fields each.

    The first field is a unique key, and `home` maps each key to the bucket that stores it.
    """

    rows: DataFrame
    width: int
    home: Callable[[np.ndarray], np.ndarray]

    def by_bucket(self) -> GroupedData:
        return self.rows.groupBy("bucket")

    def look_up(
        self,
        request_groups: GroupedData,
        extract_keys: Callable[[pa.Table], np.ndarray],
        fields: Sequence[int],
        process_results: Callable[[pa.Table, LookupResults], pa.Table],
        schema: str = buckets.PACKED_SCHEMA,
        replicas: int = 1,
    ) -> DataFrame:
        """Look up `fields` for each group's keys, then apply `process_results` to the group.

        `request_groups` must be grouped by an integer `bucket` column with values below 2^31, and
        `extract_keys` returns a group's lookup keys. If a table bucket would receive more requests
        than a task can hold, increase `replicas` to spread them over copies of that bucket.
        """
        width, get_bucket = self.width, self.home

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.sort(extract_keys(rows))
            group_id = rows["bucket"][0].as_py()
            keys = keys[buckets.find_run_starts(keys)]
            request_ids = (group_id << 32) + np.arange(len(keys))
            return pa.table(
                buckets.pack(
                    get_bucket(keys) * replicas + group_id % replicas, keys, request_ids
                )
            )

        def build_responses(requests: pa.Table, rows: pa.Table) -> pa.Table:
            keys, request_ids = buckets.unpack(requests, 2)
            records = buckets.unpack(rows, width)
            matches = pc.index_in(keys, pa.array(records[0]))
            indices = matches.drop_null().to_numpy()
            request_ids = request_ids[matches.is_valid().to_numpy(zero_copy_only=False)]
            values = (records[field].take(indices) for field in fields)
            return pa.table(
                buckets.pack_runs(request_ids >> 32, request_ids & 0xFFFFFFFF, *values)
            )

        def handle_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return process_results(rows, LookupResults(responses, len(fields)))

        requests = request_groups.applyInArrow(
            build_requests, buckets.PACKED_SCHEMA
        ).groupBy("bucket")
        responses = requests.cogroup(self._copied(replicas)).applyInArrow(
            build_responses, buckets.PACKED_SCHEMA
        )
        return request_groups.cogroup(responses.groupBy("bucket")).applyInArrow(
            handle_responses, schema
        )

    def _copied(self, replicas: int) -> GroupedData:
        # Keep the plan unchanged so that a self-lookup reuses one shuffle for both sides.
        if replicas == 1:
            return self.by_bucket()
        first_bucket = col("bucket") * replicas
        salted_bucket = explode(
            sequence(first_bucket, first_bucket + replicas - 1)
        ).alias("bucket")
        return self.rows.select(salted_bucket, "records").groupBy("bucket")

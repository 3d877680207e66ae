"""Compact serialisation for shuffling one small record per word of a corpus.

A Spark row per record would cost several times the word itself, so each task emits one row per
bucket containing all its records for that bucket. Records are stored as byte planes, which lets
shuffle compression exploit the redundancy in sorted numbers. All-zero planes are omitted: each
row starts with a one-byte bitmask per field indicating which planes are present.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

PACKED_SCHEMA = "bucket long, records binary"

# Buckets are hash-partitioned; using several per partition reduces task skew.
_BUCKETS_PER_PARTITION = 4
_RECORDS_PER_BATCH = 1 << 19


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_bucket_count(
    spark: SparkSession, total_size: int, max_bucket_size: int
) -> int:
    """Return a bucket count high enough to stay within `max_bucket_size` and avoid idle tasks."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        total_size // max_bucket_size + 1, _BUCKETS_PER_PARTITION * num_partitions
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash that maps 0 to 0."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def bucket_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """Assign each hash to one of `count` equal-width buckets."""
    return (hashes >> 32) * np.uint64(count) >> 32


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes and the start of each group in that order.

    A plain sort is several times faster than an argsort, so each hash's index is stored in its low
    bits. A second sort fixes the order in the rare case that hashes differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, find_run_starts(sorted_hashes)


def pack(buckets: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack records of 64-bit fields into `PACKED_SCHEMA` rows, preserving order within buckets."""
    bucket_ids = buckets.astype(np.min_scalar_type(int(buckets.max(initial=0))))
    if np.any(bucket_ids[1:] < bucket_ids[:-1]):
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids, fields = bucket_ids[order], [field[order] for field in fields]
    return pack_runs(bucket_ids, *fields)


def pack_runs(buckets: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack each run of same-bucket records into one row. Unlike `pack`, this does not sort."""
    fields = [np.ascontiguousarray(field).view(np.uint64) for field in fields]
    plane_mask = (
        np.array([np.bitwise_or.reduce(field) for field in fields]).view(np.uint8) > 0
    )
    # Always keep one plane so the record count can be recovered.
    plane_mask[0] = True
    planes = np.empty((plane_mask.sum(), len(buckets)), np.uint8)
    for plane, plane_index in zip(planes, np.flatnonzero(plane_mask)):
        plane[:] = fields[plane_index // 8].view(np.uint8)[plane_index % 8 :: 8]
    header = np.packbits(plane_mask).tobytes()
    starts = find_run_starts(buckets)
    ranges = pairwise([*starts.tolist(), len(buckets)])
    records = pa.array(
        [header + planes[:, a:b].copy().data for a, b in ranges], pa.binary()
    )
    return pa.record_batch(
        {"bucket": buckets[starts].astype(np.int64), "records": records}
    )


def unpack(table: pa.Table, num_fields: int) -> np.ndarray:
    """Unpack `PACKED_SCHEMA` rows into a uint64 array of shape (num_fields, record count)."""
    rows_by_header = defaultdict(list)
    for row in table["records"].to_numpy():
        rows_by_header[row[:num_fields]].append(row)
    layouts = []
    for header, rows in rows_by_header.items():
        plane_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(header, np.uint8))
        ).tolist()
        chunks = [
            np.frombuffer(row, np.uint8, -1, num_fields).reshape(len(plane_indices), -1)
            for row in rows
        ]
        layouts.append((plane_indices, np.concatenate(chunks, axis=1)))

    fields = np.zeros(
        (num_fields, sum(planes.shape[1] for _, planes in layouts), 8), np.uint8
    )
    offset = 0
    for plane_indices, planes in layouts:
        for plane_index, plane in zip(plane_indices, planes):
            fields[plane_index // 8, offset : offset + len(plane), plane_index % 8] = (
                plane
            )
        offset += planes.shape[1]
    return fields.view(np.uint64)[:, :, 0]


def iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per bucket from a partition that is sorted by bucket."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(batch["bucket"].to_numpy()), len(batch)]
        )
    )
    for _, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
        yield pa.Table.from_batches(bucket_runs)


def coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small batches of unpacked records into batches large enough to pack efficiently."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += batch.shape[1]
        if count >= _RECORDS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)

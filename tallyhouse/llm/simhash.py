"""Near-duplicate document detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into two 32-bit segments. If two fingerprints differ in at most d bits,
either their low segments differ in at most d // 2 or their high segments in at most (d - 1) // 2.
Probing those small Hamming balls therefore finds every matching pair. Fingerprints are
deduplicated first, so exact duplicates add no search cost.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.tasks import stored, apply_text_udf
from tallyhouse.llm.words import WHITESPACE_SPLIT_LOWER, Words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Segment values shared by more fingerprints than this use exact lookups, not pairwise comparison.
HOT_BUCKET_THRESHOLD = 256

_SEED = 42
_SEGMENT_BITS = 32
_MAX_SUPPORTED_DISTANCE = 4
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(
    spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words`
    is treated as a single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[np.ndarray]:
        words = Words(texts, WHITESPACE_SPLIT_LOWER)
        starts, lengths = words.windows_or_whole(shingle_words)
        hashes = map(
            xxhash.xxh64_intdigest, words.phrases(starts, lengths), repeat(_SEED)
        )
        byte_lanes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        text_indices = words.owners[starts]
        bin_offsets = text_indices * 256
        histograms = (
            np.bincount(bin_offsets + lane, minlength=len(texts) * 256)
            for lane in byte_lanes
        )
        bit_counts = np.hstack(
            [hist.reshape(-1, 256) @ _BYTE_TO_BITS for hist in histograms]
        )
        majority = (
            2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]

    return apply_text_udf(spark, compute_fingerprints, "fingerprint long", text)[
        "fingerprint"
    ]


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all segment-wide masks with at most `radius` bits set, ordered by bit count."""
    bit_sets = (
        bits
        for n in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _shift_to_segment(bits: Column, segment: Column) -> Column:
    return call_function("shiftleft", bits, segment * _SEGMENT_BITS)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs (`fingerprint`, `other`) of distinct fingerprints within `max_distance` bits.

    A pair may appear once per segment. Near-duplicates share segment values, so pairwise comparison
    within a bucket would be quadratic. A probe that hits a bucket larger than `hot_threshold`
    instead enumerates bit flips in the other segment, up to the remaining distance, and looks up
    the full fingerprints. This is exact and has a bounded cost per probe.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits."
        )
    query, other, probe, segment = map(
        col, ("fingerprint", "other", "probe", "segment")
    )
    bucket_key = ["segment", "value"]

    def segment_value(bits: Column) -> Column:
        return bits.bitwiseAND(
            _shift_to_segment(lit(2**_SEGMENT_BITS - 1), segment)
        ).alias("value")

    segments = fingerprints.select(query, explode(lit([0, 1])).alias("segment"))
    entries = segments.select(segment, segment_value(query), query.alias("other"))
    hot_buckets = stored(
        entries.groupBy(bucket_key)
        .count()
        .filter(col("count") > hot_threshold)
        .select(bucket_key)
    )
    index = entries.join(hot_buckets, bucket_key, "left_anti").unionByName(
        hot_buckets, allowMissingColumns=True
    )

    probe_masks = array(
        lit(_hamming_ball_masks(max_distance // 2)),
        lit(_hamming_ball_masks(max(max_distance - 1, 0) // 2)),
    )
    probes = (
        segments.withColumn("flips", explode(probe_masks[segment]))
        .withColumn("probe", query.bitwiseXOR(_shift_to_segment(col("flips"), segment)))
        .filter(probe <= query)
        .select(query, probe, segment, segment_value(probe))
    )
    is_canonical_pair = (probe < query) | (other < query)
    is_within_distance = bit_count(query.bitwiseXOR(other)) <= max_distance
    probe_hits = stored(
        probes.join(index, bucket_key).filter(
            other.isNull() | (is_canonical_pair & is_within_distance)
        )
    )

    ball_sizes = lit(
        [
            len(_hamming_ball_masks(max_distance - flipped))
            for flipped in range(max_distance + 1)
        ]
    )
    remaining_masks = F.slice(
        lit(_hamming_ball_masks(max_distance)),
        1,
        ball_sizes[bit_count(query.bitwiseXOR(probe))],
    )
    hot_bucket_pairs = (
        probe_hits.filter(other.isNull())
        .withColumn("flips", explode(remaining_masks))
        .withColumn(
            "other", probe.bitwiseXOR(_shift_to_segment(col("flips"), 1 - segment))
        )
        .filter(is_canonical_pair)
        .join(fingerprints.select(query.alias("other")), "other", "left_semi")
    )
    return (
        probe_hits.dropna()
        .select(query, other)
        .union(hot_bucket_pairs.select(query, other))
    )


def _compress_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one edge per fingerprint, to the minimum of its connected component within the batch."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        parents = np.arange(len(nodes))
        while not np.array_equal(*(roots := parents[endpoints].reshape(2, -1))):
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parents, parents[parents]):
                parents = parents[parents]
        yield pa.record_batch([nodes, nodes[parents]], batch.schema.names)


def _row_key() -> Column:
    """Build a key that identifies rows and sorts them by id (nulls last), then by text hash."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("identity")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (`identity`, `fingerprint`) per row, and (`first` row, `group`) per fingerprint."""
    fingerprint = simhash(docs.sparkSession, "text", shingle_words).alias("fingerprint")
    rows = stored(docs.select(_row_key(), fingerprint))
    fingerprints = stored(
        rows.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges = find_near_duplicate_pairs(fingerprints, max_distance)
    components = connected_components(
        edges.mapInArrow(_compress_to_star_edges, edges.schema), *edges.columns
    )
    clustered = fingerprints.join(components, col("fingerprint") == col("node"), "left")
    cluster_id = coalesce("component", "fingerprint").alias("group")
    return rows, clustered.select("fingerprint", "first", cluster_id)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the lowest id in its cluster).

    Clusters are connected components of fingerprints that differ in at most `max_distance` bits.
    Texts are never truncated; null and empty texts have fingerprint 0 and are clustered like any
    other. Duplicate rows and ids are preserved, and each is matched on its own text. Rows with a
    null id are clustered too; `component_id` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input produces empty output.
    """
    rows, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = clusters.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labelled = lookup_join(clusters, component_ids, "group")
    return rows.join(labelled, "fingerprint").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per cluster found by `group_near_duplicates`, preserving the input schema.

    The row with the lowest id is kept (nulls last). Ties on id and text are broken arbitrarily.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    representative_keys = clusters.groupBy("group").agg(
        F.min("first").alias("identity")
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    representatives = keyed_docs.join(representative_keys, "identity", "left_semi")
    return keep_first(representatives, ["identity"], "identity").select("row.*")

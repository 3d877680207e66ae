"""Cross-document substring deduplication using Rabin-Karp hashes of word windows.

Every window is hashed twice. One hash is its key and the other selects its bucket, so two windows
match only if both hashes agree. The bucket count scales with the corpus, which keeps the expected
number of false matches below one per 100 TB.

Each block of documents is deduplicated locally before the shuffle and emits each distinct window
once. This limits skew: even a passage shared by a third of all documents adds only one record per
block to its bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyhouse.llm import buckets
from tallyhouse.llm.tasks import (
    unique_column_name,
    map_text_blocks,
    stored,
    apply_text_udf,
    with_struct_fields,
)
from tallyhouse.llm.words import (
    SECOND_BASE,
    WHITESPACE_SPLIT,
    SPANS_TYPE,
    RollingHash,
    Words,
)

WINDOW_WORDS = 50

_TEXT_BYTES_PER_BUCKET = 4 << 20
_REMOVAL_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def _split_first_and_repeated(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of first and repeated occurrences, one per key and document.

    A key's first occurrence is the one in the document with the lowest id.
    """
    order, starts = buckets.group_by_hash(keys)
    grouped_ids = doc_ids[order]
    min_ids = np.minimum.reduceat(grouped_ids, starts)
    is_repeat = grouped_ids > np.repeat(min_ids, np.diff(starts, append=len(order)))
    first = order[~is_repeat]
    repeats = order[is_repeat]
    repeats = repeats[np.argsort(doc_ids[repeats], kind="stable")]
    pair_hashes = keys[repeats] + buckets.mix64(doc_ids[repeats])
    return (
        first[buckets.find_run_starts(keys[first])],
        repeats[buckets.find_run_starts(pair_hashes)],
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return, per `doc_id`, the `keys` of windows that also occur in a document with a lower id."""
    docs = docs.select(col("doc_id").cast("long"), "text").dropna()
    num_buckets = buckets.compute_bucket_count(
        docs.sparkSession, buckets.count_text_bytes(docs), _TEXT_BYTES_PER_BUCKET
    )

    def pack_by_doc_id(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        return buckets.pack(
            buckets.bucket_of(buckets.mix64(doc_ids), num_buckets), keys, doc_ids
        )

    def hash_windows(
        texts: list[bytes], batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        words = Words(texts, WHITESPACE_SPLIT)
        starts = words.full_windows(window)
        word_hashes = words.hashes()
        keys = RollingHash(word_hashes).of(starts, window)
        doc_ids = batch["doc_id"].to_numpy()[words.owners[starts]]
        first, repeats = _split_first_and_repeated(keys, doc_ids)
        bucket_hashes = RollingHash(word_hashes, SECOND_BASE).of(starts[first], window)
        candidates = buckets.pack(
            buckets.bucket_of(bucket_hashes, num_buckets), keys[first], doc_ids[first]
        )
        for packed, is_repeat in (candidates, False), (
            pack_by_doc_id(keys[repeats], doc_ids[repeats]),
            True,
        ):
            yield packed.append_column("is_late", pa.repeat(is_repeat, len(packed)))

    def find_bucket_repeats(rows: pa.Table) -> np.ndarray:
        candidates = buckets.unpack(rows.filter(pc.invert(rows["is_late"])), 2)
        _, repeats = _split_first_and_repeated(
            candidates[0], candidates[1].view(np.int64)
        )
        return np.hstack(
            [candidates[:, repeats], buckets.unpack(rows.filter(rows["is_late"]), 2)]
        )

    def emit_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in buckets.coalesce_batches(
            map(find_bucket_repeats, buckets.iter_buckets(batches))
        ):
            yield pack_by_doc_id(*records)

    def group_keys_by_doc(rows: pa.Table) -> pa.Table:
        keys, doc_ids = buckets.unpack(rows, 2)
        order = np.argsort(doc_ids)
        starts = buckets.find_run_starts(doc_ids[order])
        doc_keys = [part.tobytes() for part in np.split(keys[order], starts[1:])]
        return pa.table(
            {"doc_id": doc_ids[order[starts]].view(np.int64), "keys": doc_keys}
        )

    windows = map_text_blocks(
        docs, hash_windows, f"{buckets.PACKED_SCHEMA}, is_late boolean"
    )
    partitioned = windows.repartition("bucket").sortWithinPartitions("bucket")
    repeated_windows = partitioned.mapInArrow(emit_repeats, buckets.PACKED_SCHEMA)
    return repeated_windows.groupBy("bucket").applyInArrow(
        group_keys_by_doc, "doc_id long, keys binary"
    )


def _with_removal_struct(docs: DataFrame, window: int, col_name: str) -> DataFrame:
    """Add a `_REMOVAL_SCHEMA` struct column named `col_name` to the documents."""
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def remove_spans(texts: list[bytes], repeated_keys: pa.Array) -> tuple:
        words = Words(texts, WHITESPACE_SPLIT)
        starts = words.full_windows(window)
        keys = RollingHash(words.hashes()).of(starts, window)
        doc_offsets = np.searchsorted(starts, words.firsts)
        is_repeat = np.zeros(len(starts), bool)
        for start, end, packed_keys in zip(
            doc_offsets, doc_offsets[1:], repeated_keys.to_pylist()
        ):
            if packed_keys:
                repeats = np.sort(np.frombuffer(packed_keys, np.uint64))
                doc_keys = keys[start:end]
                is_repeat[start:end] = (
                    repeats.take(np.searchsorted(repeats, doc_keys), mode="clip")
                    == doc_keys
                )
        return words.counts, *words.cut(starts[is_repeat], starts[is_repeat] + window)

    repeated_windows = stored(_find_repeated_windows(docs, window)).withColumnRenamed(
        "keys", col_name
    )
    removal = col(col_name)
    return (
        docs.join(repeated_windows, "doc_id", "left")
        .select(
            docs["*"],
            apply_text_udf(
                docs.sparkSession, remove_spans, _REMOVAL_SCHEMA, "text", col_name
            ).alias(col_name),
        )
        .withColumn(
            col_name,
            removal.withField("kept_text", coalesce(removal["kept_text"], "text")),
        )
    )


def mark_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Mark every sequence of `window` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`,
    `removed_spans` (maximal half-open intervals of word indices) and `kept_text` (the text with
    those spans removed). These overwrite columns of the same name; other columns pass through.

    Every row is returned, so empty input produces empty output. Texts are never truncated. Null,
    empty and short texts have no windows and are unchanged. Repeats within a document, or between
    rows with the same id, are kept. Rows with a null id are excluded from matching.
    """
    col_name = unique_column_name(docs, "cuts")
    return with_struct_fields(
        _with_removal_struct(docs, window, col_name), col(col_name)
    ).drop(col_name)


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by `mark_duplicate_spans` from `text`, preserving the input columns.

    A document is dropped if it had words and all of them were removed.
    """
    col_name = unique_column_name(docs, "cuts")
    removal = col(col_name)
    return (
        _with_removal_struct(docs, window, col_name)
        .filter(
            (removal["n_removed"] == 0) | (removal["n_removed"] < removal["n_words"])
        )
        .withColumn("text", removal["kept_text"])
        .drop(col_name)
    )

"""Detection and removal of benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set, so documents are scanned without a
shuffle. Every hash match is verified against the actual words to rule out collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tallyhouse.llm.buckets import count_text_bytes
from tallyhouse.llm.tasks import (
    unique_column_name,
    stored,
    apply_text_udf,
    with_struct_fields,
)
from tallyhouse.llm.words import ALPHANUMERIC_LOWER, SPANS_TYPE, RollingHash, Words
from tallyhouse.operators.ordered import number_rows
from tallyhouse.sources.scratch import release

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting hash set is about eight times as large.
BROADCAST_TEXT_BYTES = 8 << 20

_HITS_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, kept_text string, item_ids array<string>"


class _WindowIndex:
    """Index of benchmark n-grams, stored as sorted hashes with offsets into the item text."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words = Words(texts, ALPHANUMERIC_LOWER)
        starts, lengths = words.windows_or_whole(window)
        hashes = RollingHash(words.hashes()).of(starts, lengths)
        order = np.argsort(hashes)
        entries = [
            words.offsets[starts],
            words.offsets[starts + lengths] - 1,
            words.owners[starts],
        ]
        self._hashes = hashes[order]
        self._entries = np.stack(entries, axis=1, dtype=np.int32)[order]
        self._item_ids = item_ids
        self._joined = words.joined
        self._lengths = np.unique(lengths).tolist()
        # A sparse table of hash prefixes filters out most n-grams with a single lookup.
        self._shift = 64 - max(len(hashes).bit_length() + 3, 18)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start, end and benchmark item IDs of each n-gram match."""
        rolling_hash = RollingHash(words.hashes())
        for length in self._lengths:
            starts = words.full_windows(length)
            hashes = rolling_hash.of(starts, length)
            is_candidate = self._occupied[hashes >> self._shift]
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
            is_match = (
                self._hashes.take(np.searchsorted(self._hashes, hashes), mode="clip")
                == hashes
            )
            starts = starts[is_match]
            hashes = hashes[is_match]
            ids_by_phrase = {}
            for start, key, phrase in zip(
                starts.tolist(), hashes, words.phrases(starts, length)
            ):
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(key, phrase)
                if ids_by_phrase[phrase]:
                    yield start, start + length, ids_by_phrase[phrase]

    def _items_with(self, key: np.uint64, phrase: bytes) -> frozenset:
        start, end = (
            np.searchsorted(self._hashes, key, side) for side in ("left", "right")
        )
        entries = self._entries[start:end].tolist()
        return frozenset(
            self._item_ids[i] for a, b, i in entries if self._joined[a:b] == phrase
        )


def _split_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Shard items round-robin by size, so no shard exceeds `shard_bytes` by more than one item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    items_df = items_df.dropna(subset="text").withColumn("size", octet_length("text"))
    num_shards = count_text_bytes(items_df) // shard_bytes + 1
    if num_shards == 1:
        return [items_df]
    ranked_df = number_rows(items_df.distinct(), ["size", "item_id", "text"], "rank")
    return [
        ranked_df.filter(col("rank") % num_shards == shard_id)
        for shard_id in range(num_shards)
    ]


def _scan(spark: SparkSession, ngram_index: Broadcast, previous_hits: Column) -> Column:
    """Return a `_HITS_SCHEMA` struct of n-gram matches in `text`, merged with `previous_hits`."""

    def scan_batch(
        texts: list[bytes], previous_spans: pa.Array, previous_ids: pa.Array
    ) -> tuple:
        words = Words(texts, ALPHANUMERIC_LOWER)
        hit_spans = [
            (doc_offset + span["start"], doc_offset + span["end"])
            for doc_offset, doc_spans in zip(words.firsts, previous_spans.to_pylist())
            for span in doc_spans or ()
        ]
        matches_by_doc = [{frozenset(ids or ())} for ids in previous_ids.to_pylist()]
        for start, end, item_ids in ngram_index.value.hits(words):
            hit_spans.append((start, end))
            matches_by_doc[words.owners[start]].add(item_ids)
        starts, ends = np.array(hit_spans, np.int64).reshape(-1, 2).T
        matched_ids = [
            sorted(set().union(*id_sets) - {None}) for id_sets in matches_by_doc
        ]
        return words.counts, *words.cut(starts, ends), matched_ids

    return apply_text_udf(
        spark,
        scan_batch,
        _HITS_SCHEMA,
        "text",
        previous_hits["hit_spans"],
        previous_hits["item_ids"],
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int, hits_col: str
) -> DataFrame:
    """Add a `_HITS_SCHEMA` struct to the documents in the column named by `hits_col`."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark, hits = docs.sparkSession, col(hits_col)

    def broadcast_index(shard_df: DataFrame) -> Broadcast:
        items = shard_df.toArrow().to_pydict()
        return spark.sparkContext.broadcast(
            _WindowIndex(items["item_id"], items["text"], window)
        )

    *leading_shards, last_shard = _split_benchmark(benchmark, shard_bytes)
    scanned_df = docs.withColumn(hits_col, lit(None).cast(f"struct<{_HITS_SCHEMA}>"))
    stale_dfs = []
    for ngram_index in map(broadcast_index, leading_shards):
        scanned_df = stored(
            scanned_df.withColumn(hits_col, _scan(spark, ngram_index, hits))
        )
        ngram_index.destroy()
        release(*stale_dfs)
        stale_dfs = [scanned_df]
    return scanned_df.withColumn(
        hits_col, _scan(spark, broadcast_index(last_shard), hits)
    ).withColumn(
        hits_col, hits.withField("kept_text", coalesce(hits["kept_text"], "text"))
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` items (`item_id`, `text`).

    An n-gram is `window` consecutive words of an item, or the entire item if it is shorter.
    Matching ignores ASCII case, punctuation and spacing. Adds `n_words`, `n_hit`, `hit_spans`
    (maximal ranges of word indices, end exclusive), `kept_text` (the text with those spans removed)
    and `item_ids` (sorted strings). These overwrite columns of the same name; others pass through.

    A benchmark larger than `broadcast_text_bytes` is sharded, requiring one scan per shard.

    Every row is checked independently and returned, regardless of its ID, and text is never
    truncated. Null or empty texts and items have no words; an empty benchmark matches nothing.
    Items with the same ID count as one. Items with a null ID still match but are omitted from
    `item_ids`.
    """
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_hits(docs, benchmark, window, broadcast_text_bytes, hits_col)
    return with_struct_fields(scanned_df, col(hits_col)).drop(hits_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    drop_documents: bool = True,
    window: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the contamination that `mark_contamination` detects, preserving the input columns.

    If `drop_documents` is true, drop every document with a match. Otherwise, remove only the
    matching spans from `text`.
    """
    hits_col = unique_column_name(docs, "hits")
    scanned_df = _with_hits(docs, benchmark, window, broadcast_text_bytes, hits_col)
    hits = col(hits_col)
    if drop_documents:
        return scanned_df.filter(hits["n_hit"] == 0).drop(hits_col)
    return scanned_df.withColumn("text", hits["kept_text"]).drop(hits_col)

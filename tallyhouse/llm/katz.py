"""A word n-gram model with Katz backoff (Katz, 1987), stored and queried as partitioned tables.

    P(w | h) = d(c) * c / total(h)            if the n-gram (h, w) is stored with the count c
             = backoff(h) * P(w | shorter h)  otherwise

d is the Good-Turing discount. The leftover unigram mass is the probability of an unknown word.
Texts are split on ASCII whitespace, with A-Z lowercased. An end token terminates each text and is
also the context of its first word. N-grams are keyed by 64-bit hashes.

No part of the model is broadcast or collected. Each text block or n-gram bucket pre-aggregates
before the shuffle and deduplicates its lookup keys, so frequent words don't cause skew. All jobs
run in several passes, each of which shuffles a subset of the data and then releases it.

`train_katz` persists a model that `score_texts` can later apply to any texts. If the texts to score
are known in advance, `score_corpus` produces the same scores using much less scratch space.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, pmod, xxhash64

from tallyhouse.llm import buckets
from tallyhouse.llm.lookups import LookupResults, KeyedTable, lookup_values
from tallyhouse.llm.tasks import (
    BLOCK_BYTES,
    expose_library,
    low_disk_write_conf,
    map_text_blocks,
    stored,
)
from tallyhouse.llm.words import WHITESPACE_SPLIT_LOWER, Words, sizes_to_offsets
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.scratch import materialize_partitions, release, scratch_folder

ORDER = 3
MIN_COUNT = 1
# Counts above this are considered reliable and aren't discounted.
MAX_DISCOUNTED = 5
# With these defaults, each pass of a trigram model shuffles about twice the corpus's Parquet size.
COUNTING_PASSES, SCORING_PASSES = 3, 4

# Sentinel keys: the empty context, an n-gram that would start before its text, and the end token.
_ROOT, _NOTHING, _END = np.arange(3, dtype=np.uint64) << 62
# Target bucket sizes for counting, for normalisation, and for the stored model.
_RECORDS_PER_BUCKET = 1 << 19
_NGRAMS_PER_BUCKET = 1 << 18
_ENTRIES_PER_BUCKET = 1 << 15
_SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}
_BYTES_PER_WORD = 6
_GROUPS_PER_CORE = 8
# Encoded counts are below this; the bit pattern of a positive sum of discounted counts never is.
_TALLY_LIMIT = 1 << 52
_FREQUENCY_COLUMNS = ["order", "times", "ngrams", "occurrences", "stored"]
_COUNTS_SCHEMA = ", ".join(
    [buckets.PACKED_SCHEMA, *(f"{name} long" for name in _FREQUENCY_COLUMNS)]
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def compute_good_turing_discounts(count_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the Katz discount factor for each count from 0 to `MAX_DISCOUNTED` + 1.

    A count isn't discounted if its estimated factor is not between 0 and 1.
    """
    n = np.array(
        [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED + 2)], float
    )
    counts = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED + 1) * n[-1] / n[1]
        factors = ((counts + 1) * n[2:] / (counts * n[1:-1]) - correction) / (
            1 - correction
        )
    return np.array([1, *np.where((factors > 0) & (factors < 1), factors, 1), 1], float)


class _CorpusStatistics:
    """Statistics derived solely from a corpus's frequency rows (`_FREQUENCY_COLUMNS`)."""

    def __init__(self, frequencies: list[Row], order: int):
        self._frequencies, self.order = frequencies, order
        unigrams = [row for row in frequencies if row.order == 1]
        self.tokens = sum(row.occurrences for row in unigrams)
        self.vocabulary_size = sum(row.ngrams for row in unigrams)

    def discounts(self, order: int) -> np.ndarray:
        return compute_good_turing_discounts(
            {r.times: r.ngrams for r in self._frequencies if r.order == order}
        )

    def discounted(self, counts: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the discounted n-gram counts. An n-gram's level is n - 1."""
        discounts = np.array([self.discounts(n + 1) for n in range(self.order)])
        return discounts[levels, np.minimum(counts, MAX_DISCOUNTED + 1)] * counts


class KatzModel(_CorpusStatistics):
    """A trained model stored in `folder`.

    The `entries` table is bucketed by key. It holds each stored n-gram's count and, if the n-gram
    is the context of longer ones, its log10 backoff weight and its surplus (context total minus
    count). The small `frequencies` table holds the count-of-counts for each order, including
    n-grams that were pruned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        frequencies = spark.read.parquet(escape_glob(f"{folder}/frequencies")).collect()
        super().__init__(
            frequencies, max((row.order for row in frequencies), default=1)
        )
        self.buckets = sum(row.stored for row in frequencies) // _ENTRIES_PER_BUCKET + 1

    def entries(self) -> KeyedTable:
        """Read the (key, count, surplus, log10 backoff weight) records."""
        entries_df = self.spark.read.schema(buckets.PACKED_SCHEMA).parquet(
            escape_glob(f"{self.folder}/entries")
        )
        return KeyedTable(entries_df, 4, partial(buckets.bucket_of, count=self.buckets))


def _compute_ngram_keys(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, per order, and each text's token count.

    An n-gram's key is `mix64` of its context key, plus its suffix key.
    """
    words = Words(texts, WHITESPACE_SPLIT_LOWER)
    lengths = words.counts + 1
    offsets = sizes_to_offsets(lengths)[:-1]
    keys = np.empty((order, lengths.sum()), np.uint64)
    keys[0] = np.insert(words.hashes(), words.firsts[1:], _END)
    for level in range(1, order):
        np.add(
            buckets.mix64(np.roll(keys[level - 1], 1)), keys[level - 1], out=keys[level]
        )
        for position in range(level - 1):
            keys[level, offsets[lengths > position] + position] = _NOTHING
    return keys, lengths


def _suffixes(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram with its first word removed."""
    return np.where(contexts == _ROOT, _ROOT, keys - buckets.mix64(contexts))


def _compute_block_keys(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Run `_compute_ngram_keys` on a block, flatten the keys and prepend the empty context."""
    texts = block["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    keys, lengths = _compute_ngram_keys(texts, order)
    return np.append(_ROOT, keys), lengths


def _compute_bucket_frequencies(
    counts: np.ndarray, levels: np.ndarray, is_stored: np.ndarray, order: int
) -> pa.Table:
    bins = np.minimum(counts, MAX_DISCOUNTED + 2) * order + levels
    metrics = counts > 0, counts, is_stored
    sums = np.array([np.bincount(bins, metric) for metric in metrics], np.int64)
    used_bins = np.flatnonzero(sums[0])
    return pa.table(
        [used_bins % order + 1, used_bins // order, *sums[:, used_bins]],
        _FREQUENCY_COLUMNS,
    )


def _count_ngrams(
    docs: DataFrame, order: int, min_count: int, key_range: range, bucket_count: int
) -> DataFrame:
    """Count the n-grams in a key range and return the ones to store.

    Each record holds the key, the context key and an encoded count: count * `order` + n - 1.
    Rows with a null bucket hold the `_FREQUENCY_COLUMNS` for all n-grams in the range.
    """

    def count_block(texts: list[bytes], _: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, _ = _compute_ngram_keys(texts, order)
        in_range = np.flatnonzero(
            (keys >= key_range[0]) & (keys <= key_range[-1]) & (keys != _NOTHING)
        )
        sort_idx, starts = buckets.group_by_hash(keys.take(in_range))
        idx = in_range[sort_idx[starts]]
        context_keys = np.roll(keys, (1, 1), axis=(0, 1))
        context_keys[0] = _ROOT
        unique_keys = keys.take(idx)
        contexts = context_keys.take(idx)
        encoded_counts = (
            np.diff(starts, append=len(in_range)) * order + idx // keys.shape[1]
        )
        yield buckets.pack(
            buckets.bucket_of(unique_keys, bucket_count),
            unique_keys,
            contexts,
            encoded_counts,
        )

    def count_bucket(rows: pa.Table) -> pa.Table:
        keys, contexts, encoded_counts = buckets.unpack(rows, 3)
        encoded_counts = encoded_counts.view(np.int64)
        sort_idx, starts = buckets.group_by_hash(keys)
        idx = sort_idx[starts]
        counts = np.add.reduceat(encoded_counts[sort_idx] // order, starts)
        levels = encoded_counts[idx] % order
        is_stored = (counts >= min_count) | (levels == 0)
        frequencies = _compute_bucket_frequencies(counts, levels, is_stored, order)

        idx = idx[is_stored]
        encoded_counts = counts[is_stored] * order + levels[is_stored]
        bucket_ids = buckets.bucket_of(keys[idx], bucket_count)
        ngrams = pa.table(
            buckets.pack(bucket_ids, keys[idx], contexts[idx], encoded_counts)
        )
        return pa.concat_tables(
            [ngrams, frequencies], promote_options="default"
        ).combine_chunks()

    partial_counts = map_text_blocks(
        docs.select("text"), count_block, buckets.PACKED_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(count_bucket, _COUNTS_SCHEMA)


def _frequencies(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _FREQUENCY_COLUMNS[2:])
    return counts.filter(isnull("bucket")).groupBy(_FREQUENCY_COLUMNS[:2]).agg(*sums)


def _build_ngram_table(
    model: KatzModel, counts: DataFrame, bucket_count: int
) -> KeyedTable:
    """Build the n-gram count table, merging adjacent buckets because aggregation shrank them."""
    merge_factor = max(
        bucket_count * _NGRAMS_PER_BUCKET // (model.buckets * _ENTRIES_PER_BUCKET), 1
    )
    bucket = floor(col("bucket") / merge_factor).alias("bucket")
    ngrams_df = counts.dropna(subset="bucket").select(bucket, "records")
    return KeyedTable(
        ngrams_df, 3, lambda keys: buckets.bucket_of(keys, bucket_count) // merge_factor
    )


def _adjust_context_totals(counts: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Return context totals, adding 1 where discounting leaves no mass for unseen words."""
    return np.maximum(counts.view(np.int64), (mass + 1e-9).astype(np.int64) + 1)


def _contexts(model: KatzModel, ngrams: KeyedTable, order: int) -> KeyedTable:
    """Aggregate n-grams into one (key, suffix key, total, mass, suffix mass) record per context.

    `mass` sums the discounted counts of its n-grams, and `suffix_mass` those of their suffixes.
    """
    discounts = np.array([model.discounts(n) for n in range(1, order + 1)])
    token_count = model.tokens
    partitioner = ngrams.home

    def apply_discounts(encoded_counts: np.ndarray) -> np.ndarray:
        counts, levels = np.divmod(encoded_counts.view(np.int64), order)
        return discounts[levels, np.minimum(counts, MAX_DISCOUNTED + 1)] * counts

    def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
        sort_idx, starts = buckets.group_by_hash(keys)
        sums = (
            np.add.reduceat(column.view(np.float64)[sort_idx], starts)
            for column in columns
        )
        return [keys[sort_idx[starts]], *sums]

    def get_suffix_keys(rows: pa.Table) -> np.ndarray:
        return _suffixes(*buckets.unpack(rows, 3)[:2])

    def sum_bucket(rows: pa.Table, results: LookupResults) -> pa.Table:
        keys, contexts, encoded_counts = buckets.unpack(rows, 3)
        (encoded_suffix_counts,), key_idx = results.to(_suffixes(keys, contexts))
        sums = sum_by_key(
            contexts,
            apply_discounts(encoded_counts),
            apply_discounts(encoded_suffix_counts)[key_idx],
        )
        return pa.table(buckets.pack(partitioner(sums[0]), *sums))

    def build_records(sums: pa.Table, rows: pa.Table) -> pa.Table:
        keys, mass, suffix_mass = sum_by_key(*buckets.unpack(sums, 3))
        contexts, encoded_counts = lookup_values(keys, buckets.unpack(rows, 3))
        totals = _adjust_context_totals(
            np.where(keys == _ROOT, token_count, encoded_counts // order), mass
        )
        suffix_keys = _suffixes(keys, contexts)
        return pa.table(
            buckets.pack(
                partitioner(keys), keys, suffix_keys, totals, mass, suffix_mass
            )
        )

    sums = ngrams.look_up(ngrams.by_bucket(), get_suffix_keys, [2], sum_bucket).groupBy(
        "bucket"
    )
    contexts = sums.cogroup(ngrams.by_bucket()).applyInArrow(
        build_records, buckets.PACKED_SCHEMA
    )
    return replace(ngrams, rows=stored(contexts), width=5)


def _compute_backoff_weights(contexts: KeyedTable) -> KeyedTable:
    """Return each context's key, total and the log10 weight that normalises its probabilities."""
    partitioner = contexts.home

    def get_suffix_keys(rows: pa.Table) -> np.ndarray:
        return buckets.unpack(rows, 5)[1]

    def compute_weights(rows: pa.Table, results: LookupResults) -> pa.Table:
        records = buckets.unpack(rows, 5)
        (keys, suffix_keys, totals), (mass, suffix_mass) = records[:3], records[
            3:
        ].view(np.float64)
        (suffix_totals,), key_idx = results.to(suffix_keys)
        weights = (1 - mass / totals) / (
            1
            - suffix_mass / _adjust_context_totals(suffix_totals[key_idx], suffix_mass)
        )
        return pa.table(
            buckets.pack(partitioner(keys), keys, totals, np.log10(weights))
        )

    weights = contexts.look_up(
        contexts.by_bucket(), get_suffix_keys, [2], compute_weights
    )
    return replace(contexts, rows=stored(weights), width=3)


def _entries(
    ngrams: KeyedTable, weights: KeyedTable, order: int, bucket_count: int
) -> DataFrame:
    """Build `KatzModel.entries` by merging counts with context totals and weights by key."""

    def merge(ngram_rows: pa.Table, weight_rows: pa.Table) -> pa.Table:
        (keys, _, encoded_counts), contexts = buckets.unpack(
            ngram_rows, 3
        ), buckets.unpack(weight_rows, 3)
        count_records = np.pad([keys, encoded_counts // order], [(0, 2), (0, 0)])
        fields = np.hstack([count_records, np.insert(contexts, 1, 0, axis=0)])
        sort_idx, starts = buckets.group_by_hash(fields[0])
        keys, counts, totals, log_backoffs = (
            np.bitwise_or.reduceat(field[sort_idx], starts) for field in fields
        )
        bucket_ids = buckets.bucket_of(keys, bucket_count)
        surplus = np.maximum(totals, counts) - counts
        return pa.table(buckets.pack(bucket_ids, keys, counts, surplus, log_backoffs))

    return (
        ngrams.by_bucket()
        .cogroup(weights.by_bucket())
        .applyInArrow(merge, buckets.PACKED_SCHEMA)
    )


def train_katz(
    docs: DataFrame,
    order: int = ORDER,
    min_count: int = MIN_COUNT,
    folder: str | None = None,
    passes: int = COUNTING_PASSES,
) -> KatzModel:
    """Count all n-grams in `text` and write the model to a new `folder`, or to scratch space.

    By default all n-grams are stored. A higher `min_count` prunes rarer n-grams of two or more
    words. They still count towards the Good-Turing statistics and their context's total, and their
    mass goes to its backoff weight, so each context's probabilities sum to exactly 1. More `passes`
    trade extra scans for less scratch space without affecting the result.

    Null texts are treated as empty, and rows aren't deduplicated. If `docs` is empty, all words
    are unknown.
    """
    if min(order, min_count, passes) < 1:
        raise ValueError(
            "The order, the least count and the passes must be at least 1."
        )
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark)
    estimated_records = buckets.count_text_bytes(docs) // _BYTES_PER_WORD * order
    bucket_count = passes * buckets.compute_bucket_count(
        spark, estimated_records // passes, _RECORDS_PER_BUCKET
    )
    key_bounds = pairwise(2**64 * pass_idx // passes for pass_idx in range(passes + 1))
    count_parts = [
        stored(_count_ngrams(docs, order, min_count, range(*bounds), bucket_count))
        for bounds in key_bounds
    ]
    counts = reduce(DataFrame.union, count_parts)
    _frequencies(counts).write.parquet(f"{folder}/frequencies")

    model = KatzModel(spark, folder)
    ngrams = _build_ngram_table(model, counts, bucket_count)
    contexts = _contexts(model, ngrams, order)
    weights = _compute_backoff_weights(contexts)
    release(contexts.rows)
    with low_disk_write_conf(spark):
        entries = _entries(ngrams, weights, order, model.buckets)
        entries.write.options(**_SMALL_ROW_GROUPS).parquet(f"{folder}/entries")
    release(*count_parts, weights.rows)
    return model


class _BlockScorer:
    """Computes the lookup keys for a block of documents and scores it from the lookup results."""

    def __init__(self, model: _CorpusStatistics):
        self._order = model.order
        self._discounts = [model.discounts(n) for n in range(1, model.order + 1)]
        self._smoothed_tokens = model.tokens + model.vocabulary_size + 1

    def wanted(self, block: pa.Table) -> np.ndarray:
        return _compute_block_keys(block, self._order)[0]

    def score(self, block: pa.Table, results: LookupResults) -> pa.Table:
        keys, lengths = _compute_block_keys(block, self._order)
        entries, key_idx = results.to(keys)
        counts, surplus, log_backoffs = *entries[:2].view(np.int64), entries[2].view(
            np.float64
        )
        return self.sum_up(
            block, lengths, key_idx, counts, counts + surplus, log_backoffs
        )

    def sum_up(
        self,
        block: pa.Table,
        lengths: np.ndarray,
        key_idx: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        log_backoffs: np.ndarray,
    ) -> pa.Table:
        """Compute `_SCORES_SCHEMA` rows from the distinct entries and each key's index in them."""
        root = key_idx[0]
        ngrams = key_idx[1:].reshape(self._order, -1)

        def compute_log_probs(order: int, token_idx: np.ndarray) -> np.ndarray:
            if order == 0:
                return np.zeros(len(token_idx))
            contexts = (
                ngrams[order - 2][token_idx - 1]
                if order > 1
                else np.full(len(token_idx), root)
            )
            count = counts[ngrams[order - 1][token_idx]]
            total = totals[contexts]
            # An n-gram can be found without its context only on a hash collision.
            seen = (count > 0) & (count <= total)
            discounted = (
                self._discounts[order - 1].take(count[seen], mode="clip") * count[seen]
            )
            result = log_backoffs[contexts]
            result[seen] = np.log10(discounted / total[seen])
            result[~seen] += compute_log_probs(order - 1, token_idx[~seen])
            return result

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, sizes_to_offsets(lengths)[:-1])

        unigram_counts = counts[ngrams[0]]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": sum_per_text((unigram_counts > 0).astype(np.int64)),
                "base_score": sum_per_text(
                    np.log10((unigram_counts + 1) / self._smoothed_tokens)
                ),
                "score": sum_per_text(
                    compute_log_probs(self._order, np.arange(len(unigram_counts)))
                ),
            }
        )


def score_texts(
    docs: DataFrame, model: KatzModel, passes: int = SCORING_PASSES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each row.

    `n_known` counts tokens seen in training. `score` comes from the model, and `base_score` from an
    add-one unigram baseline. Texts are never truncated; a null or empty one is just the end token.
    Rows are scored independently, even if their ids are null or duplicated. A model trained on no
    text scores everything 0. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    bytes_per_pass = buckets.count_text_bytes(docs) // passes
    expose_library(spark)
    block_count = buckets.compute_bucket_count(spark, bytes_per_pass, BLOCK_BYTES)
    # A small model gets more lookups than its buckets can handle, so replicate them as needed.
    replicas = (
        bytes_per_pass
        // _BYTES_PER_WORD
        * model.order
        // (_RECORDS_PER_BUCKET * model.buckets)
        + 1
    )
    scorer = _BlockScorer(model)
    entries = model.entries()

    def score_pass(pass_idx: int) -> DataFrame:
        # Derive each row's block from its values so that task retries produce the same blocks.
        block_id = pmod(xxhash64("doc_id", "text"), lit(block_count * passes)).alias(
            "bucket"
        )
        texts = docs.select(block_id, col("doc_id").cast("long"), "text")
        blocks = texts.filter(floor(col("bucket") / block_count) == pass_idx).groupBy(
            "bucket"
        )
        return stored(
            entries.look_up(
                blocks, scorer.wanted, [1, 2, 3], scorer.score, _SCORES_SCHEMA, replicas
            )
        )

    return reduce(DataFrame.union, map(score_pass, range(passes)))


def _compute_group_indices(sort_idx: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each key's group index, given the output of `buckets.group_by_hash`."""
    group_idx = np.empty_like(sort_idx)
    group_idx[sort_idx] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(sort_idx))
    )
    return group_idx


def _count_block_ngrams(
    texts: DataFrame, order: int, pass_idx: int, passes: int, bucket_count: int
) -> DataFrame:
    """Count one key range and return the training counts of each block's n-grams.

    Each record holds an address (the key's index in the block's range * `passes` + `pass_idx`) and
    count * 4 plus two flags: 2 if a held-out text contains the n-gram, and 1 for exactly one block,
    the n-gram's owner. Rows with a null bucket hold the `_FREQUENCY_COLUMNS`.
    """
    min_key = 2**64 * pass_idx // passes
    max_key = 2**64 * (pass_idx + 1) // passes - 1

    def count_block(block: pa.Table) -> pa.Table:
        keys, lengths = _compute_block_keys(block, order)
        is_training = np.append(
            False, np.tile(np.repeat(block["trains"].to_numpy(), lengths), order)
        )
        is_training &= keys != _NOTHING
        in_range = np.flatnonzero((keys >= min_key) & (keys <= max_key))
        sort_idx, starts = buckets.group_by_hash(keys[in_range])
        in_range = in_range[sort_idx]
        idx = in_range[starts]
        counts = np.add.reduceat(is_training[in_range], starts, dtype=np.int64)
        is_held_out = counts < np.diff(starts, append=len(in_range))
        encoded_counts = (counts * 2 + is_held_out) * order + np.maximum(
            idx - 1, 0
        ) // lengths.sum()
        addresses = (
            (block["bucket"][0].as_py() << 32) + np.arange(len(idx)) * passes + pass_idx
        )
        keys = keys[idx]
        return pa.table(
            buckets.pack(
                buckets.bucket_of(keys, bucket_count), keys, encoded_counts, addresses
            )
        )

    def count_bucket(rows: pa.Table) -> pa.Table:
        keys, encoded_counts, addresses = buckets.unpack(rows, 3)
        sort_idx, starts = buckets.group_by_hash(keys)
        encoded_counts = encoded_counts.view(np.int64)[sort_idx]
        flagged_counts = encoded_counts // order
        levels = encoded_counts[starts] % order
        counts = np.add.reduceat(flagged_counts >> 1, starts)
        is_held_out = np.bitwise_or.reduceat(flagged_counts, starts) & 1
        responses = (counts * 4 + is_held_out * 2)[
            _compute_group_indices(sort_idx, starts)
        ]
        responses[sort_idx[starts]] += 1
        packed = pa.table(
            buckets.pack_runs(addresses >> 32, addresses & 0xFFFFFFFF, responses)
        )
        frequencies = _compute_bucket_frequencies(counts, levels, counts > 0, order)
        return pa.concat_tables(
            [packed, frequencies], promote_options="default"
        ).combine_chunks()

    partial_counts = texts.groupBy("bucket").applyInArrow(
        count_block, buckets.PACKED_SCHEMA
    )
    return partial_counts.groupBy("bucket").applyInArrow(count_bucket, _COUNTS_SCHEMA)


class _CountedBlock:
    """A block's distinct n-grams, with their counts and their context and suffix indices."""

    def __init__(
        self,
        block: pa.Table,
        count_rows: pa.Table,
        statistics: _CorpusStatistics,
        passes: int,
    ):
        self._block, self._statistics = block, statistics
        keys, self._lengths = _compute_block_keys(block, statistics.order)
        sort_idx, starts = buckets.group_by_hash(keys)
        idx = sort_idx[starts]
        self._places = _compute_group_indices(sort_idx, starts)

        addresses, unordered_responses = buckets.unpack(count_rows, 2).view(np.int64)
        pass_idx = addresses % passes
        responses = np.empty(len(idx), np.int64)
        responses[
            sizes_to_offsets(np.bincount(pass_idx))[pass_idx] + addresses // passes
        ] = unordered_responses
        self._counts = responses >> 2
        self._is_held_out = (responses & 2) > 0
        self._is_owned = (responses & 1) > 0
        self._is_unseen = (self._counts == 0) & (idx > 0) & (keys[idx] != _NOTHING)

        # One order lower, the suffix ends at the same token and the context at the previous one.
        token_count = self._lengths.sum()
        levels = np.maximum(idx - 1, 0) // token_count
        suffix_idx = idx - token_count
        context_idx = np.where(idx - 1 == levels * token_count, idx - 1, suffix_idx - 1)
        self._suffixes, self._contexts = self._places.take(
            [suffix_idx, context_idx], mode="clip"
        )

        self._kept = statistics.discounted(self._counts, levels)
        self._tallies = self._counts * statistics.order + levels
        self._counts[self._places[0]] = statistics.tokens
        self._keys = keys[idx]

    def context_shares(self, bucket_count: int) -> pa.Table:
        """Return a (key, partial mass, partial suffix mass, request, address) record per context.

        The partial sums cover the n-grams this block owns. Only held-out texts can back off, so
        other contexts need no weight. Their total exceeds their count only if no continuation is
        discounted, which can be determined from the undiscounted n-grams. A request is twice the
        count of a context that the block depends on, plus 1 if it backs off.

        Most contexts have at most one owned n-gram. Instead of two doubles, they store the encoded
        counts (count * order + n - 1) of that n-gram and its suffix, which take about a byte each.
        """
        key_count = len(self._keys)
        contexts = self._contexts
        is_undiscounted = (self._kept > 0) & (self._kept + 1e-9 >= self._counts)
        owned_idx = np.flatnonzero(self._is_owned & (self._kept > 0))
        owned_idx = owned_idx[
            is_undiscounted[owned_idx] | self._is_held_out[contexts[owned_idx]]
        ]
        context_idx = contexts[owned_idx]
        term_indices = (owned_idx, self._suffixes[owned_idx])
        ngram_counts = np.bincount(context_idx, minlength=key_count)
        sums = [
            np.bincount(context_idx, self._kept[idx], key_count).astype(np.float64)
            for idx in term_indices
        ]
        encoded_counts = np.zeros((len(term_indices), key_count), np.int64)
        for field, idx in zip(encoded_counts, term_indices):
            field[context_idx] = self._tallies[idx]
        requests = np.zeros(key_count, np.int64)
        for backs_off, required_idx in enumerate(
            [contexts[is_undiscounted], contexts[self._is_unseen]]
        ):
            requests[required_idx] = self._counts[required_idx] * 2 + backs_off

        def pack_records(
            idx: np.ndarray, mass: np.ndarray, suffix_mass: np.ndarray
        ) -> pa.RecordBatch:
            addresses = (self._block["bucket"][0].as_py() << 32) + idx * (
                requests[idx] > 1
            )
            fields = (
                self._keys[idx],
                mass[idx],
                suffix_mass[idx],
                requests[idx],
                addresses,
            )
            return buckets.pack(buckets.bucket_of(fields[0], bucket_count), *fields)

        output_idx = np.flatnonzero((ngram_counts > 0) | (requests > 1))
        is_sum = ngram_counts[output_idx] > 1
        batches = pack_records(output_idx[~is_sum], *encoded_counts), pack_records(
            output_idx[is_sum], *sums
        )
        return pa.Table.from_batches(batches).combine_chunks()

    def score(self, sum_rows: pa.Table) -> pa.Table:
        records = buckets.unpack(sum_rows, 3)
        idx, (mass, suffix_mass) = records[0].view(np.int64), records[1:].view(
            np.float64
        )
        totals = self._counts.copy()
        log_backoffs = np.zeros(len(self._keys))
        totals[idx] = _adjust_context_totals(totals[idx], mass)
        suffix_totals = _adjust_context_totals(totals[self._suffixes[idx]], suffix_mass)
        log_backoffs[idx] = np.log10(
            (1 - mass / totals[idx]) / (1 - suffix_mass / suffix_totals)
        )
        scorer = _BlockScorer(self._statistics)
        return scorer.sum_up(
            self._block, self._lengths, self._places, self._counts, totals, log_backoffs
        )


def _decode_shares(shares: np.ndarray, statistics: _CorpusStatistics) -> np.ndarray:
    """Decode a `context_shares` partial sum field to doubles, discounting any encoded counts."""
    values = shares.view(np.float64).copy()
    idx = np.flatnonzero(shares < _TALLY_LIMIT)
    values[idx] = statistics.discounted(
        *np.divmod(shares[idx].view(np.int64), statistics.order)
    )
    return values


def _sum_shares(rows: pa.Table, statistics: _CorpusStatistics) -> pa.Table:
    """Aggregate partial sums by context and route them to the blocks that need them.

    A block needs a context's sums if it backs off there or if they increase the context's total.
    """
    keys, mass, suffix_mass, requests, addresses = buckets.unpack(rows, 5)
    group_idx = _compute_group_indices(*buckets.group_by_hash(keys))
    mass, suffix_mass = (
        np.bincount(group_idx, _decode_shares(field, statistics))[group_idx]
        for field in (mass, suffix_mass)
    )
    counts = requests.view(np.int64) >> 1
    backs_off = (requests & 1) > 0
    idx = np.flatnonzero(
        (counts > 0) & (backs_off | (_adjust_context_totals(counts, mass) > counts))
    )
    addresses = addresses[idx]
    return pa.table(
        buckets.pack_runs(
            addresses >> 32, addresses & 0xFFFFFFFF, mass[idx], suffix_mass[idx]
        )
    )


def _summed_shares(
    shares: list[DataFrame], statistics: _CorpusStatistics, passes: int
) -> list[DataFrame]:
    """Materialize `_sum_shares` in passes, releasing each pass's input to make room for sums."""

    def sum_bucket(rows: pa.Table) -> pa.Table:
        return _sum_shares(rows, statistics)

    with low_disk_write_conf(shares[0].sparkSession):
        partitions = [
            materialize_partitions(df, col("bucket"), passes) for df in shares
        ]
    sums = []
    for pass_inputs in zip(*partitions):
        by_bucket = reduce(DataFrame.union, pass_inputs).groupBy("bucket")
        sums.append(stored(by_bucket.applyInArrow(sum_bucket, buckets.PACKED_SCHEMA)))
        release(*pass_inputs)
    return sums


def score_corpus(
    docs: DataFrame,
    train_filter: Column,
    order: int = ORDER,
    passes: int = COUNTING_PASSES,
) -> DataFrame:
    """Train an unpruned model on rows matching `train_filter`, then score all rows.

    Returns the `score_texts` columns plus `train_tokens`, the model's token count. `train_filter`
    must be deterministic; rows where it is null are held out. The model's keys make up most of its
    size and are not stored. Instead, each block receives the counts of its own n-grams and the sums
    of the contexts it needs, and recomputes the keys from its texts.
    """
    if min(order, passes) < 1:
        raise ValueError("The order and the passes must be at least 1.")
    spark = docs.sparkSession
    total_bytes = buckets.count_text_bytes(docs)
    expose_library(spark)
    min_groups = _GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
    bucket_count = max(
        total_bytes // _BYTES_PER_WORD // _RECORDS_PER_BUCKET + 1, min_groups
    )
    block_id = pmod(
        xxhash64("doc_id", "text"), lit(max(total_bytes // BLOCK_BYTES + 1, min_groups))
    )
    is_training = train_filter.eqNullSafe(True).alias("trains")
    texts = docs.select(
        block_id.alias("bucket"), col("doc_id").cast("long"), "text", is_training
    )

    def cogroup_in_passes(
        func: Callable, schema: str, rows: DataFrame
    ) -> list[DataFrame]:
        def build_pass(pass_idx: int) -> DataFrame:
            in_pass = col("bucket") % passes == pass_idx
            blocks, grouped_rows = (
                df.filter(in_pass).groupBy("bucket") for df in (texts, rows)
            )
            return blocks.cogroup(grouped_rows).applyInArrow(func, schema)

        return [build_pass(pass_idx) for pass_idx in range(passes)]

    count_parts = [
        stored(
            _count_block_ngrams(texts, order, pass_idx, passes, bucket_count * order)
        )
        for pass_idx in range(passes)
    ]
    counts_and_frequencies = reduce(DataFrame.union, count_parts)
    statistics = _CorpusStatistics(
        _frequencies(counts_and_frequencies).collect(), order
    )
    counts = counts_and_frequencies.dropna(subset="bucket").select("bucket", "records")

    def compute_partial_sums(block: pa.Table, rows: pa.Table) -> pa.Table:
        return _CountedBlock(block, rows, statistics, passes).context_shares(
            bucket_count
        )

    def score_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        is_sum = rows["is_sum"].to_numpy()
        counted_block = _CountedBlock(block, rows.filter(~is_sum), statistics, passes)
        return counted_block.score(rows.filter(is_sum))

    sum_parts = _summed_shares(
        cogroup_in_passes(compute_partial_sums, buckets.PACKED_SCHEMA, counts),
        statistics,
        passes,
    )
    sums = reduce(DataFrame.union, sum_parts).withColumn("is_sum", lit(True))
    model_df = counts.withColumn("is_sum", lit(False)).union(sums)
    scores = [
        stored(part)
        for part in cogroup_in_passes(score_block, _SCORES_SCHEMA, model_df)
    ]
    release(*count_parts, *sum_parts)
    train_tokens = lit(statistics.tokens).cast("long")
    return reduce(DataFrame.union, scores).withColumn("train_tokens", train_tokens)

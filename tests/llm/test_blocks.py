"""Tests for the array helpers that run inside Spark tasks."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    lit,
    repeat,
    when,
)

from tallyhouse.llm import buckets
from tallyhouse.llm.fitting import sample_within_budget, calibrate
from tallyhouse.llm.tasks import BLOCK_BYTES, apply_text_udf, with_struct_fields
from tallyhouse.llm.words import WHITESPACE_SPLIT, RollingHash, Words
from tests.llm.corpus import make_edge_case_documents, words_of


def test_window_hashes_match_iff_words_match():
    texts = [text or "" for _, text in make_edge_case_documents(longest=500)]
    words = Words([text.encode() for text in texts], WHITESPACE_SPLIT)
    starts = words.full_windows(3)
    expected = [
        " ".join(w[i : i + 3]) for w in map(words_of, texts) for i in range(len(w) - 2)
    ]
    assert [phrase.decode() for phrase in words.phrases(starts, 3)] == expected
    hashes = RollingHash(words.hashes()).of(starts, 3).tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_removed_spans_merge_within_but_not_across_texts():
    words = Words([b" a b\nc d  e", b"f g", b"", b"h i\tj k"], WHITESPACE_SPLIT)
    num_removed, spans, remaining = words.cut(
        np.array([4, 5, 1, 3, 8]), np.array([5, 7, 2, 5, 9])
    )
    assert num_removed.tolist() == [3, 2, 0, 1]
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == [
        [(1, 2), (3, 5)],
        [(0, 2)],
        [],
        [(1, 2)],
    ]
    assert remaining == [" a c ", "", None, "h j k"]


@pytest.mark.parametrize("records", [0, 1, 5000])
def test_pack_and_unpack_round_trip_records_by_bucket(records):
    fields = np.random.default_rng(0).integers(0, 2**64, (3, records), np.uint64)
    bucket_ids = buckets.bucket_of(fields[0], 70_000)
    packed = pa.table(buckets.pack(bucket_ids, *fields))
    assert packed["bucket"].to_pylist() == sorted(set(bucket_ids))
    assert np.array_equal(
        buckets.unpack(packed, 3), fields[:, np.argsort(bucket_ids, kind="stable")]
    )


def test_unpack_handles_rows_with_different_omitted_byte_planes():
    parts = np.array(
        [[[0, 0], [0, 0]], [[1, 300], [0, 2**40]], [[2**63, 5], [7, 0]]], np.uint64
    )
    packed = pa.Table.from_batches(
        buckets.pack(np.zeros(2, int), *part) for part in parts
    )
    assert [len(row) for row in packed["records"].to_pylist()] == [4, 8, 8]
    assert np.array_equal(buckets.unpack(packed, 2), np.hstack(parts))


def test_block_exceeds_size_limit_by_at_most_one_text(spark):
    def measure_block(texts):
        return [len(text) for text in texts], [sum(map(len, texts[:-1]))] * len(texts)

    text = repeat(lit("x"), BLOCK_BYTES // 3)
    docs = spark.range(8, numPartitions=1).withColumn("text", text)
    df = with_struct_fields(
        docs, apply_text_udf(spark, measure_block, "own long, before long", "text")
    )
    assert df.agg(F.min("own"), F.max("before") < BLOCK_BYTES).first() == (
        BLOCK_BYTES // 3,
        True,
    )


def test_sample_respects_budget_despite_duplicates_and_keeps_rare_labels(spark):
    label = when(col("id") < 3, "rare").otherwise("common").alias("label")
    text = when(col("id") % 3 == 2, "a copy").otherwise(format_string("%06d", "id"))
    sample = sample_within_budget(
        spark.range(30_000).select(label, text.alias("text")), 1200
    )
    label_counts = sample.groupBy("label").agg(count("*"), count_distinct("text"))
    assert sorted(label_counts.collect()) == [("common", 100, 100), ("rare", 3, 3)]


def test_calibration_recovers_logistic_parameters():
    rng = random.Random(0)
    scores = np.array([rng.uniform(-3, 3) for _ in range(20_000)])
    is_positive = np.array(
        [rng.random() < 1 / (1 + np.exp(1 - 2 * score)) for score in scores]
    )
    curve = calibrate(scores[is_positive], scores[~is_positive])
    assert (curve.slope, curve.intercept) == pytest.approx((2, -1), abs=0.1)

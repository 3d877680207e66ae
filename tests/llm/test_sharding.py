import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, physical_plan, sql_rows


def assert_balanced_and_contiguous(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1001])
def test_permutation_is_bijective(spark, count):
    permuted_df = spark.range(count).select(permute(col("id"), count, seed=count))
    assert sorted(value for (value,) in permuted_df.collect()) == list(range(count))


def test_seeds_give_uncorrelated_permutations_beyond_32_bits(spark):
    count = 10**11 + 3
    ids_df = spark.range(count - 4000, count)
    rows = ids_df.select(
        "id", *(permute(col("id"), count, seed) for seed in (0, 1))
    ).collect()
    columns = np.array(rows).T
    assert columns.min() >= 0 and columns.max() < count and len(set(columns[1])) == 4000
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.06


def test_shards_are_balanced_and_independent_of_partitioning(spark, scattered):
    documents = make_edge_case_documents()
    baseline_rows, repartitioned_rows = (
        assign_shards(create_documents_df(session, rows), 7).collect()
        for session, rows in ((spark, documents), (scattered, documents[::-1]))
    )
    assert_balanced_and_contiguous(baseline_rows, 7)
    assert_same_rows(baseline_rows, repartitioned_rows)
    assert_same_rows(((row.doc_id, row.text) for row in baseline_rows), documents)
    assert {row.position for row in baseline_rows} == {"position"}


def test_written_shards_are_sorted_by_slot(scattered, tmp_path):
    docs_df = scattered.range(300).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    write_shards(assign_shards(docs_df, 2), f"{tmp_path}/shards")
    slots_by_shard = defaultdict(list)
    for path in sorted(tmp_path.rglob("part-*")):
        slots_by_shard[path.parent.name] += (
            pq.ParquetFile(path).read()["slot"].to_pylist()
        )
    assert slots_by_shard == dict.fromkeys(["shard=0", "shard=1"], list(range(150)))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []


def test_report_covers_every_document_without_python_udfs(spark, sample_dir):
    report_df = queries.document_shards(spark, sample_dir)
    rows = report_df.collect()
    texts = sql_rows("SELECT doc_id, encode(text) FROM documents", sample_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert_balanced_and_contiguous(rows, queries.SHARDS)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", physical_plan(report_df)
    )


def test_report_computes_checksums_from_sharded_output(spark, sample_dir, monkeypatch):
    def assign_shards_and_append_marker(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn(
            "text", concat("text", lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_append_marker)
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = sql_rows("SELECT doc_id, encode(text || '!') FROM documents", sample_dir)
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows((row[:3] for row in rows), expected)

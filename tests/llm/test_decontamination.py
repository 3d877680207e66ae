import re

import numpy as np
import pytest

from tallyhouse.llm import decontamination, queries, sql
from tallyhouse.llm.decontamination import mark_contamination, remove_contamination
from tallyhouse.llm.words import ALPHANUMERIC_LOWER, Words
from tallyhouse.sources.scratch import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    lower,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, physical_plan


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_hits(documents, items):
    ngram_index = {}
    for item_id, text in items:
        words = normalised_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in documents:
        words = normalised_words(text)
        hit_positions = set()
        leaked_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    leaked_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, leaked_ids - {None})
        )


@pytest.mark.parametrize("broadcast_text_bytes", [10**6, 150])
def test_hits_match_brute_force_with_one_or_many_broadcast_chunks(
    spark, broadcast_text_bytes
):
    documents = make_edge_case_documents()
    sources = [text for _, text in documents if len(text or "") > 300]
    items = [(9, sources[0][20:110]), (10, sources[0][50:140]), (10, sources[1][:60])]
    items += [
        (None, sources[2][100:170]),
        (1, "TWO; words!"),
        (2, "?!"),
        (3, None),
        items[0],
    ]
    marked = mark_contamination(
        create_documents_df(spark, documents),
        create_benchmark_df(spark, items),
        10,
        broadcast_text_bytes,
    )
    actual = marked.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert_same_rows(actual, reference_hits(documents, items))
    assert any(row.item_ids == ["10", "9"] for row in actual)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    index = decontamination._WindowIndex(["x", "y"], [b"a b", b"c d"], window=2)
    assert list(index.hits(Words([b"b c d a"], ALPHANUMERIC_LOWER))) == [(1, 3, {"y"})]


def test_removes_contaminated_documents_or_spans_without_shuffle(spark):
    docs = create_documents_df(
        spark, [(1, "Well, the Cat-sat. On it"), (2, "the cat ran"), (3, None)]
    )
    benchmark = create_benchmark_df(spark, [(1, "the cat sat")])
    filtered, redacted = (
        remove_contamination(docs, benchmark, drop) for drop in (True, False)
    )
    clean_texts = {2: "the cat ran", 3: None}
    assert dict(filtered.select("doc_id", "text").collect()) == clean_texts
    assert dict(redacted.select("doc_id", "text").collect()) == {
        1: "Well, On it",
        **clean_texts,
    }
    assert_columns_preserved(redacted, docs)
    assert physical_plan(redacted).count("Exchange") == physical_plan(docs).count(
        "Exchange"
    )


def test_empty_tables_have_no_hits(spark):
    no_items = mark_contamination(
        create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    )
    assert no_items.select("n_words", "n_hit", "item_ids").collect() == [(1, 0, [])]
    no_docs = mark_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    )
    assert no_docs.collect() == []


def test_benchmark_overlap_matches_sql(spark, sample_dir):
    report = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(report, sql.BENCHMARK_OVERLAP, sample_dir)
    assert not report.filter("contaminated").isEmpty()

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from tallyhouse.sources.scratch import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    lower,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, sql_rows


def reference_simhash(text):
    words = words_of(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(documents):
    fingerprints = [reference_simhash(text) for _, text in documents]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    doc_ids = [doc_id for doc_id, _ in documents]
    for doc_id, fingerprint in zip(doc_ids, fingerprints):
        member_ids = {
            other_id
            for other_id, other_fp in zip(doc_ids, fingerprints)
            if other_fp in groups[fingerprint]
        }
        yield doc_id, fingerprint, min(member_ids - {None}, default=None)


@pytest.fixture(scope="module")
def documents():
    """Edge-case documents plus a chain of near duplicates, each dropping one more leading word."""
    words = random_text(random.Random(1), 700).split(" ")
    near_duplicates = [(200 + offset, " ".join(words[offset:])) for offset in range(40)]
    return make_edge_case_documents(longest=5000) + near_duplicates


def test_groups_match_brute_force(scattered, documents):
    groups = group_near_duplicates(create_documents_df(scattered, documents)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(actual, reference_groups(documents))
    assert (
        len({row.fingerprint for row in groups})
        > len({row.component_id for row in groups}) + 5
    )


def test_deduplication_keeps_one_row_per_group(spark, documents):
    docs_df = create_documents_df(spark, documents)
    deduped_df = drop_near_duplicates(docs_df)
    groups = reference_groups(documents)
    expected = {
        (fingerprint, component_id)
        for doc_id, fingerprint, component_id in groups
        if doc_id == component_id
    }
    assert_same_rows(
        ((reference_simhash(row.text), row.doc_id) for row in deduped_df.collect()),
        expected,
    )
    assert_columns_preserved(deduped_df, docs_df)


@pytest.mark.parametrize("distance, crowded", [(1, 2), (2, 1000), (2, 3), (3, 3)])
def test_pairs_are_exact_regardless_of_hot_segment_threshold(spark, distance, crowded):
    rng = random.Random(distance)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample([0, 5, 30, 31, 32, 40, 62, 63], num_flips))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for num_flips in rng.choices(range(5), k=60)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    pairs_df = find_near_duplicate_pairs(
        create_small_df(spark, zip(signed), "fingerprint long"), distance, crowded
    )
    all_pairs = combinations(fingerprints, 2)
    expected = {
        frozenset((a, b)) for a, b in all_pairs if (a ^ b).bit_count() <= distance
    }
    assert {
        frozenset(fingerprint % 2**64 for fingerprint in pair)
        for pair in pairs_df.collect()
    } == expected


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    groups = reference_groups(
        sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir).collect(), expected
    )

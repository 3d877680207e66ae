import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import buckets, katz, queries
from tallyhouse.llm.katz import (
    KatzModel,
    compute_good_turing_discounts,
    score_corpus,
    score_texts,
    train_katz,
)
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_edge_case_documents,
    words_of,
)
from tests.support import assert_same_rows, sql_rows

END_TOKEN = "the end"


def tokenize(text):
    return [*words_of(lower(text)), END_TOKEN]


def reference_katz_model(texts, order, min_count):
    """Train a pure-Python Katz model; return its n-gram counts and a P(word | context) function."""
    counts = Counter()
    for text in texts:
        tokens = (END_TOKEN, *tokenize(text))
        for end in range(2, len(tokens) + 1):
            counts.update(tokens[end - n : end] for n in range(1, min(order, end) + 1))
    discounts = {
        n: compute_good_turing_discounts(
            Counter(count for ngram, count in counts.items() if len(ngram) == n)
        )
        for n in range(1, order + 1)
    }
    context_totals = Counter()
    discounted_counts = defaultdict(dict)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        if count >= min_count or len(ngram) == 1:
            discounted_counts[ngram[:-1]][ngram[-1]] = (
                count * discounts[len(ngram)][min(count, 6)]
            )

    @cache
    def adjusted_total(context):
        return context_totals[context] + math.isclose(
            sum(discounted_counts[context].values()), context_totals[context]
        )

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(word, context[1:]) for word in discounted_counts[context])
            if context
            else 0
        )
        return (
            1 - sum(discounted_counts[context].values()) / adjusted_total(context)
        ) / (1 - lower_order_mass)

    def probability(word, context):
        if word in discounted_counts[context]:
            return discounted_counts[context][word] / adjusted_total(context)
        return backoff_weight(context) * (
            probability(word, context[1:]) if context else 1
        )

    return counts, probability


def reference_scores(documents, train_docs, order, min_count):
    counts, probability = reference_katz_model(
        (text for _, text in train_docs), order, min_count
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    for doc_id, text in documents:
        tokens = (END_TOKEN, *tokenize(text))
        unigram_counts = [counts[token,] for token in tokens[1:]]
        contexts = (tokens[max(i - order + 1, 0) : i] for i in range(1, len(tokens)))
        yield (
            doc_id,
            len(unigram_counts),
            sum(count > 0 for count in unigram_counts),
            sum(math.log10((count + 1) / smoothed_total) for count in unigram_counts),
            sum(map(math.log10, map(probability, tokens[1:], contexts))),
        )


@pytest.fixture(scope="module")
def documents():
    """Edge-case documents plus synthetic texts with the many rare words Good-Turing needs."""
    rng = random.Random(2)
    texts = (
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(60))
        for _ in range(100)
    )
    return make_edge_case_documents(longest=3000) + list(enumerate(texts, start=200))


def test_discounts_match_katz_formula_and_skip_invalid_statistics():
    discounts = compute_good_turing_discounts(
        {1: 1000, 2: 300, 3: 150, 4: 200, 5: 100, 6: 50}
    )
    assert discounts[1:3] == pytest.approx([(0.6 - 0.3) / 0.7, (0.75 - 0.3) / 0.7])
    assert (discounts[3], discounts[6]) == (1, 1)
    assert set(compute_good_turing_discounts({})) == {1}


@pytest.mark.parametrize("min_count", [1, 2])
def test_reference_probabilities_sum_to_one_for_any_context(documents, min_count):
    counts, probability = reference_katz_model(
        (text for _, text in documents), 3, min_count
    )
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1] + ["unknown word"]
    contexts = random.Random(0).sample(
        [ngram for ngram in counts if len(ngram) < 3], 50
    )
    for context in [
        (),
        (END_TOKEN,),
        ("w1", "w1"),
        ("same", "same"),
        ("new", "w1"),
        *contexts,
    ]:
        assert sum(probability(word, context) for word in vocabulary) == pytest.approx(
            1, abs=1e-12
        )


@pytest.mark.parametrize("order, min_count, passes", [(3, 2, 2), (4, 1, 1)])
def test_score_texts_matches_reference_model(
    scattered, documents, tmp_path, order, min_count, passes
):
    train_docs = documents[::2]
    model_dir = f"{tmp_path}/model [1]"
    train_katz(
        create_documents_df(scattered, train_docs), order, min_count, model_dir, passes
    )
    loaded_model = KatzModel(scattered, model_dir)
    scores_df = score_texts(
        create_documents_df(scattered, documents), loaded_model, passes
    )
    assert_same_rows(
        scores_df.collect(), reference_scores(documents, train_docs, order, min_count)
    )


@pytest.mark.parametrize("order, passes", [(3, 2), (4, 1), (1, 1)])
def test_score_corpus_matches_unpruned_reference_model(
    scattered, documents, order, passes
):
    # No continuation of "fixed" is discounted, and only one of the two training phrases shares
    # its context with the held-out text.
    phrases = [(1, "a fixed phrase"), (3, "only fixed here too")] * 7 + [
        (2, "a fixed idea")
    ]
    documents = documents + phrases
    train_docs = [row for row in documents if row[0] is not None and row[0] % 2]
    docs_df = create_documents_df(scattered, documents)
    scores_df = score_corpus(docs_df, col("doc_id") % 2 != 0, order, passes).drop(
        "train_tokens"
    )
    assert_same_rows(
        scores_df.collect(), reference_scores(documents, train_docs, order, 1)
    )


def test_each_pass_releases_shares_before_next_pass_stores_sums(spark, monkeypatch):
    calls = []
    stored = katz.stored
    release = katz.release
    monkeypatch.setattr(katz, "stored", lambda df: calls.append("store") or stored(df))
    monkeypatch.setattr(
        katz, "release", lambda *dfs: calls.append("free") or release(*dfs)
    )
    texts = [(1, "a b c a b")]
    scores_df = score_corpus(create_documents_df(spark, texts), lit(True), passes=2)
    assert "store free store free" in " ".join(calls)
    assert_same_rows(
        scores_df.drop("train_tokens").collect(), reference_scores(texts, texts, 3, 1)
    )


def test_score_corpus_handles_empty_or_fully_held_out_input(spark):
    scores_df = score_corpus(
        create_documents_df(spark, [(1, "a b")]), lit(False), passes=1
    )
    assert scores_df.collect() == [(1, 3, 0, 0, 0, 0)]
    assert (
        score_corpus(create_documents_df(spark, []), lit(True), passes=1).collect()
        == []
    )


def test_default_model_keeps_singleton_ngrams(spark):
    texts = [(1, "a b c d"), (2, "d c b a")]
    model = train_katz(create_documents_df(spark, texts[:1]), passes=1)
    seen, unseen = sorted(
        score_texts(create_documents_df(spark, texts), model, 1).collect()
    )
    assert seen.score > unseen.score
    assert_same_rows([seen, unseen], reference_scores(texts, texts[:1], 3, 1))


def test_training_and_scoring_handle_empty_input(spark):
    model = train_katz(create_documents_df(spark, []), passes=1)
    scores_df = score_texts(create_documents_df(spark, [(1, "a b")]), model, 1)
    assert scores_df.collect() == [(1, 3, 0, 0, 0)]
    assert score_texts(create_documents_df(spark, []), model, 1).collect() == []


def test_report_beats_unigram_baseline_on_held_out_texts_without_leakage(
    spark, sample_dir
):
    documents = sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    train_docs = [row for row in documents if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    rows = queries.document_probabilities(spark, sample_dir).collect()
    actual = (
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in rows
    )
    assert_same_rows(actual, reference_scores(documents, train_docs, 3, 1))
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_shares_omit_doubles_for_single_ngram_contexts(spark, monkeypatch):
    captured_shares = []
    summed_shares = katz._summed_shares

    def capture_shares(share_dfs, *args):
        captured_shares.extend(df.toArrow() for df in share_dfs)
        return summed_shares(share_dfs, *args)

    monkeypatch.setattr(katz, "_summed_shares", capture_shares)
    # Synthetic texts in which each word has one successor and rare words outnumber frequent ones.
    train_docs = [
        (1, " ".join(f"w{frequency}x{text_idx}x{word_idx}" for word_idx in range(20)))
        for frequency, num_texts in enumerate([90, 30, 14, 8, 5, 3], start=1)
        for text_idx in range(num_texts)
        for _ in range(frequency)
    ]
    documents = train_docs + [
        (2, f"{text} unseen") for _, text in dict.fromkeys(train_docs)
    ]
    scores_df = score_corpus(
        create_documents_df(spark, documents), col("doc_id") == 1, passes=1
    )
    expected = reference_scores(documents, train_docs, 3, 1)
    assert_same_rows(scores_df.drop("train_tokens").collect(), expected)
    (shares_table,) = captured_shares
    payload_bytes = sum(len(blob) - 5 for blob in shares_table["records"].to_pylist())
    assert payload_bytes / buckets.unpack(shares_table, 5).shape[1] < 18

"""Tests for language identification and quality scoring. Texts defined here are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import min_by

from tallyhouse.llm import language, quality, queries
from tallyhouse.sources.scratch import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, connect, sql_rows

UNKNOWN_LANGUAGE_TEXTS = [
    "Это предложение написано на языке, которого нет среди выученных. " * 3,
    "Tämä lause on kirjoitettu kielellä, jota malli ei ole koskaan nähnyt. " * 3,
    " ".join(
        "".join(random.Random(n).choices(string.ascii_lowercase, k=7))
        for n in range(40)
    ),
]
BLANK_TEXTS = [None, "", " 12,5 % \n🙂"]


@pytest.fixture(scope="module")
def corpus(spark, larger_dir):
    return queries.read_table(spark, larger_dir, "documents")


@pytest.fixture(scope="module")
def identifier(corpus):
    return language.train_identifier(with_clashing_columns(corpus))


def test_kneser_ney_interpolates_continuation_counts_and_sums_to_one():
    bigrams = np.array([[1, 2], [3, 2], [1, 3], [2, 1]], np.uint32)
    model = language.KneserNey(bigrams, np.array([2, 1, 1, 7]))
    # Both discounts are 2 / (2 + 2 * 1). Character 2 ends two of the four distinct bigrams.
    continuation = (2 - 0.5) / 4 + 0.5 * 3 / 4 / language.ALPHABET
    expected = [(2 - 0.5) / 3 + 0.5 * 2 / 3 * continuation, continuation]
    assert model.probabilities(np.array([[1, 2], [9, 2]], np.uint32)) == pytest.approx(
        expected
    )
    for context in (1, 2, 9):
        candidates = np.array(
            [[context, c] for c in range(1, language.ALPHABET + 1)], np.uint32
        )
        assert model.probabilities(candidates).sum() == pytest.approx(1)


def test_identifies_held_out_languages_with_low_rejection_rate(spark, larger_dir):
    labels = dict(sql_rows("SELECT doc_id, lang FROM documents", larger_dir))
    rows = queries.document_languages(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
    assert all(0 <= row.score <= 1 for row in rows)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, identifier):
    docs = create_documents_df(spark, enumerate(UNKNOWN_LANGUAGE_TEXTS + BLANK_TEXTS))
    rows = language.identify_languages(docs, identifier).orderBy("doc_id").collect()
    assert all(row.rejected and row.score < 0.1 for row in rows)
    assert all(
        row.lang_pred in identifier.models
        for row in rows[: len(UNKNOWN_LANGUAGE_TEXTS)]
    )
    assert {
        (row.lang_pred, row.score) for row in rows[len(UNKNOWN_LANGUAGE_TEXTS) :]
    } == {("und", 0)}


def test_long_text_is_classified_in_full_and_duplicates_match(
    spark, corpus, identifier
):
    typical_docs = corpus.filter(
        "n_chars BETWEEN 3000 AND 9000 AND text NOT RLIKE '[|!#]'"
    )
    texts = dict(typical_docs.groupBy("lang").agg(min_by("text", "doc_id")).collect())
    docs = create_documents_df(
        spark, [(None, texts["en"] * 20 + texts["fr"] * 800)] * 2
    )
    first, second = language.identify_languages(docs, identifier).drop("text").collect()
    assert first == second and first.lang_pred == "fr"
    assert_columns_preserved(language.drop_rejected(docs, identifier), docs)


@pytest.mark.parametrize(
    "examples, expected",
    [
        ([], "und"),
        ([(None, "abc"), ("x", None), ("x", "123")], "und"),
        ([("x", "abc abc")], "x"),
        ([("y", "abc abc"), ("x", "abc abc")], "x"),
    ],
    ids=["no rows", "nothing usable", "one text", "a tie"],
)
def test_identifier_handles_minimal_training_data(spark, examples, expected):
    identifier = language.train_identifier(
        create_small_df(spark, examples, "lang string, text string")
    )
    languages, _, rejected = identifier.identify([b"abc abc", b"1"])
    assert (list(languages), list(rejected)) == ([expected, "und"], [False, True])
    assert (
        language.identify_languages(
            create_documents_df(spark, []), identifier
        ).collect()
        == []
    )


def test_quality_model_is_accurate_and_calibrated_on_held_out_data(spark, larger_dir):
    labels = dict(sql_rows("SELECT doc_id, quality FROM labels", larger_dir))
    rows = queries.document_quality(spark, larger_dir).collect()
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in eval_rows]) < 0.03
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_quality_model_scores_full_text_and_handles_edge_cases(
    spark, corpus, larger_dir
):
    labels = queries.read_table(spark, larger_dir, "labels")
    model = quality.train_quality_model(*map(with_clashing_columns, (corpus, labels)))
    good = (
        corpus.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
        .first()
        .text
    )
    corrupted = good * 3 + good.replace(" ", "### ") * 300
    docs = create_documents_df(
        spark, [(1, good), (1, good), (2, corrupted), (3, ""), (None, None)]
    )
    scores = quality.score_quality(docs, model).select("doc_id", "score").collect()
    assert len(scores) == 5 and len(set(scores)) == 4
    scores = dict(scores)
    assert scores[1] > 0.9 and scores[2] < 0.1 and 0 <= scores[3] == scores[None] <= 1
    assert quality.score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([], 0.5, 0.5),
        (
            [(1, 1), (2, 1), (2, 1), (3, 0), (None, 0), (9, 0), (1, None), (1, 7)],
            0.74,
            0.76,
        ),
        ([(1, 1), (1, 0), (2, 0)], 0, 1),
    ],
    ids=["no labels", "one usable label", "conflicting labels"],
)
def test_quality_model_handles_minimal_training_data(spark, labels, low, high):
    docs = create_documents_df(spark, [(1, "some text"), (2, "other text"), (3, None)])
    labels_df = create_small_df(spark, labels, "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels_df)
    assert all(low <= score <= high for score in model.score([b"", b"some text"]))


@pytest.mark.parametrize(
    "report", [queries.document_languages, queries.document_quality]
)
def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, report):
    baseline = report(spark, sample_dir).collect()
    held_out = [row.doc_id for row in baseline if row.held_out]
    with connect(sample_dir) as conn:
        for name, column, bad_label in (
            ("documents", "lang", "'xx'"),
            ("labels", "quality", "0"),
        ):
            relabel_expr = (
                f"if(doc_id IN {held_out}, {bad_label}, {column}) AS {column}"
            )
            rows = conn.sql(f"SELECT * REPLACE ({relabel_expr}) FROM {name}")
            rows.write_parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(report(spark, str(tmp_path)).collect(), baseline)

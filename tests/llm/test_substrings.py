from tallyhouse.llm import queries, sql
from tallyhouse.llm.substrings import mark_duplicate_spans, remove_duplicate_spans
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows


def reference_substring_dedup(documents, window_size):
    def extract_ngrams(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(row for row in documents if None not in row):
        for ngram in extract_ngrams(words_of(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in documents:
        words, removed_positions = words_of(text), set()
        for i, ngram in enumerate(extract_ngrams(words) if doc_id is not None else ()):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + window_size))
        starts = sorted(i for i in removed_positions if i - 1 not in removed_positions)
        ends = sorted(
            i + 1 for i in removed_positions if i + 1 not in removed_positions
        )
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), list(
            zip(starts, ends)
        ), kept_words


def test_duplicate_spans_match_brute_force(scattered):
    documents = make_edge_case_documents()
    for window_size in (4, 50):
        marked_rows = mark_duplicate_spans(
            create_documents_df(scattered, documents), window_size
        ).collect()
        actual = (
            (
                row.doc_id,
                *row[-4:-2],
                [*map(tuple, row.removed_spans)],
                words_of(row.kept_text),
            )
            for row in marked_rows
        )
        assert_same_rows(actual, reference_substring_dedup(documents, window_size))
        assert all(
            row.kept_text == row.text for row in marked_rows if not row.n_removed
        )


def test_removal_preserves_whitespace_and_drops_only_fully_duplicated_documents(spark):
    documents = [
        (1, "a b c"),
        (2, "x\ta  b\nc y\n\nz"),
        (3, " a b c "),
        (4, None),
        (5, " "),
    ]
    docs_df = create_documents_df(spark, documents)
    deduped_df = remove_duplicate_spans(docs_df, window=3)
    expected = {1: "a b c", 2: "x\ty\n\nz", 4: None, 5: " "}
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected
    assert_columns_preserved(deduped_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicate_spans(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(report_df, sql.REPEATED_PASSAGES, sample_dir)

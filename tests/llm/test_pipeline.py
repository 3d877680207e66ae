"""Tests for the corpus pipeline, using sample documents mixed with synthetic test cases."""

import random

import pytest

import corpus_pipeline
from tallyhouse.llm.tasks import stored
from tallyhouse.sources.scratch import create_small_df
from tests.faults import SimulatedCrash
from tests.llm.corpus import assert_columns_preserved, with_clashing_columns
from tests.support import sql_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(sample_dir):
    """Synthetic texts keyed by test case name."""
    rng = random.Random(0)
    english_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE lang = 'en' AND quality"
    words = [
        word
        for (text,) in sorted(sql_rows(english_sql, sample_dir))
        for word in text.split()
    ]
    ((benchmark_text,),) = sql_rows(
        "SELECT min_by(text, item_id) FROM benchmark", sample_dir
    )

    def generate_text(num_words):
        return " ".join(rng.choices(words, k=num_words))

    original = generate_text(5000)
    passage = generate_text(60)
    return {
        "original": original,
        "copy": original,
        "near copy": f"{original} of",
        "first with passage": f"{generate_text(200)} {passage}",
        "second with passage": f"Hence {passage} thus\n{generate_text(200)}",
        "leak": f"{generate_text(400)} {benchmark_text} {generate_text(400)}",
        "foreign": "Это предложение написано на совсем другом языке. " * 9,
        "null": None,
        "empty": "",
        "very long": generate_text(400_000),
        "repeated row": generate_text(100),
        "no id": generate_text(100),
    }


@pytest.fixture(scope="module")
def results(spark, sample_dir, planted):
    """The input DataFrame followed by the output of each pipeline stage."""
    synthetic_rows = [
        (None if case == "no id" else doc_id, text, None, case, len(text or ""))
        for doc_id, (case, text) in enumerate(planted.items(), start=10_000)
    ]
    rows = [
        *sql_rows("FROM documents", sample_dir),
        *synthetic_rows,
        synthetic_rows[-2],
    ]
    stage_dfs = [
        stored(with_clashing_columns(create_small_df(spark, rows, DOCUMENTS_SCHEMA)))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], sample_dir)))
    return stage_dfs


def test_each_stage_drops_only_expected_cases(results, planted):
    remaining_cases = [
        {case for (case,) in df.filter("lang IS NULL").select("source").collect()}
        for df in results[:-1]
    ]
    assert [
        before - after for before, after in zip(remaining_cases, remaining_cases[1:])
    ] == [
        {"foreign", "null", "empty"},
        {"copy", "near copy"},
        set(),
        {"leak"},
    ]
    assert results[2].filter("source = 'repeated row'").count() == 1


def test_only_duplicate_passage_is_removed_from_text(results, planted):
    retained_rows = results[-2].filter("lang IS NULL").collect()
    (changed_row,) = (row for row in retained_rows if row.text != planted[row.source])
    assert (
        changed_row.text
        == "Hence thus\n" + planted["second with passage"].partition("\n")[2]
    )
    assert changed_row.n_chars == len(changed_row.text)


def test_stages_preserve_columns_and_pack_all_retained_documents(results):
    for df in results[1:-1]:
        assert_columns_preserved(df, results[0])
    first_chunks_df = results[-1].filter("piece = 0").select("doc_id")
    assert first_chunks_df.count() == results[-2].count()
    assert first_chunks_df.exceptAll(results[-2].select("doc_id")).isEmpty()


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), sample_dir
            ).collect()
            == []
        )


def test_run_keeps_most_documents_and_removes_exact_duplicates(spark, sample_dir):
    texts = dict(sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    first_chunks = corpus_pipeline.run(spark, sample_dir).filter("piece = 0").collect()
    assert (
        0.8 * len(texts)
        < len({texts[row.doc_id] for row in first_chunks})
        == len(first_chunks)
        < len(texts)
    )


def test_resume_after_crash_reruns_only_unfinished_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    checkpoint_dir = f"{tmp_path}/results [1]"
    started_stages = []
    original_move = corpus_pipeline.files.move

    def make_filter_stage(divisor):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(divisor)
            return docs_df.filter(f"doc_id % {divisor} > 0")

        return f"without_{divisor}", stage

    def crash_before_second_commit(spark, source, target):
        if len(started_stages) == 2:
            raise SimulatedCrash
        original_move(spark, source, target)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    monkeypatch.setattr(corpus_pipeline.files, "move", crash_before_second_commit)
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.main([sample_dir, checkpoint_dir])
    result_df = corpus_pipeline.run_with_checkpoints(spark, sample_dir, checkpoint_dir)
    expected_count_sql = "SELECT count(*) FROM documents WHERE doc_id % 6 IN (1, 5)"
    assert [(result_df.count(),)] == sql_rows(expected_count_sql, sample_dir)
    assert started_stages == [2, 3, 3]

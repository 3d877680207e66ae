import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from tallyhouse.llm.tokens import tokenize_into_chunks
from tallyhouse.sources.scratch import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sql_rows

# Synthetic text with combining marks, special tokens and context-sensitive letters at word boundaries.
EDGE_CASE_TEXT = "ΟΔΟΣ e ́ á İ it 's<|endoftext|> <| x y\x85z 12 " + "long" * 300
EDGE_CASE_TEXT += (
    " J\u030cx Ab\u0301. ab.\u0338 x'll., A. <|ENDOFTEXT|>a,<|endoftext|> end."
)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(documents, tokenizer_name, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, chunk_idx, start, len(chunk), chunk.tobytes()


def reference_sequence_lengths(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(assignments):
    """Assert (sequence_id, offset, length) assignments are contiguous; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def test_histogram_plan_matches_per_chunk_best_fit():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        candidate_lengths = rng.choices(range(1, capacity + 1), k=rng.randint(1, 12))
        lengths = rng.choices(candidate_lengths, k=rng.randrange(120))
        assignments = [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for length, _, num_chunks, first_sequence, per_sequence, offset in plan_best_fit(
                Counter(lengths), capacity
            )
            for i in range(num_chunks)
        ]
        assert contiguous_sequence_lengths(assignments) == reference_sequence_lengths(
            lengths, capacity
        )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    plan = list(plan_best_fit(histogram, 2048))
    assert len(plan) < 50_000
    assert sum(placement.pieces for placement in plan) == sum(histogram.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_whole_text_tokenization(spark, name):
    documents = [*make_edge_case_documents(), (300, EDGE_CASE_TEXT)]
    chunks_df = tokenize_into_chunks(
        create_documents_df(spark, documents), tokenizer_file(name), 256, end_id=0
    )
    assert_same_rows(chunks_df.collect(), reference_chunks(documents, name, 256))


def test_all_null_texts_yield_only_end_tokens(spark):
    chunks_df = queries.tokenize_into_pieces(create_documents_df(spark, [(1, None)]))
    assert chunks_df.collect() == [(1, 0, 0, 1, bytes(4))]


def test_sequences_contain_each_chunk_once_at_its_offset(scattered):
    docs_df = create_documents_df(scattered, make_edge_case_documents(longest=3000))
    chunks_df = tokenize_into_chunks(
        docs_df, tokenizer_file(queries.TOKENIZER_FILE), 256, end_id=0
    )
    packed_df = pack_pieces(with_clashing_columns(chunks_df), 256)
    rows = packed_df.collect()
    assert_same_rows((row[:5] for row in rows), chunks_df.collect())
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_sequence_lengths(
        [row.length for row in rows], 256
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.token_ids) for r in rows
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            queries.tokenize_into_pieces(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_pieces(
            create_small_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )


def test_report_includes_checksum_of_every_chunk(spark, sample_dir):
    documents = sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    chunks = reference_chunks(documents, queries.TOKENIZER_FILE, 2048)
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows(
        (row[:5] for row in rows),
        ((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks),
    )
    assert (
        max(
            contiguous_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in rows
            )
        )
        == 2048
    )

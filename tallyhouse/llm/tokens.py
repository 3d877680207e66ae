"""Tokenize documents into chunks of token ids that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import map_text_blocks
from tallyhouse.llm.words import WHITESPACE_SPLIT, Words, sizes_to_offsets

_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_CACHE_BYTES = 112 << 20
_BYTES_PER_CACHE_ENTRY = 130
_ENCODE_BATCH_SIZE = 1024
_PROBE_TEXT = b" It's  1\tWord,\r\nand\x0b\x0cmore... e.g., This. "


def _pack_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _estimate_cache_bytes(entries: dict[bytes, bytes]) -> int:
    payload_bytes = sum(map(len, entries)) + sum(map(len, entries.values()))
    return payload_bytes + _BYTES_PER_CACHE_ENTRY * len(entries)


def _normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Normalize `Word,` and `word.` to `word ,` and `word .` so there are fewer distinct words.

    Only bytes adjacent to a lowercase ASCII letter change, so accents and runs of punctuation are
    unaffected.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8).copy()
    is_lower, is_upper = (data - ord(first_letter) < 26 for first_letter in "aA")
    is_word_start = (data[:-2] == ord(" ")) | (data[:-2] == ord("\n"))
    data[np.flatnonzero(is_word_start & is_upper[1:-1] & is_lower[2:]) + 1] += ord(
        "a"
    ) - ord("A")
    punct_offsets = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        )
        + 1
    )
    normalized = np.insert(data, punct_offsets, ord(" ")).tobytes()
    starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return [
        normalized[a:b]
        for a, b in pairwise(starts + np.searchsorted(punct_offsets, starts))
    ]


class _Encoder:
    """Tokenizer wrapper that caches token ids per word where possible.

    Per-word encoding is used if it matches whole-text encoding on a probe text. This holds for
    tokenizers that ignore case and whitespace and split words from punctuation.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0
        can_encode_by_word = self._by_word([_PROBE_TEXT]) == self._whole([_PROBE_TEXT])
        self.encode = self._by_word if can_encode_by_word else self._whole

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encoded = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = decoded[start : start + _ENCODE_BATCH_SIZE]
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [_pack_token_ids(result.ids) for result in results]
        return encoded

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            # Evict the newer half, since words seen first tend to be the most frequent.
            self._cache = dict(islice(self._cache.items(), len(self._cache) // 2))
            self._cached_bytes = _estimate_cache_bytes(self._cache)
        words = Words(_normalize_texts(texts), WHITESPACE_SPLIT)
        vocab, vocab_indices = words.vocabulary()
        cache_misses = [word for word in vocab if word not in self._cache]
        entries = dict(zip(cache_misses, self._whole(cache_misses)))
        self._cache.update(entries)
        self._cached_bytes += _estimate_cache_bytes(entries)

        encoded_vocab = pa.array(
            [self._cache[word] for word in vocab], pa.large_binary()
        )
        _, word_offsets, ids = encoded_vocab.take(vocab_indices).buffers()
        text_offsets = np.frombuffer(word_offsets, np.int64)[words.firsts]
        return [ids[a:b].to_pybytes() for a, b in pairwise(text_offsets.tolist())]


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return this Python worker's encoder, reusing it and its word cache across tasks."""
    return _Encoder(definition)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks of at most `max_length` tokens.

    Only documents over that length are split, and only a document's last chunk may be shorter.
    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and
    `token_ids` (32-bit little-endian). `tokenizer_file` is a JSON file for the `tokenizers`
    library; it is broadcast, so executors do not need a copy.

    A null or empty text produces one chunk containing only `end_id`. Every row is encoded, even
    with a null or duplicate id. Other columns are ignored, and empty input produces no chunks.
    """
    if max_length < 1:
        raise ValueError("A piece needs room for at least one token.")
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def tokenize_block(
        texts: list[bytes], batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        end_token = _pack_token_ids([end_id])
        chunk_bytes = max_length * _ID_BYTES
        encoded = [
            ids + end_token
            for ids in _get_cached_encoder(definition.value).encode(texts)
        ]
        chunks = [
            ids[i : i + chunk_bytes]
            for ids in encoded
            for i in range(0, len(ids), chunk_bytes)
        ]
        chunk_counts = [-(-len(ids) // chunk_bytes) for ids in encoded]
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_indices = (
            np.arange(len(chunks)) - sizes_to_offsets(chunk_counts)[text_indices]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_length,
                "length": [len(chunk) // _ID_BYTES for chunk in chunks],
                "token_ids": chunks,
            }
        )

    return map_text_blocks(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_block, _CHUNK_SCHEMA
    )

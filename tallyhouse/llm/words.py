"""Vectorised word splitting, window hashing and span removal for a block of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.buckets import mix64

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Odd multipliers for polynomial hashes modulo 2^64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93

_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


WHITESPACE_SPLIT = _build_translation_table(
    string.whitespace.encode(), lower_case=False
)
WHITESPACE_SPLIT_LOWER = _build_translation_table(
    string.whitespace.encode(), lower_case=True
)
# Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_LOWER = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Words:
    """Flat word index over a block of texts. Text `t` has words `firsts[t]:firsts[t + 1]`."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        # Pad so that an eight-byte read from within any word stays in bounds.
        self._source = b" ".join([*texts, b" " * 8])
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self._bytes = np.frombuffer(self._source.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(self._bytes != ord(" "), prepend=False))
        self._starts, self._ends = boundaries.reshape(-1, 2).T.copy()
        self.firsts = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """Number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self))

    @cached_property
    def joined(self) -> bytes:
        """All normalized words concatenated, each followed by one space."""
        keep_mask = self._bytes != ord(" ")
        keep_mask[self._ends] = True
        return self._bytes[keep_mask].tobytes()

    @cached_property
    def offsets(self) -> np.ndarray:
        """Byte offset of each word in `joined`."""
        return sizes_to_offsets(self._ends - self._starts + 1)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        """Return the space-joined word n-grams with the given starts and lengths (at least 1)."""
        joined = self.joined
        ends = self.offsets[starts + lengths] - 1
        return [
            joined[a:b] for a, b in zip(self.offsets[starts].tolist(), ends.tolist())
        ]

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words (with trailing space) and each word's index into that list."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.joined)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return vocab, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorised eight-byte steps."""
        chunks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        sizes = self._ends - self._starts
        hashes = sizes.view(np.uint64) * np.uint64(BASE)
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            chunk = chunks[self._starts[pending] + offset]
            chunk &= _PREFIX_BYTE_MASKS.take(sizes[pending] - offset, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(sizes > offset + 8)
        for word_idx in pending:
            long_word = self._bytes[self._starts[word_idx] : self._ends[word_idx]]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(long_word)
        return hashes

    def full_windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return np.flatnonzero(self.remaining >= length)

    def windows_or_whole(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window starts and lengths; a text with 1 to `length - 1` words is one window."""
        lengths = np.repeat(np.minimum(self.counts, length), self.counts)
        starts = np.flatnonzero(self.remaining >= lengths)
        return starts, lengths[starts]

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, list]:
        """Merge word ranges into maximal spans and remove them from the original texts.

        Returns, per text, the number of words removed, the spans as `SPANS_TYPE` with word indices
        relative to that text, and the remaining text (None if unchanged). Each span is removed
        along with its trailing separators; all other bytes are preserved.
        """
        starts, ends = self._merged(starts, ends)
        text_indices = self.owners[starts]
        span_offsets = np.searchsorted(starts, self.firsts)
        first_words = self.firsts[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - first_words, ends - first_words], ["start", "end"]
        )

        next_word_starts = np.append(self._starts, len(self._source))[ends]
        byte_ranges = np.stack([self._starts[starts], next_word_starts], axis=1)
        kept_texts = [None] * len(self.counts)
        for i in np.unique(text_indices):
            start = self._text_starts[i]
            end = self._text_starts[i + 1] - 1
            boundaries = [
                start,
                *byte_ranges[span_offsets[i] : span_offsets[i + 1]].flat,
                end,
            ]
            parts = (
                self._source[a:b] for a, b in zip(boundaries[0::2], boundaries[1::2])
            )
            kept_texts[i] = b"".join(parts).decode(errors="replace")
        n_removed = np.diff(sizes_to_offsets(ends - starts)[span_offsets])
        return (
            n_removed,
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            kept_texts,
        )

    def _merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = np.diff(self.owners[starts], prepend=-1) > 0
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


class RollingHash:
    """Rabin-Karp hash that uses prefix sums to hash any window of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        def compute_powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), factor, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * compute_powers(base), out=self._sums[1:])
        self._unshift = compute_powers(pow(base, -1, 2**64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

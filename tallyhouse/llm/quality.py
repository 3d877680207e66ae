"""Compression-based text quality scoring, using dictionaries trained on good and bad examples."""

import math
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.fitting import Calibration, sample_within_budget, calibrate
from tallyhouse.llm.tasks import stored, apply_text_udf, with_struct_fields
from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.sources.scratch import release

EXAMPLES_PER_LABEL = 1000
TRAINING_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10

_COMPRESSION_LEVEL = 3
# Compress in chunks; otherwise a long text would effectively act as its own dictionary.
_CHUNK_BYTES = 512
# Short segments let a dictionary cover rarer languages and styles too.
_SEGMENT_BYTES = 48
# Added to the text size so that a difference of a byte or two can't dominate a very short text.
_SMOOTHING_BYTES = 16
_HALF_SATURATION_BYTES = 100
_FOLDS = 5
# Zstandard needs training data several times the size of the dictionary.
_TEXT_PER_DICTIONARY_BYTE = 4
_MIN_TRAINED_DICTIONARY_BYTES = 2048


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there is too little data."""
    supported_bytes = sum(map(len, texts)) // _TEXT_PER_DICTIONARY_BYTE
    if supported_bytes < _MIN_TRAINED_DICTIONARY_BYTES:
        return b" ".join(texts)
    size = min(supported_bytes, max_bytes)
    samples = [chunk for text in texts for chunk in _split_chunks(text)]
    return zstandard.train_dictionary(
        size, samples, k=_SEGMENT_BYTES, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_compression_gain(
    texts: list[bytes], bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    """Return the bytes saved by the good dictionary over the bad one, normalized by text size."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (bad_dictionary, good_dictionary)
    )
    bytes_saved = [
        sum(len(compress_bad(c)) - len(compress_good(c)) for c in _split_chunks(text))
        for text in texts
    ]
    return np.divide(bytes_saved, [len(text) + _SMOOTHING_BYTES for text in texts])


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier based on two compression dictionaries.

    `border` is the compression gain at the class boundary, and `spread` is the standard deviation
    of the gain across both classes.
    """

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    border: float = 0.0
    spread: float = 1.0
    calibration: Calibration = Calibration()

    def evidence(self, gains: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Return raw scores in [-1, 1], saturating far from `border` and damped for short texts."""
        sizes = np.array([len(text) for text in texts])
        margin = np.tanh(2 * (gains - self.border) / self.spread)
        return margin * sizes / (sizes + _HALF_SATURATION_BYTES)

    def score(self, texts: list[bytes]) -> np.ndarray:
        gains = _compute_compression_gain(
            texts, self.bad_dictionary, self.good_dictionary
        )
        return self.calibration(self.evidence(gains, texts))


def _fit(
    bad_texts: list[bytes], good_texts: list[bytes], dictionary_bytes: int
) -> QualityModel:
    """Fit the model, calibrating on out-of-fold compression gains to avoid leakage."""
    bad_gains = np.empty(len(bad_texts))
    good_gains = np.empty(len(good_texts))
    for fold in range(_FOLDS):
        train_sets = (
            [t for i, t in enumerate(texts) if i % _FOLDS != fold]
            for texts in (bad_texts, good_texts)
        )
        dictionaries = [
            _train_dictionary(texts, dictionary_bytes) for texts in train_sets
        ]
        bad_gains[fold::_FOLDS] = _compute_compression_gain(
            bad_texts[fold::_FOLDS], *dictionaries
        )
        good_gains[fold::_FOLDS] = _compute_compression_gain(
            good_texts[fold::_FOLDS], *dictionaries
        )
    boundary = (np.quantile(bad_gains, 0.9) + np.quantile(good_gains, 0.1)) / 2
    gain_std = max(np.concatenate([bad_gains, good_gains]).std(), 1e-3)
    model = QualityModel(
        _train_dictionary(bad_texts, dictionary_bytes),
        _train_dictionary(good_texts, dictionary_bytes),
        boundary,
        gain_std,
    )
    calibration = calibrate(
        model.evidence(good_gains, good_texts), model.evidence(bad_gains, bad_texts)
    )
    return replace(model, calibration=calibration)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    training_bytes: int = TRAINING_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Train on the documents labelled good (1) or bad (0) in `labels` (`doc_id`, `quality`).

    Training uses a sample of distinct, untruncated texts, bounded by both `examples_per_label` and
    `training_bytes`. Ids are sampled first to avoid shuffling the corpus. The calibration is then
    adjusted to the class prior of all labelled documents.

    Other or null labels, null ids and null or empty texts are ignored. Labels are deduplicated,
    and a document with both labels counts towards both classes. With only one class, every text
    scores close to that label; with no labels, every text scores 0.5.
    """
    doc_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    doc_labels = doc_labels.filter(col("label").isin(0, 1)).distinct()
    doc_labels = stored(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sampled_ids = top_n_per_group(
        doc_labels, ["label"], [xxhash64("doc_id")], examples_per_label, "place"
    )
    examples = stored(
        docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    )
    sample = sample_within_budget(examples, training_bytes)
    rows = sorted(sample.select("rank", "label", col("text").cast("binary")).collect())
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    release(doc_labels, examples)

    bad_texts, good_texts = (
        [bytes(text) for _, label, text in rows if label == target] for target in (0, 1)
    )
    if not (bad_texts and good_texts):
        return QualityModel(
            calibration=calibrate(np.zeros(len(good_texts)), np.zeros(len(bad_texts)))
        )
    model = _fit(bad_texts, good_texts, dictionary_bytes)
    prior_shift = math.log(label_counts[1] / label_counts[0]) - math.log(
        len(good_texts) / len(bad_texts)
    )
    calibration = replace(
        model.calibration, intercept=model.calibration.intercept + prior_shift
    )
    return replace(model, calibration=calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that each document is good.

    The score depends only on the full, untruncated text, so duplicate texts get the same score.
    Null or empty texts score as if on the class boundary. An existing `score` column is replaced,
    other columns are preserved, and empty input returns no rows.
    """
    spark = docs.sparkSession
    score = apply_text_udf(
        spark, lambda texts: [model.score(texts)], "score double", "text"
    )
    return with_struct_fields(docs, score)

"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy per character. The
excess over that language's median cross-entropy is calibrated on held-out texts to give the
probability that the text is in any known language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.llm.fitting import Calibration, sample_within_budget, calibrate
from tallyhouse.llm.tasks import (
    map_text_blocks,
    stored,
    apply_text_udf,
    with_struct_fields,
)
from tallyhouse.llm.words import BASE, sizes_to_offsets
from tallyhouse.sources.scratch import release

UNDETERMINED = "und"
ORDER = 4
TRAINING_BYTES = 16 << 20
FALSE_REJECTIONS = 0.005

# The lowest order is interpolated with a uniform distribution over roughly all Unicode letters.
ALPHABET = 2**17
_HOLDOUT_INTERVAL = 5
# A text of this many characters gets half the weight of a long one.
_HALF_SATURATION_LENGTH = 40


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and other code points to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, np.uint32(ord(" ")))


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= np.uint64(BASE)
    return hashes


def _extract_char_ngrams(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as rows of code points, each character's row index, and text lengths.

    Texts are normalised to lowercase runs of letters, each followed by a single space.
    """
    padded = [
        f"{' ' * order}{text.decode(errors='replace').lower()} " for text in texts
    ]
    codes = _build_letter_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    starts = sizes_to_offsets([len(text) for text in padded])[:-1]
    is_letter = codes != ord(" ")
    is_scored = is_letter | np.roll(is_letter, 1)
    keep_mask = is_scored.copy()
    keep_mask[starts[:, None] + np.arange(order)] = True

    windows = np.lib.stride_tricks.sliding_window_view(codes[keep_mask], order)
    window_idx = np.flatnonzero(is_scored[keep_mask][order - 1 :])
    encoded = pa.array(_hash_rows(windows)[window_idx]).dictionary_encode()
    ngram_idx = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[ngram_idx] = window_idx
    return (
        windows[unique_idx],
        ngram_idx,
        np.add.reduceat(is_scored, starts, dtype=np.int64),
    )


@dataclass(frozen=True)
class _SortedHashLookup:
    """A hash-to-value lookup table that uses binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        idx = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


class KneserNey:
    """A character model built from highest-order n-grams (rows of code points) and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._levels: list[tuple[_SortedHashLookup, _SortedHashLookup]] = []
        for _ in range(ngrams.shape[1]):
            hashes, first_idx, inverse_idx = np.unique(
                _hash_rows(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_idx]
            counts = np.bincount(inverse_idx, counts)
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            contexts, context_idx = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = _SortedHashLookup(
                hashes, (counts - discount) / totals[context_idx]
            )
            weights = _SortedHashLookup(
                contexts, discount * np.bincount(context_idx) / totals
            )
            self._levels.insert(0, (discounted_probs, weights))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        result = np.full(len(ngrams), 1 / ALPHABET)
        for length, (discounted_probs, weights) in enumerate(self._levels, start=1):
            result *= weights.get(_hash_rows(ngrams[:, -length:-1]), 1.0)
            result += discounted_probs.get(_hash_rows(ngrams[:, -length:]), 0.0)
        return result


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and the calibration used to reject unknown languages."""

    order: int
    models: dict[str, KneserNey]
    usual_entropies: tuple[float, ...] = ()
    calibration: Calibration = Calibration()
    threshold: float = 0.0

    def entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's length and its cross-entropy (bits per character) under each model."""
        ngrams, ngram_idx, lengths = _extract_char_ngrams(texts, self.order)
        starts = sizes_to_offsets(lengths)[:-1]
        non_empty = lengths > 0
        result = np.zeros((len(texts), len(self.models)))
        for column, model in enumerate(self.models.values()):
            bits = -np.log2(model.probabilities(ngrams))
            result[non_empty, column] = (
                np.add.reduceat(bits[ngram_idx], starts[non_empty]) / lengths[non_empty]
            )
        return lengths, result

    def misfit(self, lengths: np.ndarray, entropies: np.ndarray) -> np.ndarray:
        """Return the best model's cross-entropy minus its median, scaled down for short texts."""
        excess = entropies.min(axis=1) - np.take(
            self.usual_entropies, entropies.argmin(axis=1)
        )
        return excess * lengths / (lengths + _HALF_SATURATION_LENGTH)

    def identify(self, texts: list[bytes]) -> tuple:
        """Return each text's predicted language, score and rejection flag."""
        lengths, entropies = self.entropies(texts)
        is_blank = lengths == 0
        if not self.models:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), is_blank
        known_probs = self.calibration(self.misfit(lengths, entropies))
        likelihood_ratios = np.exp2(
            (entropies.min(axis=1, keepdims=True) - entropies) * lengths[:, None]
        )
        return (
            np.where(
                is_blank,
                UNDETERMINED,
                np.take(list(self.models), entropies.argmin(axis=1)),
            ),
            np.where(is_blank, 0.0, known_probs / likelihood_ratios.sum(axis=1)),
            is_blank | (known_probs < self.threshold),
        )


def _fit_models(sample: DataFrame, order: int) -> dict[str, KneserNey]:
    def count_ngrams(
        texts: list[bytes], batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        labels = batch["label"].to_pylist()
        for label in set(labels):
            label_texts = [
                text for text, language in zip(texts, labels) if language == label
            ]
            ngrams, ngram_idx, _ = _extract_char_ngrams(label_texts, order)
            strings = pa.array(
                np.ascontiguousarray(ngrams).view(f"U{order}").ravel(), pa.string()
            )
            columns = [pa.repeat(label, len(ngrams)), strings, np.bincount(ngram_idx)]
            yield pa.record_batch(columns, ["label", "gram", "count"])

    partial_counts = map_text_blocks(
        sample, count_ngrams, "label string, gram string, count long"
    )
    counts = (
        partial_counts.groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    models = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        label_counts = counts.filter(pc.equal(counts["label"], label))
        ngrams = (
            label_counts["gram"]
            .to_numpy()
            .astype(f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[label] = KneserNey(ngrams, label_counts["count"].to_numpy())
    return models


def _calibrate_identifier(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate the identifier to separate held-out texts from synthetic negatives.

    To simulate unknown languages, the same texts are scored once reversed, and once with their own
    language's model excluded.
    """
    spark = held_out.sparkSession
    broadcast = spark.sparkContext.broadcast(identifier)

    def compute_entropies(texts: list[bytes]) -> tuple:
        lengths, forwards = broadcast.value.entropies(texts)
        reversed_texts = [
            text.decode(errors="replace")[::-1].encode() for text in texts
        ]
        return (
            lengths,
            list(forwards),
            list(broadcast.value.entropies(reversed_texts)[1]),
        )

    schema = "length long, forwards array<double>, backwards array<double>"
    entropies_df = with_struct_fields(
        held_out, apply_text_udf(spark, compute_entropies, schema, "text")
    ).drop("text")
    table = entropies_df.toArrow().sort_by(
        [("label", "ascending"), ("rank", "ascending")]
    )
    broadcast.destroy()
    lengths = table["length"].to_numpy()
    forwards, backwards = (
        np.stack(table[name].to_numpy()) for name in ("forwards", "backwards")
    )
    is_true_label = table["label"].to_numpy()[:, None] == np.array(
        list(identifier.models), object
    )
    median_entropies = np.nanmedian(np.where(is_true_label, forwards, np.nan), axis=0)
    identifier = replace(identifier, usual_entropies=tuple(median_entropies))

    positives = identifier.misfit(lengths, forwards)
    negative_entropies = (backwards, np.where(is_true_label, np.inf, forwards))
    negatives = np.concatenate(
        [identifier.misfit(lengths, entropies) for entropies in negative_entropies]
    )
    calibration = calibrate(positives, negatives[np.isfinite(negatives)])
    threshold = min(
        0.5, np.quantile(calibration(positives), false_rejection_rate, method="lower")
    )
    return replace(identifier, calibration=calibration, threshold=threshold)


def train_identifier(
    labelled_docs: DataFrame,
    order: int = ORDER,
    training_bytes: int = TRAINING_BYTES,
    false_rejection_rate: float = FALSE_REJECTIONS,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a `lang` and a `text` that contains letters.

    Training uses a sample of distinct, untruncated texts totalling about `training_bytes`, which
    also bounds the model size. A fifth of them is held out for calibration; a language with fewer
    than five texts is calibrated on its training texts. A text is rejected if it is more likely
    than not in an unknown language, but the threshold is lowered until the fraction of held-out
    texts rejected is at most `false_rejection_rate`.
    """
    docs_with_letters = labelled_docs.filter(col("text").rlike(r"\p{L}"))
    examples = docs_with_letters.select(
        col("lang").cast("string").alias("label"), "text"
    )
    is_rare = count("*").over(Window.partitionBy("label")) < _HOLDOUT_INTERVAL
    sample = stored(
        sample_within_budget(examples, training_bytes).withColumn("is_rare", is_rare)
    )
    is_held_out = col("rank") % _HOLDOUT_INTERVAL == 0
    identifier = LanguageIdentifier(
        order, _fit_models(sample.filter(~is_held_out), order)
    )
    if identifier.models:
        held_out = sample.filter(is_held_out | col("is_rare"))
        identifier = _calibrate_identifier(identifier, held_out, false_rejection_rate)
    release(sample)
    return identifier


def _build_prediction_column(
    spark: SparkSession, identifier: LanguageIdentifier
) -> Column:
    broadcast = spark.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, rejected boolean"
    return apply_text_udf(
        spark, lambda texts: broadcast.value.identify(texts), schema, "text"
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and a `rejected` flag for unknown languages.

    The score is P(known language) * P(predicted language | known language). It depends only on the
    text, which is never truncated, so duplicate texts get identical results. Ties are broken
    alphabetically by language. A text that is null or has no letters is `und`, scores 0 and is
    rejected. If the identifier has no models, all texts are `und` with score 0, and only those
    without letters are rejected. Existing columns with these three names are overwritten, others
    pass through, and empty input gives an empty result.
    """
    return with_struct_fields(
        docs, _build_prediction_column(docs.sparkSession, identifier)
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out documents that `identify_languages` rejects, preserving the input schema."""
    return docs.filter(
        ~_build_prediction_column(docs.sparkSession, identifier)["rejected"]
    )

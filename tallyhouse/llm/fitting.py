"""Shared text classifier utilities: size-bounded training samples and score calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

MAX_LABELS = 1000

_SAMPLING_HASH_RANGE = 2**40
_MIN_CANDIDATES = 64
_NEWTON_STEPS = 50


def sample_within_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts per `label` in hash order, adding a 1-based `rank`.

    `max_bytes` is split evenly across labels, and each label exceeds its budget by at most one
    text. Rows with a null or empty text or a null label are dropped.
    """
    text_bytes = octet_length("text")
    examples = examples.select("label", "text").filter(
        isnotnull("label") & (text_bytes > 0)
    )
    label_stats = (
        examples.groupBy("label")
        .agg(F.sum(text_bytes), count("*"))
        .take(MAX_LABELS + 1)
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} labels.")
    if not label_stats:
        return examples.withColumn("rank", lit(1))

    # Prefilter to about twice each label's budget to keep its window small at any corpus size.
    label_budget = max_bytes / len(label_stats)
    sampling_rates = map_from_arrays(
        lit([label for label, _, _ in label_stats]),
        lit(
            [
                max(2 * label_budget / n_bytes, _MIN_CANDIDATES / n_rows)
                for _, n_bytes, n_rows in label_stats
            ]
        ),
    )
    text_hash = pmod(xxhash64("text"), lit(_SAMPLING_HASH_RANGE))
    window = Window.partitionBy("label").orderBy(text_hash, "text")
    return (
        examples.filter(text_hash < sampling_rates[col("label")] * _SAMPLING_HASH_RANGE)
        .distinct()
        .withColumns(
            {"rank": row_number().over(window), "taken": F.sum(text_bytes).over(window)}
        )
        .filter(col("taken") - text_bytes < label_budget)
        .drop("taken")
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps raw scores to probabilities."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))


def calibrate(positives: np.ndarray, negatives: np.ndarray) -> Calibration:
    """Fit Platt scaling to raw held-out scores. With no examples, every score maps to 0.5.

    Smoothed targets keep the coefficients finite for separable classes and for a single class.
    """
    scores = np.concatenate([positives, negatives])
    if not len(scores):
        return Calibration()
    class_sizes = [len(positives), len(negatives)]
    targets = np.repeat(
        [1 - 1 / (class_sizes[0] + 2), 1 / (class_sizes[1] + 2)], class_sizes
    )
    mean, std = scores.mean(), max(scores.std(), 1e-3)
    features = np.stack([(scores - mean) / std, np.ones(len(scores))], axis=1)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = Calibration(*weights)(features[:, 0])
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        weights = min(
            (weights + step * scale for scale in (0, 1, 0.3, 0.1, 0.01)), key=loss
        )
    return Calibration(weights[0] / std, weights[1] - weights[0] * mean / std)

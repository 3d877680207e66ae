"""Unsupervised anomaly scoring of each purchase against the customer's other purchases."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import combinations
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    floor,
    hour,
    isnotnull,
    lit,
    log2,
    try_element_at,
    when,
)

from tallyhouse.functions.measures import is_compromised, is_purchase, or_zero
from tallyhouse.operators.joins import lookup_join, make_salted_lookup_join
from tallyhouse.schemas import SRC_ORDER
from tallyhouse.session import expose_library
from tallyhouse.sources.scratch import materialize

# Weight of the global prior in a customer's profile, as a pseudo-count of purchases.
PRIOR_PURCHASES = 20

FEATURES = ("amount", "hour", "place", "channel", "category")
# Scoring terms: each individual feature and each pairwise interaction.
TERMS = {
    "+".join(features): features
    for size in (1, 2)
    for features in combinations(FEATURES, size)
}
# A spanning tree over the features has this fraction of all pairs as edges, so the score is the
# mean over all spanning trees.
PAIR_WEIGHT = 2 / len(FEATURES)
# Minimum standard deviation of a client's amounts, on the log2 scale.
MIN_SPREAD = 0.5
# Target number of purchases per task. Clients with more are distributed across tasks.
PURCHASES_PER_TASK = 250_000

_COLUMNS = (SRC_ORDER, "id", "client_id", "card_id", "occurred_at", "amount")
_CONTRIBUTION_COLUMNS = tuple(f"share_{feature}" for feature in FEATURES)

# One numeric value per purchase. Missing values are null in a Column and NaN in an array.
Figure = TypeVar("Figure", Column, np.ndarray)


def _binned_features() -> list[Column]:
    """Return feature columns: log2 amount bins, three-hour time bins and the rest unbinned."""
    values = (
        floor(log2(col("amount") + 1)),
        floor(hour("occurred_at") / 3),
        coalesce("merchant_state", "merchant_country"),
        col("use_chip"),
        col("mcc"),
    )
    return [value.alias(f"trait_{name}") for name, value in zip(FEATURES, values)]


def _with_priors(purchases: DataFrame) -> DataFrame:
    """Add a prior per feature: `PRIOR_PURCHASES` times the value's global relative frequency."""
    feature_cols = [f"trait_{feature}" for feature in FEATURES]
    counts_per_feature = (
        purchases.dropna(subset=column).groupBy(column).count()
        for column in feature_cols
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    counts = materialize(reduce(union_by_name, counts_per_feature))
    totals = counts.agg(
        *(F.sum(when(isnotnull(c), col("count"))) for c in feature_cols)
    ).first()
    for feature, column, total in zip(FEATURES, feature_cols, totals):
        prior = (PRIOR_PURCHASES * col("count") / lit(total or 1)).alias(
            f"prior_{feature}"
        )
        purchases = purchases.join(
            counts.dropna(subset=column).select(column, prior), column, "left"
        )
    return purchases


def _surprisal_bits(
    term: str, get_stat: Callable[[str], Figure], backend: ModuleType
) -> Figure:
    """Compute a term's surprisal in bits using `backend` (`pyspark.sql.functions` or NumPy).

    A single feature is scored by its smoothed frequency. Amounts are ordinal, so they also add the
    surprisal of their upper-tail probability under a logistic fit to the client's amounts. A pair
    is scored by how much less often its values co-occur than expected under independence. Per term,
    `get_stat` returns the client's counts of matching (`alike`) and non-null (`known`) purchases.
    """

    # Use leave-one-out counts so that a first occurrence can't inflate its own probability.
    def estimate_probability(feature: str) -> Figure:
        match_count, non_null_count, prior = (
            get_stat(f"{name}_{feature}") for name in ("alike", "known", "prior")
        )
        return (match_count - 1 + prior) / (non_null_count - 1 + PRIOR_PURCHASES)

    if term == "amount":
        variance = get_stat("mean_square") - get_stat("mean") ** 2
        z_score = (get_stat("trait_amount") - get_stat("mean")) / backend.sqrt(
            variance + MIN_SPREAD**2
        )
        return backend.log2(
            (1 + backend.exp(z_score * math.pi / math.sqrt(3)))
            / estimate_probability(term)
        )
    if term in FEATURES:
        return -backend.log2(estimate_probability(term))
    prob_a, prob_b = map(estimate_probability, TERMS[term])
    expected_count = (get_stat(f"known_{term}") - 1) * prob_a * prob_b
    return PAIR_WEIGHT * backend.log2((expected_count + 1) / get_stat(f"alike_{term}"))


def _feature_contributions(
    excess_bits: Mapping[str, Figure], fill_missing: Callable[[Figure], Figure]
) -> list[Figure]:
    """Return each feature's score contribution: its own term plus half of its non-null pairs."""
    return [
        excess_bits[feature]
        + sum(fill_missing(excess_bits[t]) for t in TERMS if {feature} < set(TERMS[t]))
        / 2
        for feature in FEATURES
    ]


def _rebatch_by_client(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `client_id` so that no client is split across tables."""
    buffer = []
    for batch in filter(len, batches):
        client_ids = batch["client_id"].to_numpy()
        if last_client_start := int(np.searchsorted(client_ids, client_ids[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_client_start]])
            buffer = []
        buffer.append(batch[last_client_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode distinct values as consecutive integers starting at 0."""
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def _score_client_batch(rows: pa.Table) -> pa.RecordBatch:
    """Compute `_CONTRIBUTION_COLUMNS` for a batch that holds all purchases of its clients."""
    columns = {name: rows[name].combine_chunks() for name in rows.column_names}
    client_codes = _factorize(columns["client_id"])
    feature_codes = {
        feature: _factorize(columns[f"trait_{feature}"]) for feature in FEATURES
    }
    input_cols = ("trait_amount", *(f"prior_{feature}" for feature in FEATURES))
    stats = {name: rows[name].to_numpy().astype(float) for name in input_cols}

    def mean_by_client(values: np.ndarray) -> np.ndarray:
        is_valid = ~np.isnan(values)
        sums = np.bincount(client_codes, np.where(is_valid, values, 0))
        return (sums / np.bincount(client_codes, is_valid).clip(1))[client_codes]

    for term, term_features in TERMS.items():
        is_valid = ~np.isnan(
            sum(stats[f"prior_{feature}"] for feature in term_features)
        )
        group_codes = client_codes
        for feature in term_features:
            group_codes = _factorize(
                pa.array(group_codes * len(rows) + feature_codes[feature])
            )
        stats[f"alike_{term}"] = np.bincount(group_codes)[group_codes]
        stats[f"known_{term}"] = np.bincount(client_codes, is_valid)[client_codes]
    amount_bin = stats["trait_amount"]
    stats |= {
        "mean": mean_by_client(amount_bin),
        "mean_square": mean_by_client(amount_bin * amount_bin),
    }
    surprisals = {term: _surprisal_bits(term, stats.get, np) for term in TERMS}
    contributions = _feature_contributions(
        {term: bits - mean_by_client(bits) for term, bits in surprisals.items()},
        np.nan_to_num,
    )
    contribution_arrays = {
        name: pa.array(values, from_pandas=True)
        for name, values in zip(_CONTRIBUTION_COLUMNS, contributions)
    }
    return pa.record_batch(
        {name: columns[name] for name in _COLUMNS} | contribution_arrays
    )


def _score_in_partitions(purchases: DataFrame, num_partitions: int) -> DataFrame:
    """Add `_CONTRIBUTION_COLUMNS` with a single shuffle that partitions purchases by client."""
    expose_library(purchases.sparkSession)
    placeholder_cols = (
        lit(None).cast("double").alias(name) for name in _CONTRIBUTION_COLUMNS
    )
    schema = purchases.select(*_COLUMNS, *placeholder_cols).schema
    sorted_purchases = purchases.repartition(
        num_partitions, "client_id"
    ).sortWithinPartitions("client_id")
    return sorted_purchases.mapInArrow(
        lambda batches: map(_score_client_batch, _rebatch_by_client(batches)), schema
    )


def _score_with_joins(purchases: DataFrame) -> DataFrame:
    """Add `_CONTRIBUTION_COLUMNS` using joins, so a client's purchases need not fit in one task."""

    # Once materialized, the stats of a few clients are known to be small enough to broadcast.
    def join_aggregates(
        rows: DataFrame, source: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        return rows.join(
            materialize(source.groupBy(keys).agg(*aggregates)), keys, "left"
        )

    rows, non_null_counts, amount_bin = (
        purchases,
        [],
        col("trait_amount").cast("double"),
    )
    for term, term_features in TERMS.items():
        keys = ["client_id", *(f"trait_{feature}" for feature in term_features)]
        rows = join_aggregates(rows, purchases, keys, count("*").alias(f"alike_{term}"))
        priors = (col(f"prior_{feature}") for feature in term_features)
        non_null_counts.append(count(sum(priors)).alias(f"known_{term}"))
    amount_moments = avg(amount_bin).alias("mean"), avg(amount_bin * amount_bin).alias(
        "mean_square"
    )
    rows = join_aggregates(
        rows, purchases, ["client_id"], *non_null_counts, *amount_moments
    )
    surprisals = (_surprisal_bits(term, col, F).alias(f"bits_{term}") for term in TERMS)
    rows = materialize(rows.select(*_COLUMNS, *surprisals))
    rows = join_aggregates(
        rows,
        rows,
        ["client_id"],
        *(avg(f"bits_{t}").alias(f"usual_{t}") for t in TERMS),
    )
    contributions = _feature_contributions(
        {t: col(f"bits_{t}") - col(f"usual_{t}") for t in TERMS}, or_zero
    )
    return rows.select(
        *_COLUMNS,
        *(
            column.alias(name)
            for name, column in zip(_CONTRIBUTION_COLUMNS, contributions)
        ),
    )


def compute_anomaly_scores(
    transactions: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute `anomaly_score` and `main_reason` for each purchase with a non-null `client_id`.

    The score is the surprisal in bits above the client's mean, summed over amount, hour, place,
    channel, category and their pairwise interactions, so it also detects rare combinations of
    common values. A typical purchase scores 0, and missing values contribute nothing. The
    `known_customer` and `compromised_card` flags give context without affecting the score.

    A single shuffle co-locates each client's purchases for all terms. Skewed clients that are too
    large for one task stay distributed and get the same statistics through joins.
    """
    purchases = materialize(
        transactions.where(is_purchase() & isnotnull("client_id")).select(
            *_COLUMNS, *_binned_features()
        )
    )
    purchase_counts = purchases.groupBy("client_id").count()
    skewed_clients = materialize(
        purchase_counts.where(col("count") > PURCHASES_PER_TASK)
    )
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(purchases.count() // PURCHASES_PER_TASK + 1, parallelism)
    rows = _with_priors(purchases)
    contributions = _score_in_partitions(
        rows.join(skewed_clients, "client_id", "left_anti"), num_partitions
    )
    if not skewed_clients.isEmpty():
        skewed_purchases = materialize(
            rows.join(skewed_clients, "client_id", "left_semi")
        )
        contributions = contributions.union(_score_with_joins(skewed_purchases))

    contribution_array = array(*_CONTRIBUTION_COLUMNS)
    top_feature_position = array_position(
        contribution_array, array_max(contribution_array)
    ).cast("int")
    scored = contributions.select(
        *_COLUMNS,
        F.round(sum(map(or_zero, _CONTRIBUTION_COLUMNS)), 6).alias("anomaly_score"),
        try_element_at(lit(list(FEATURES)), top_feature_position).alias("main_reason"),
    )
    salted_join = make_salted_lookup_join(
        purchases, ["client_id", "card_id"], spread_by=[SRC_ORDER]
    )
    customer_flags = customers.select(
        col("id").alias("client_id"), lit(True).alias("known_customer")
    )
    card_flags = cards.select(
        col("id").alias("card_id"), is_compromised().alias("compromised_card")
    )
    flagged = salted_join(
        salted_join(scored, customer_flags, "client_id", "left"),
        card_flags,
        "card_id",
        "left",
    )
    return flagged.select(*scored.columns, "known_customer", "compromised_card").fillna(
        False
    )

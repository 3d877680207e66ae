"""Test the table operators against brute-force results, with a third of the rows on one key."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import count_cooccurrences
from tallyhouse.operators.dedup import keep_first, drop_existing_keys
from tallyhouse.operators.keys import compute_key_stats
from tallyhouse.operators.ordered import number_rows, with_preceding_aggregates
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.scratch import create_small_df
from tests.support import assert_same_rows

SCHEMA = "src_order long, key long, value long"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    return [
        (order, rng.choice([7, rng.randint(0, 40), rng.randint(0, 9)]), value)
        for order in rng.sample(range(10_000), 900)
        for value in [
            rng.choice([None, 3, rng.randint(-20, 20), rng.randint(0, 10**12)])
        ]
    ]


@pytest.fixture(scope="module")
def rows(scattered, records):
    return create_small_df(scattered, records, SCHEMA).repartition(3)


def test_keep_first_keeps_whole_rows_and_treats_null_keys_as_equal(rows, records):
    first_rows = {
        value: (order, key, value)
        for order, key, value in sorted(records, reverse=True)
    }
    assert_same_rows(keep_first(rows, ["value"]).collect(), first_rows.values())


def test_drop_existing_keys_treats_null_keys_as_equal(scattered, records):
    existing_df, new_df = (
        create_small_df(scattered, part, SCHEMA)
        for part in (records[:600], records[600:])
    )
    existing_keys = {record[1:] for record in records[:600]}
    expected = [record for record in records[600:] if record[1:] not in existing_keys]
    assert_same_rows(
        drop_existing_keys(new_df, existing_df, ["key", "value"]).collect(), expected
    )


def test_rows_are_numbered_without_gaps(rows, records):
    ordered = sorted(records, key=lambda record: (record[1], record[0]))
    expected = [(number, *record) for number, record in enumerate(ordered, start=2**40)]
    assert_same_rows(
        number_rows(rows, ["key", "src_order"], "n", 2**40).collect(), expected
    )


def test_row_numbers_are_correct_after_task_retries(rows, records):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    numbered_df = number_rows(
        rows.mapInArrow(fail_first_attempt, SCHEMA), ["src_order"], "n"
    )
    expected = [
        (number, *record) for number, record in enumerate(sorted(records), start=1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_preceding_aggregates_carry_across_blocks(rows, records):
    value_col = col("value")
    result_df = with_preceding_aggregates(
        rows,
        ["key"],
        ["src_order"],
        {"total": value_col},
        {"rare": when(value_col < -18, value_col)},
    )
    totals = Counter()
    last_rare_values = {}
    expected = []
    for order, key, value in sorted(records):
        expected.append((order, key, value, totals[key], last_rare_values.get(key)))
        totals[key] += value or 0
        if value is not None and value < -18:
            last_rare_values[key] = value
    assert_same_rows(result_df.collect(), expected)


def test_quantiles_are_exact(rows, records):
    fractions = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = defaultdict(list)
    for _, key, value in records:
        if value is not None:
            groups[key].append(value)
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in fractions.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(rows, ["key"], "value", fractions).collect(), expected
    )


def test_key_stats_distinct_count_is_exact(rows, records):
    values = {value for _, _, value in records} - {None}
    assert compute_key_stats(rows, "value").first() == (
        900,
        len(values),
        min(values),
        max(values),
    )


def test_cooccurrence_counts_match_brute_force(rows, records):
    groups = defaultdict(set)
    for _, key, value in records:
        groups[value].add(key)
    expected_counts = Counter(
        pair
        for items in groups.values()
        for pair in itertools.combinations_with_replacement(sorted(items), 2)
    )
    counts = count_cooccurrences(rows, ["value"], "key").collect()
    assert {(row.item_a, row.item_b): row.groups for row in counts} == expected_counts
    assert sum(row.led_groups for row in counts) == len(groups)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_nodes = random.Random(2).sample(range(-100, 200), 300)
    hub_edges = [(5000, spoke) for spoke in range(1000, 1200)]
    edges = [*itertools.pairwise(chain_nodes), *hub_edges, (7000, 7000), (8000, None)]
    result_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), "a", "b"
    )
    expected = dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        range(1001, 1200), 1000
    )
    assert_same_rows(result_df.collect(), (expected | {5000: 1000}).items())

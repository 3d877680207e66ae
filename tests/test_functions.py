"""Tests for the column functions. The malformed inputs are synthetic."""

import random
import re
import statistics
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from tallyhouse.functions import csv, dates, measures, numbers, text
from tallyhouse.functions.moments import Moments, compute_moment_terms
from tallyhouse.functions.products import sum_of_products
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.scratch import create_small_df
from tests.support import assert_rule


def round_to_decimal(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{unscaled}e-{scale}")


@pytest.fixture(scope="module")
def exact_values() -> dict[str, Fraction | None]:
    """Map thousands of fuzzed numeric strings to their exact values, or None if malformed."""
    rng = random.Random(3)
    digit_runs = (
        "",
        "0",
        "00",
        "7",
        "12",
        "5",
        "4999",
        "9" * 18,
        "9" * 25,
        "0" * 24,
        str(2**63),
    )
    exponents = (
        "",
        "",
        "",
        "e0",
        "E+2",
        "e-1",
        "e-25",
        "e024",
        "e-400",
        "e400",
        "e",
        "f",
    )

    def generate_input() -> str:
        digits = [
            "".join(rng.choices(digit_runs, k=rng.randint(1, 2))) for _ in range(2)
        ]
        mantissa = rng.choice(["", "", "-", "+"]) + rng.choice(
            [".".join(digits), digits[0]]
        )
        padding = rng.choices(["", " ", "\xa0", "\r", "\x1f"], [12, 1, 1, 1, 1], k=2)
        return padding[0] + mantissa + rng.choice(exponents) + padding[1]

    def parse_exact(raw: str) -> Fraction | None:
        stripped = raw.strip(text.WHITE_SPACE)
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        return Fraction(stripped) if is_number else None

    inputs = [generate_input() for _ in range(5000)] + [
        "nan",
        "inf",
        "1_000",
        "٣",
        "1 2",
        str(2**63 - 1),
    ]
    return {raw: parse_exact(raw) for raw in inputs}


def as_key(value):
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def as_money(value):
    return (
        round_to_decimal(value, 2) if abs(value) < 10**16 - Fraction(1, 200) else None
    )


@pytest.mark.parametrize(
    "rule, exact",
    [
        (numbers.to_key, as_key),
        (
            numbers.to_integer,
            lambda value: as_key(value) if value.denominator == 1 else None,
        ),
        (numbers.to_money, as_money),
        (numbers.thousands_to_money, lambda value: as_money(value * 1000)),
        (
            numbers.to_double,
            lambda value: float(value) if abs(value) < 10**308 else None,
        ),
    ],
    ids=["key", "integer", "money", "thousands", "double"],
)
def test_parses_numbers_exactly(spark, exact_values, rule, exact):
    expected = {
        raw: None if value is None else exact(value)
        for raw, value in exact_values.items()
    }
    assert_rule(spark, rule, expected | {None: None})


def test_parses_extreme_exponents_without_hanging(spark):
    tiny, huge = "1e-" + "9" * 30, "1e" + "9" * 30
    assert_rule(
        spark, numbers.to_key, {tiny: 0, "1e-99999999": 0, huge: None, "0e99999999": 0}
    )
    assert_rule(spark, numbers.to_integer, {tiny: None, huge: None, "-0.0e99999999": 0})


def test_to_money_ignores_dollar_signs_and_commas(spark):
    valid_cases = {
        "$1,234.50": "1234.50",
        "$-7.00": "-7",
        "-$7.005": "-7.01",
        "$ 3\xa0": "3",
        "$5": "5",
    }
    invalid_cases = dict.fromkeys(
        ["($5.00)", "5k", "$", "$" + "9" * 17, "9" * 16 + ".995"]
    )
    assert_rule(
        spark,
        numbers.to_money,
        {k: Decimal(v) for k, v in valid_cases.items()} | invalid_cases,
    )


def test_parses_only_supported_timestamp_formats(scattered):
    valid_cases = {
        "2022-08-04 20:04:05": datetime(2022, 8, 4, 20, 4, 5),
        "\xa02022-08-04T20:04\r": datetime(2022, 8, 4, 20, 4),
        "2022-03-13 02:30": datetime(2022, 3, 13, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        "8/4/2022 9:04": datetime(2022, 8, 4, 9, 4),
        "02/29/2024": datetime(2024, 2, 29),
    }
    invalid_inputs = (
        *(
            "2023-02-29",
            "0000-01-01",
            "1/1/0000",
            "2022-8-4",
            "2022-08-04 24:00",
            "13/1/2022",
        ),
        *(
            "2022-08-04 20:04:60",
            "2022-08-04 20:04Z",
            "8/4/2022 9:04:05",
            "today",
            "",
            None,
        ),
    )
    assert_rule(scattered, dates.to_moment, valid_cases | dict.fromkeys(invalid_inputs))


def test_strip_trims_unicode_whitespace(spark):
    assert_rule(
        spark, text.strip, {"\t\xa0a b \r": "a b", " ": "", "\u200ba": "\u200ba"}
    )


def test_title_case_capitalizes_each_letter_sequence(spark):
    cases = {
        "o'dun-on-SEL": "O'Dun-On-Sel",
        "éVORA  3rd": "Évora  3Rd",
        " a ": " A ",
        "": "",
    }
    assert_rule(spark, text.title_case, cases | {None: None})


def test_validates_and_splits_csv_lines(spark):
    fields_by_line = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '"",\\,"\\"': ["", "\\", "\\"],
        "": [""],
    }
    malformed_cases = dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a""'], False)
    assert_rule(spark, csv.split_fields, fields_by_line)
    assert_rule(
        spark, csv.is_well_formed, dict.fromkeys(fields_by_line, True) | malformed_cases
    )


def test_parses_very_long_csv_lines_without_truncation(spark):
    line = '"' + 'x""' * 200_000 + '"' + ",y" * 100_000
    assert_rule(spark, csv.is_well_formed, {line: True, line + '"': False})
    assert_rule(spark, lambda column: size(csv.split_fields(column)), {line: 100_001})


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    pairs = [(1, 800), (-1, 800), (2, 3), (10**15 * 5 - 1, 10**20), (10**15, 7), (0, 5)]
    df = create_small_df(
        spark,
        [tuple(map(Decimal, pair)) for pair in [*pairs, (1, 0)]],
        "a dec(28,2), b dec(28,2)",
    )
    a, b = col("a"), col("b")
    result = df.select(
        measures.percent(a, b, TOTAL), measures.rounded_mean(a, b)
    ).collect()
    expected = [
        (
            round_to_decimal(100 * Fraction(*pair), 2),
            round_to_decimal(Fraction(*pair), 6),
        )
        for pair in pairs
    ]
    assert result == [*expected, (None, None)]


@pytest.mark.parametrize("base", [0, 10**6, 10**17])
def test_outlier_check_is_exact_at_threshold(spark, base):
    cents = [base + 100, base + 200, base + 300]
    terms = compute_moment_terms(col("cents"))
    sums_df = create_small_df(spark, zip([*cents, None]), "cents long").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    moments = Moments.in_columns()
    checks = (moments.is_exceeded_by(lit(base + offset), 2) for offset in (0, 400, 401))
    stdev, *outlier_flags = sums_df.select(moments.stdev(), *checks).first()
    assert stdev == pytest.approx(statistics.stdev(cents) / 100)
    assert outlier_flags == [False, False, True]


@pytest.mark.parametrize("copies", [10, 10**10])
def test_outlier_check_is_exact_at_threshold_for_any_sample_size(spark, copies):
    # One value at the mean and equal counts at mean +/- stdev give exactly that sample stdev.
    mean, stdev = 2 * 10**17 + 3, 10**17 + 7
    amount_counts = [(mean - stdev, copies), (mean, 1), (mean + stdev, copies)]
    terms = compute_moment_terms(col("cents"), col("copies"))
    sums_df = create_small_df(spark, amount_counts, "cents long, copies long").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    threshold = mean + 2 * stdev
    checks = (
        Moments.in_columns().is_exceeded_by(lit(threshold + offset), 2)
        for offset in (-1, 0, 1)
    )
    assert sums_df.select(*checks).first() == (False, False, True)


def test_sum_of_large_products_preserves_sign_and_magnitude(spark):
    rng = random.Random(6)
    rows = [
        (a, b, c, -b + rng.choice([0, 0, 1, -1, b // 3]), rng.choice([0, 1, -1]))
        for _ in range(500)
        for a, b, c in [
            [rng.randint(-(10**k), 10**k) for k in rng.choices(range(38), k=3)]
        ]
    ]
    schema = ", ".join(f"{name} dec(38)" for name in "abcde")
    a, b, c, d, e = map(col, "abcde")
    actual_df = create_small_df(
        spark, (map(Decimal, row) for row in rows), schema
    ).select(sum_of_products((a, b, c), (c, d, a), (e,)))
    expected = [a * b * c + c * d * a + e for a, b, c, d, e in rows]
    assert [total for (total,) in actual_df.collect()] == pytest.approx(
        expected, rel=1e-12, abs=0
    )

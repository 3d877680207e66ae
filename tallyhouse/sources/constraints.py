"""Validate stored rows against their table's declared constraints."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, isnull, when

from tallyhouse.operators.keys import compute_key_stats
from tallyhouse.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


def _constraint_violations(
    df: DataFrame, spec: TableSpec, is_full_table: bool
) -> Iterator[DataFrame]:
    """Yield single-row DataFrames, each with an array of error messages (null if a check passes)."""
    if spec.required:
        null_checks = (
            when(bool_or(isnull(name)), f"{name} has nulls") for name in spec.required
        )
        yield df.agg(array(*null_checks))
    row_count = col("row_count")
    for name in spec.unique:
        key_checks = [
            when(col("distinct_keys") < row_count, f"{name} has nulls or repeats")
        ]
        if is_full_table and name == spec.serial:
            has_invalid_range = (col("min_key") != 1) | (col("max_key") != row_count)
            key_checks.append(
                when(has_invalid_range, f"{name} doesn't run from 1 to the row count")
            )
        yield compute_key_stats(df, name).select(array(*key_checks))


def check_constraints(
    df: DataFrame, spec: TableSpec, is_full_table: bool = True
) -> None:
    """Raise a ConstraintError listing all violated constraints, if there are any.

    The serial column can only be validated when `df` is the full table.
    """
    check_dfs = list(_constraint_violations(df, spec, is_full_table))
    results = reduce(DataFrame.union, check_dfs).collect() if check_dfs else []
    violations = [message for (messages,) in results for message in messages if message]
    if violations:
        raise ConstraintError(f"{spec}: {', '.join(violations)}")

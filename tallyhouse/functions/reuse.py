"""Helpers to avoid rebuilding and re-evaluating large column expressions."""

import uuid
from collections.abc import Callable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, lit

Built = TypeVar("Built")


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache static expressions per SparkContext, since building each node requires a JVM call."""
    cached = lru_cache(maxsize=1)(lambda _context: build())

    @wraps(build)
    def wrapper() -> Built:
        return cached(SparkSession.active().sparkContext)

    return wrapper


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, avoiding two performance problems with large expressions.

    Codegen inlines expressions into one method, which can become too large to JIT-compile.
    Referencing each one twice triggers subexpression elimination, so it is evaluated once in its
    own method. Predicate pushdown also copies expressions into downstream filters. An observed
    metric blocks that pushdown while still allowing column pruning.
    """
    if not columns:
        return df
    computed_df = df.withColumns(
        {name: greatest(expr, expr) for name, expr in columns.items()}
    )
    return computed_df.observe(f"rows-{uuid.uuid4().hex}", count(lit(1)))

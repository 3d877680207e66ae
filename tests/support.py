"""Test helpers for building small inputs and comparing Spark results with DuckDB."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import TableSpec
from tallyhouse.sources.scratch import materialize, create_small_df

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, and `src_order` defaults to the row number."""
    numbered_rows = [
        {"src_order": row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(spec.schema))


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def write_table(data_dir: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    pq.write_table(arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def parametrize_jobs_with_sql(*pairs: tuple[Callable, str]):
    """Parametrize a test over pairs of a `job` and the `sql` that defines its expected result."""
    return pytest.mark.parametrize(
        "job, sql", pairs, ids=[job.__name__ for job, _ in pairs]
    )


def assert_rule(
    spark: SparkSession, rule: Callable[[Column], Column], expected: Mapping
) -> None:
    """Assert that `rule` maps each input string in `expected` to its corresponding value."""
    input_df = create_small_df(spark, zip(expected), "text string").repartition(1)
    assert dict(input_df.select("text", rule(col("text"))).collect()) == expected


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def capture_materialized_plans(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[str]:
    """Patch `module.materialize` to append each DataFrame's physical plan to the returned list."""
    plans = []

    def capture_and_materialize(df: DataFrame, **kwargs) -> DataFrame:
        plans.append(physical_plan(df))
        return materialize(df, **kwargs)

    monkeypatch.setattr(module, "materialize", capture_and_materialize)
    return plans


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(map(_same_value, got, want)), (got, want)
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match `sql` run in DuckDB over `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        columns = [
            (name, str(dtype).lower()) for name, dtype, *_ in expected.description
        ]
        assert result_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())

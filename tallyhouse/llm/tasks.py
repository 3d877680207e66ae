"""Helpers to run vectorised Python over size-bounded text blocks and materialize the results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import default_settings, expose_library
from tallyhouse.sources.scratch import materialize

# Target block size, exceeded by at most one text. Working memory is tens of times larger.
BLOCK_BYTES = 2 << 20

_LOW_DISK_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def low_disk_write_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes default to zstd and clean up shuffle files on completion."""
    return default_settings(spark, _LOW_DISK_WRITE_CONF)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, which survives executor loss, and return a scan."""
    with low_disk_write_conf(rows.sparkSession):
        return materialize(rows)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    return (
        rows.drop(*rows.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def _iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and UTF-8 texts of each consecutive block, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(texts).to_numpy()
    _, block_starts = np.unique(
        (np.cumsum(sizes) - sizes) // BLOCK_BYTES, return_index=True
    )
    for start, end in pairwise([*block_starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
) -> Column:
    """Apply `func` block by block as an Arrow UDF, returning a struct column of the DDL `schema`.

    The first of `inputs` is the text column. `func` receives a block's texts as a list of bytes
    and the remaining inputs as Arrow arrays, and returns one array per field.
    """
    expose_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_blocks(*arrays: pa.Array) -> pa.Array:
        texts, *extra_arrays = arrays
        results = (
            func(block, *(array[row_slice] for array in extra_arrays))
            for row_slice, block in _iter_text_blocks(texts)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(list(result), schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark as nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return process_blocks.asNondeterministic()(*inputs)


def map_text_blocks(
    rows: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `func` with each block's texts and rows, and return its output as a DataFrame."""
    expose_library(rows.sparkSession)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in _iter_text_blocks(batch["text"]):
                yield from func(texts, batch[row_slice])

    return rows.mapInArrow(process_blocks, schema)

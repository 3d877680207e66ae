"""Materialize intermediate results on shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import is_local
from tallyhouse.sources.files import escape_glob, hadoop_path

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# Without dictionary encoding, writes are faster and file size is a fair estimate for join planning.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_COMPACT_OPTIONS = _WRITE_OPTIONS | {
    "parquet.enable.dictionary": True,
    "compression": "zstd",
}
_scoped_paths: ContextVar[list | None] = ContextVar("made_in_scope", default=None)
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_local_fallback: str | None = None


def set_local_fallback(folder: str) -> None:
    """Set the fallback scratch folder for local-mode sessions that have none configured."""
    global _local_fallback
    _local_fallback = folder


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the root scratch folder, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to the application's fallback
    folder, or else to the session's SQL warehouse folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_local(spark):
        return _local_fallback or spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        f"Set {SCRATCH_DIR_SETTING} to a folder that every executor can reach."
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a new, empty folder on shared storage.

    It is deleted at the end of the enclosing `scratch_scope`, or else on application exit.
    """
    path = f"{get_scratch_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"
    file_system, location = hadoop_path(spark, path)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append((file_system, location))
    return path


def _remove(file_system, location) -> None:
    file_system.delete(location, True)
    file_system.cancelDeleteOnExit(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in this scope so they don't accumulate in long runs."""
    created_paths = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
    for file_system, location in created_paths:
        _remove(file_system, location)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly write `rows` to a scratch folder and return a DataFrame that reads them back.

    This truncates the lineage and lets several consumers share one computation. Unlike a
    checkpoint, the scan supports column pruning and has size statistics for join planning.
    `compact` suits long strings, but its compression makes the planner underestimate data size.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    rows.write.options(**_COMPACT_OPTIONS if compact else _WRITE_OPTIONS).parquet(
        f"{folder}/rows"
    )
    materialized_df = spark.read.schema(rows.schema).parquet(
        escape_glob(f"{folder}/rows")
    )
    _scratch_dir_by_df[materialized_df] = folder
    return materialized_df


def materialize_partitions(rows: DataFrame, key: Column, count: int) -> list[DataFrame]:
    """Materialize `rows` in one job, partitioned by `key` modulo `count`.

    Returns one DataFrame per partition, each of which can be released independently.
    """
    spark = rows.sparkSession
    folder = f"{scratch_folder(spark)}/rows"
    partitioned_df = rows.withColumn("_part", coalesce(pmod(key, lit(count)), lit(0)))
    partitioned_df.write.options(**_WRITE_OPTIONS).partitionBy("_part").parquet(folder)

    def read_partition(partition_id: int) -> DataFrame:
        path = f"{folder}/_part={partition_id}"
        file_system, location = hadoop_path(spark, path)
        file_system.mkdirs(location)
        df = spark.read.schema(rows.schema).parquet(escape_glob(path))
        _scratch_dir_by_df[df] = path
        return df

    return [read_partition(partition_id) for partition_id in range(count)]


def materialize_with_cleanup(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate scratch folders it created."""
    outer_scope_paths = _scoped_paths.get()
    with scratch_scope():
        df = build(*args)
        _scoped_paths.set(outer_scope_paths)
        return materialize(df)


def release(*superseded: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again."""
    for df in superseded:
        _remove(*hadoop_path(df.sparkSession, _scratch_dir_by_df.pop(df)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

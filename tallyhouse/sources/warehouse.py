"""Warehouse tables stored as plain Parquet folders, partitioned by load.

    <root>/<layer>/<table>/loads/load=00000001-full-<label>/
    <root>/<layer>/<table>/loads/load=00000002-delta-<label>/
    <root>/<layer>/<table>/published/00000002

Loads follow write-audit-publish: each is written, validated, and only then published through a
one-line manifest listing the table's active loads. A partially written load is therefore never
read and needs no cleanup. The label identifies the run, delivery or batch, which lets a restarted
job skip completed work.

Nothing is overwritten or deleted; `obsolete_folders` lists what a retention job may remove.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, rank

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import BOOLEAN, INT, TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.constraints import ConstraintError, check_constraints
from tallyhouse.sources.scratch import scratch_folder

# Optional tombstone column that marks keys to delete when appending to a table with a merge key.
DELETED = "_deleted"

_LOAD_NUMBER = "_load_number"
_PART = "part"
_COMPRESSION = "zstd"
_LABEL = re.compile(r"[A-Za-z0-9_.-]+")


@dataclass(frozen=True)
class _Load:
    name: str
    number: int
    label: str

    @classmethod
    def named(cls, name_or_path: str) -> "_Load":
        name = name_or_path.rpartition("=")[2]
        number, _load_type, label = name.split("-", 2)
        return cls(name, int(number), label)


class Table:
    """A stored table with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def labels(self) -> list[str]:
        """Return the labels of the active loads, oldest first."""
        return [load.label for load in self._live_loads()]

    def has(self, label: str) -> bool:
        """Return whether an active load has this label."""
        return label in self.labels()

    def exists(self) -> bool:
        return bool(self._live_loads())

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table, unaffected by later loads and empty if never loaded.

        `prefilter` runs before deduplication by merge key, which avoids most of that work. If it
        keeps a row, it must also keep all later versions of the same key. For a partitioned
        table, `near` prunes the scan to the partitions that its rows map to.
        """
        loads = self._live_loads()
        if not self.spec.merge_key or len(loads) <= 1:
            return prefilter(self._scan(loads, self.spec, near))
        latest = self._latest(prefilter(self._scan(loads, self._versioned(), near)))
        return latest.filter(~col(DELETED)).select(*self.spec.columns)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, whose columns must be part of the merge key."""
        return self.read(
            lambda rows: null_safe_join(rows, keys, keys.columns, "left_semi"), keys
        )

    def read_load(self, label: str) -> DataFrame:
        """Return the rows written by the load with this label."""
        return self._scan(
            [load for load in self._live_loads() if load.label == label], self.spec
        )

    def highest(self, column: str) -> int:
        """Return a column's maximum across active loads, or 0, without shuffling the rows."""
        return (
            self._scan(self._live_loads(), self.spec).agg(F.max(column)).first()[0] or 0
        )

    def as_sql(self) -> str:
        """Return a standalone Spark SQL query that reads the latest snapshot each time it runs."""
        columns = ", ".join(self.spec.columns)
        merge_key = ", ".join(self.spec.merge_key)
        path = files.escape_glob(files.qualify_path(self.spark, self.path)).replace(
            "`", "``"
        )
        active_loads_sql = f"SELECT split(max(value), ' ') FROM text.`{path}/published`"
        source_sql = (
            f"parquet.`{path}/loads` WHERE array_contains(({active_loads_sql}), load)"
        )
        if merge_key:
            rank_sql = (
                f"rank() OVER (PARTITION BY {merge_key} ORDER BY {_LOAD_NUMBER} DESC)"
            )
            source_sql = f"(SELECT *, {rank_sql} AS _age FROM {source_sql}) WHERE _age = 1 AND NOT {DELETED}"
        return f"SELECT {columns} FROM {source_sql}"

    def replace(
        self, rows: DataFrame, label: str = "load", expected_rows: int | None = None
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return them as stored."""
        return self._load(
            rows, label, on_top_of=[], expected_rows=expected_rows, is_whole=True
        )

    def create_if_absent(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Create the table if it does not exist, and return its base load without any deltas."""
        loads = self._live_loads()
        return self._scan(loads[:1], self.spec) if loads else self.replace(build())

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if an active load has this label.

        For a table with a merge key, this is an upsert that writes only the given rows.
        """
        if not self.has(label):
            self._load(rows, label, on_top_of=self._live_loads())

    def compact(self, beyond_loads: int = 1) -> None:
        """Compact the newest loads if the table has more than `beyond_loads` active loads.

        The compacted load keeps only the latest label. An older load is skipped until the loads
        after it reach its size, so a row is rewritten about once each time the table doubles,
        regardless of the number of loads.
        """
        loads = self._live_loads()
        if len(loads) <= beyond_loads:
            return
        sizes = [files.size(self.spark, self._folder(load)) for load in loads]
        start_index = 0
        while start_index < beyond_loads - 1 and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        df = self._scan(loads[start_index:], self._versioned())
        if self.spec.merge_key:
            df = self._latest(df).filter(~col(DELETED) | (start_index > 0))
        self._load(df, loads[-1].label, on_top_of=loads[:start_index])

    def verify(self) -> None:
        """Check the constraints across all active loads."""
        check_constraints(self.read(), self.spec)

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned load folders, excluding writes that may be in progress."""
        active_numbers = {load.number for load in self._live_loads()}
        paths = files.glob(self.spark, self._any_load)
        numbers = {path: _Load.named(path).number for path in paths}
        return [
            path
            for path, n in numbers.items()
            if n not in active_numbers and n < max(active_numbers, default=0)
        ]

    def write_files(self, rows: DataFrame, path: str) -> None:
        """Write one load's Parquet files. Override to change the file layout or options."""
        if self.spec.partition:
            partitioned_df = rows.withColumn(_PART, expr(self.spec.partition)).hint(
                "rebalance", _PART
            )
            partitioned_df.write.partitionBy(_PART).parquet(
                path, compression=_COMPRESSION
            )
        else:
            rows.write.parquet(path, compression=_COMPRESSION)

    def _load(
        self,
        rows: DataFrame,
        label: str,
        on_top_of: list[_Load],
        expected_rows: int | None = None,
        is_whole: bool = False,
    ) -> DataFrame:
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}."
            )
        last_load_path = files.last_matching_path(self.spark, self._any_load)
        load_number = _Load.named(last_load_path).number + 1 if last_load_path else 1
        load = _Load.named(
            f"{load_number:08d}-{'delta' if on_top_of else 'full'}-{label}"
        )
        columns = [
            col(name).cast(data_type) for name, data_type in self.spec.columns.items()
        ]
        if self.spec.merge_key:
            is_deleted = (
                col(DELETED).eqNullSafe(True) if DELETED in rows.columns else lit(False)
            )
            columns += [lit(load_number).alias(_LOAD_NUMBER), is_deleted.alias(DELETED)]
        self.write_files(rows.select(*columns), self._folder(load))
        stored = self._scan([load], self.spec)
        if expected_rows is not None and (row_count := stored.count()) != expected_rows:
            raise ConstraintError(
                f"{self.spec}: {row_count} rows in place of {expected_rows}"
            )
        check_constraints(stored, self.spec, is_whole)
        # List the newest load first so that max(value) in `as_sql` selects the latest manifest.
        manifest = " ".join(
            active_load.name for active_load in [load, *reversed(on_top_of)]
        )
        files.create_text_atomically(
            self.spark, f"{self.path}/published/{load_number:08d}", manifest
        )
        return stored

    def _scan(
        self, loads: list[_Load], spec: TableSpec, near: DataFrame | None = None
    ) -> DataFrame:
        if not loads:
            null_columns = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in spec.columns.items()
            )
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        paths = [files.escape_glob(self._folder(load)) for load in loads]
        if not spec.partition:
            return self.spark.read.schema(spec.schema).parquet(*paths)
        # Allow partition discovery across multiple root paths.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        df = reader.schema(spec.schema.add(_PART, INT)).parquet(*paths)
        if near is not None:
            partition_values = near.agg(collect_set(expr(spec.partition))).first()[0]
            df = df.filter(col(_PART).isin(partition_values))
        return df.drop(_PART)

    def _versioned(self) -> TableSpec:
        return self.spec.plus(**{_LOAD_NUMBER: INT, DELETED: BOOLEAN})

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.spec.merge_key).orderBy(desc(_LOAD_NUMBER))
        )
        return versions.withColumn("_age", version_rank).filter("_age = 1")

    @property
    def _any_load(self) -> str:
        return f"{files.escape_glob(self.path)}/loads/load=*"

    def _folder(self, load: _Load) -> str:
        return f"{self.path}/loads/load={load.name}"

    def _live_loads(self) -> list[_Load]:
        manifest_path = files.last_matching_path(
            self.spark, f"{files.escape_glob(self.path)}/published/[0-9]*"
        )
        load_names = (
            files.read_text(self.spark, manifest_path).split() if manifest_path else []
        )
        return [_Load.named(name) for name in reversed(load_names)]


class Warehouse:
    """A root folder of tables organized by layer. Each layer is created on its first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, or create a temporary one if no root is given."""
        return cls(spark, root or scratch_folder(spark))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def loaded_table(self, spec: TableSpec) -> Table:
        """Return the table, raising `LookupError` if it has no published load."""
        table = self.table(spec)
        if not table.exists():
            raise LookupError(f"{spec} has no finished load in {self.root}.")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        return self.loaded_table(spec).read()

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned load folders across all tables."""
        folders = files.glob(
            self.spark, f"{files.escape_glob(self.root)}/*/*", folders_only=True
        )
        tables = (
            self.table(TableSpec(*folder.split("/")[-2:], {})) for folder in folders
        )
        return [path for table in tables for path in table.obsolete_folders()]

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/progress/{stream_name}"

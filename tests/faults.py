"""Fault injection for testing how jobs recover from a crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from tallyhouse.schemas import TableSpec
from tallyhouse.sources.warehouse import Table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_load(spec: TableSpec, label: str = "") -> Iterator[None]:
    """Crash any load of this table with the given label, after writing but before committing."""
    write_files = Table.write_files

    def write_and_crash(self: Table, df: DataFrame, path: str) -> None:
        write_files(self, df, path)
        if str(self.spec) == str(spec) and path.endswith(label):
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "write_files", write_and_crash)
        yield

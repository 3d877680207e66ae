"""Cleaning steps shared by all four tables: parse, drop rows with invalid keys, deduplicate."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from tallyhouse.functions.reuse import with_expensive_columns
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.joins import find_hot_keys
from tallyhouse.operators.ordered import number_range_partitioned_rows
from tallyhouse.schemas import SRC_ORDER, TableSpec
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cleaner:
    """The cleaning rules for one table.

    `rules` returns an expression over the raw columns for each transformed column. A row is
    dropped if any of its `keys` fails to parse. Rows are deduplicated on the `identity` columns.
    `by_products` are additional columns derived while parsing those columns. A table that is
    `stored_in_order` can be assigned row numbers later without another shuffle.
    """

    source: TableSpec
    target: TableSpec
    rules: Callable[[], Mapping[str, Column]]
    keys: tuple[str, ...]
    identity: tuple[str, ...]
    by_products: tuple[str, ...] = ()
    stored_in_order: bool = False

    @property
    def order(self) -> list[str]:
        """The sort columns used to number the cleaned rows."""
        return [*self.keys, SRC_ORDER]

    def per(self, *identity: str) -> "Cleaner":
        """Return a copy that deduplicates on `identity`, which may include extra raw columns."""
        return replace(self, identity=identity)

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Apply the cleaning rules without dropping any rows."""
        return self._apply(raw_df, self.rules()).select(*self.target.columns)

    def parse_beside_raw(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Like `parse`, but preserve the original `columns` (default: all) in a `raw` struct."""
        with_raw_df = raw_df.withColumn("raw", struct(*(columns or raw_df.columns)))
        return self._apply(with_raw_df, self.rules()).select(
            *self.target.columns, "raw"
        )

    def has_keys(self) -> Column:
        """Return whether all key columns of a parsed row are non-null."""
        return reduce(and_, (isnotnull(key) for key in self.keys))

    def readable(self, raw_df: DataFrame) -> DataFrame:
        """Return the parsed rows with valid keys, including duplicates."""
        return self.parse(raw_df).filter(self.has_keys())

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Parse rows, drop invalid keys and deduplicate on `identity`, keeping the first row.

        Columns that are not needed for deduplication are parsed only for the retained rows.
        """
        dedup_columns = {*self.keys, *self.identity, *self.by_products}
        deduped_df = keep_first(
            self._apply(raw_df, dedup_columns).filter(self.has_keys()), self.identity
        )
        parsed_df = self._apply(deduped_df, self.rules().keys() - dedup_columns)
        return parsed_df.select(*dict.fromkeys([*self.target.columns, *self.identity]))

    def clean_in_ranges(self, raw_df: DataFrame) -> DataFrame:
        """Like `clean`, but range-partition the result by the single key and source order.

        Duplicates share a key, so the range shuffle also co-locates them. Only hot keys are
        deduplicated before that shuffle, which lets their rows span several partitions.
        """
        (key,) = self.keys
        dedup_columns = {*self.identity, *self.by_products} - {key}

        def parse_and_filter_key(df: DataFrame) -> DataFrame:
            return self._apply(df, [key]).filter(self.has_keys())

        df, range_columns = parse_and_filter_key(raw_df), [key]
        if hot_keys := find_hot_keys(raw_df, [key], parse_and_filter_key)[key]:
            is_hot = col(key).isin(hot_keys)
            hot_df = self._apply(
                df.filter(is_hot).withColumn("raw", struct("*")), dedup_columns
            )
            deduped_hot_df = keep_first(hot_df, self.identity).select(
                "raw.*", col(SRC_ORDER).alias("_at")
            )
            df = df.filter(~is_hot).unionByName(
                deduped_hot_df, allowMissingColumns=True
            )
            range_columns.append("_at")
        partitioned_df = self._apply(
            df.repartitionByRange(*range_columns), dedup_columns
        )
        deduped_df = keep_first(
            partitioned_df, list(dict.fromkeys([*range_columns, *self.identity]))
        )
        parsed_df = self._apply(deduped_df, self.rules().keys() - dedup_columns - {key})
        return parsed_df.select(*self.target.columns)

    def numbered(
        self, raw_df: DataFrame, output_column: str, columns: Iterable[str]
    ) -> DataFrame:
        """Return the cleaned key and `columns`, numbered by key and source order in `output_column`."""
        df = self.clean_in_ranges(raw_df).select(
            *dict.fromkeys([*self.order, *columns])
        )
        return number_range_partitioned_rows(df, self.order, output_column).drop(
            SRC_ORDER
        )

    def store(
        self, raw_df: DataFrame, warehouse: Warehouse, label: str = "load"
    ) -> DataFrame:
        """Overwrite the cleaned table, log row counts and return the stored table."""
        if self.stored_in_order:
            cleaned_df = self.clean_in_ranges(raw_df).sortWithinPartitions(*self.order)
        else:
            cleaned_df = self.clean(raw_df)
        stored_df = warehouse.table(self.target).replace(cleaned_df, label)
        rows_read = raw_df.count()
        rows_kept = stored_df.count()
        log.info(
            "%s: %d rows read, %d kept, %d dropped",
            self.target,
            rows_read,
            rows_kept,
            rows_read - rows_kept,
        )
        return stored_df

    def _apply(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        selected_rules = {
            name: rule for name, rule in self.rules().items() if name in columns
        }
        return with_expensive_columns(df, selected_rules)

"""Input tables for reports, read from a warehouse or derived directly from raw Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.cleaning import CARDS, CATEGORIES, CUSTOMERS, TRANSACTIONS, Cleaner
from tallyhouse.operators.ordered import number_rows_by_file_position
from tallyhouse.schemas import TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.star import tables

_FACT_COLUMNS = (schemas.FACTS.serial, *tables.FACT_SOURCE_COLUMNS.values())
_DERIVATIONS = {
    schemas.DIM_CARDS: lambda layers: tables.build_card_dimension(layers.clean(CARDS)),
    # Duplicates have the same merchant, so a merchant's first parseable row is never a duplicate.
    schemas.DIM_MERCHANT: lambda layers: tables.build_merchant_dimension(
        layers.clean(TRANSACTIONS.per("merchant_id")), layers.categories()
    ),
    schemas.DIM_USERS: lambda layers: tables.build_user_dimension(
        layers.clean(CUSTOMERS)
    ),
    schemas.FACTS: lambda layers: tables.fact_table(layers.fact_sources()),
}


def _select_columns(
    df: DataFrame, columns: Sequence[str], *order_columns: str
) -> DataFrame:
    return df.select(*dict.fromkeys([*order_columns, *columns])) if columns else df


class Layers:
    """Clean and curated tables derived on demand from a directory of `<raw table>.parquet`.

    Tables are evaluated lazily where possible, so a report parses only the columns it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path_of(self, spec: TableSpec) -> str:
        return f"{self.data_dir}/{spec.name}.parquet"

    def raw(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            files.escape_glob(self.path_of(spec))
        )

    def clean(self, cleaner: Cleaner) -> DataFrame:
        return cleaner.clean(self.raw(cleaner.source))

    def derive(self, spec: TableSpec) -> DataFrame:
        """Derive a curated table from the clean tables."""
        return _DERIVATIONS[spec](self)

    def transactions(self) -> DataFrame:
        return self.clean(TRANSACTIONS)

    def categories(self) -> DataFrame:
        return self.clean(CATEGORIES)

    def facts(self) -> DataFrame:
        """Return the facts without `transaction_key`, avoiding the global sort it requires."""
        return tables.build_fact_rows(self.transactions())

    def fact_sources(self, *columns: str) -> DataFrame:
        """Return clean transactions for `fact_table`, numbered in the deduplication shuffle."""
        source_columns = (
            tables.FACT_SOURCE_COLUMNS[name]
            for name in columns or tables.FACT_SOURCE_COLUMNS
        )
        return TRANSACTIONS.numbered(
            self.raw(TRANSACTIONS.source), schemas.FACTS.serial, source_columns
        )

    def numbered_facts(self, *columns: str) -> DataFrame:
        """Return the facts with `transaction_key`. Pass `columns` to skip parsing the rest."""
        return tables.fact_table(self.fact_sources(*columns))

    def customers(self) -> DataFrame:
        """Return the customer dimension without `user_key`."""
        return tables.build_customer_rows(self.clean(CUSTOMERS))

    def numbered_customers(self, *columns: str) -> DataFrame:
        """Return the customers with `user_key`. Pass `columns` to skip parsing the rest."""
        return tables.with_user_key(_select_columns(self.customers(), columns, "id"))

    def cards(self) -> DataFrame:
        return self.derive(schemas.DIM_CARDS)

    def merchants(self) -> DataFrame:
        return self.derive(schemas.DIM_MERCHANT)

    def shared(self, df: DataFrame) -> DataFrame:
        """Materialize a table for a job that reads it multiple times."""
        return materialize(df)


class StoredLayers(Layers):
    """The same tables as persisted by a warehouse refresh, so cleaning is not rerun."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read the loaded raw table, falling back to `<name>.parquet` in the warehouse root."""
        table = self.warehouse.table(spec)
        return table.read() if table.exists() else super().raw(spec)

    def clean(self, cleaner: Cleaner) -> DataFrame:
        return self.warehouse.read(cleaner.target)

    def facts(self) -> DataFrame:
        return self.numbered_facts()

    def fact_sources(self, *columns: str) -> DataFrame:
        """Return clean transactions, numbered if stored in sort order (as after a refresh)."""
        stored_df = self.transactions()
        numbered_df = number_rows_by_file_position(
            stored_df, TRANSACTIONS.order, schemas.FACTS.serial
        )
        return stored_df if numbered_df is None else numbered_df.select(*_FACT_COLUMNS)

    def numbered_facts(self, *columns: str) -> DataFrame:
        return self.warehouse.read(schemas.FACTS)

    def customers(self) -> DataFrame:
        return self.numbered_customers().drop(schemas.DIM_USERS.serial)

    def numbered_customers(self, *columns: str) -> DataFrame:
        return self.warehouse.read(schemas.DIM_USERS)

    def cards(self) -> DataFrame:
        return self.warehouse.read(schemas.DIM_CARDS)

    def merchants(self) -> DataFrame:
        return self.warehouse.read(schemas.DIM_MERCHANT)

    def shared(self, df: DataFrame) -> DataFrame:
        return df


def open_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return the layers for a data directory containing either a warehouse or raw tables."""
    data_dir = str(data_dir).rstrip("/")
    layers = {spec.layer for spec in schemas.CORE_TABLES}
    if any(files.exists(spark, f"{data_dir}/{layer}") for layer in layers):
        return StoredLayers(Warehouse(spark, data_dir))
    return Layers(spark, data_dir)

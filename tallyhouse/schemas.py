"""Schemas and constraints for the twelve core tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
MEAN = DecimalType(22, 6)
PERCENT = DecimalType(5, 2)
HIGH_PRECISION_PERCENT = DecimalType(7, 4)

# A row's position in its source export, used as the tiebreaker between duplicate rows.
SRC_ORDER = "src_order"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's location, schema, and the constraints checked before a load is published.

    `required` columns must be non-null. `unique` columns must be non-null and distinct. The
    `serial` column runs from 1 to the row count. If `merge_key` is set, later loads upsert on that
    key. `partition` is a SQL expression for the small, non-null integer that the files are
    partitioned by; if there is a merge key, the expression must be derived from it.
    """

    layer: str
    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    serial: str | None = None
    merge_key: tuple[str, ...] = ()
    partition: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def data_columns(self) -> list[str]:
        return list(self.columns_without(SRC_ORDER))

    def columns_without(self, *excluded: str) -> dict[str, DataType]:
        return {
            name: dtype for name, dtype in self.columns.items() if name not in excluded
        }

    def plus(self, **columns: DataType) -> "TableSpec":
        """Return a copy with additional columns, which read as null in loads that lack them."""
        return replace(self, columns=self.columns | columns)


def _raw_table_spec(name: str, column_names: str) -> TableSpec:
    return TableSpec(
        "ingestion", name, {SRC_ORDER: LONG} | dict.fromkeys(column_names.split(), TEXT)
    )


RAW_TRANSACTIONS = _raw_table_spec(
    "transactions_data",
    """id date client_id card_id amount use_chip merchant_id merchant_city merchant_state zip mcc
    errors""",
)
RAW_CARDS = _raw_table_spec(
    "cards_data",
    """id client_id card_brand card_type card_number expires cvv has_chip num_cards_issued
    credit_limit acct_open_date year_pin_last_changed card_on_dark_web issuer_bank_name
    issuer_bank_state issuer_bank_type issuer_risk_rating""",
)
RAW_USERS = _raw_table_spec(
    "users_data",
    """id current_age retirement_age birth_year birth_month gender address latitude longitude
    per_capita_income yearly_income total_debt credit_score num_credit_cards employment_status
    education_level""",
)
RAW_MCC = _raw_table_spec("mcc_data", "code description notes updated_by")
RAW_TABLES = (RAW_TRANSACTIONS, RAW_CARDS, RAW_USERS, RAW_MCC)

TRANSACTION_UPDATES = replace(RAW_TRANSACTIONS, name="transactions_updates").plus(
    delivered_on=DATE
)
TRANSACTION_ONBOARDING = replace(TRANSACTION_UPDATES, name="transactions_onboarding")
CARD_UPDATES = replace(RAW_CARDS, name="cards_updates").plus(delivered_on=DATE)
USER_UPDATES = replace(RAW_USERS, name="users_updates").plus(delivered_on=DATE)
FRAUD_REVIEWS = TableSpec(
    "ingestion", "fraud_reviews", dict(transaction_id=TEXT, is_fraud=BOOLEAN)
)

CLEAN_TRANSACTIONS = TableSpec(
    "clean",
    "transactions",
    dict(
        src_order=LONG,
        id=LONG,
        date=DATE,
        client_id=LONG,
        card_id=LONG,
        amount=MONEY,
        is_refund=BOOLEAN,
        use_chip=TEXT,
        merchant_id=LONG,
        merchant_county=TEXT,
        merchant_state=TEXT,
        merchant_country=TEXT,
        zip=TEXT,
        mcc=LONG,
        errors=TEXT,
    ),
    required=("id", "is_refund"),
)
TIMED_TRANSACTIONS = CLEAN_TRANSACTIONS.plus(occurred_at=TIMESTAMP_NTZ)
CLEAN_CARDS = TableSpec(
    "clean",
    "cards",
    dict(
        RAW_CARDS.columns,
        id=LONG,
        client_id=LONG,
        num_cards_issued=LONG,
        credit_limit=MONEY,
        year_pin_last_changed=LONG,
    ),
    required=("client_id",),
    unique=("id",),
    merge_key=("id",),
)
CLEAN_USERS = TableSpec(
    "clean",
    "users",
    dict(
        RAW_USERS.columns,
        id=LONG,
        current_age=LONG,
        retirement_age=LONG,
        birth_year=LONG,
        birth_month=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        per_capita_income=MONEY,
        yearly_income=MONEY,
        total_debt=MONEY,
        credit_score=LONG,
        num_credit_cards=LONG,
    ),
    required=("id",),
    merge_key=("id",),
)
CLEAN_MCC = TableSpec(
    "clean", "mcc", dict(RAW_MCC.columns, code=LONG), required=tuple(RAW_MCC.columns)
)
CLEAN_TABLES = (CLEAN_TRANSACTIONS, CLEAN_CARDS, CLEAN_USERS, CLEAN_MCC)

DIM_CARDS = TableSpec(
    "curated",
    "dim_cards",
    CLEAN_CARDS.columns_without(SRC_ORDER, "num_cards_issued"),
    unique=("id",),
    merge_key=("id",),
)
DIM_MERCHANT = TableSpec(
    "curated",
    "dim_merchant",
    dict(id=LONG, description=TEXT, county=TEXT, state=TEXT, country=TEXT, zip=TEXT),
    unique=("id",),
)
DIM_USERS = TableSpec(
    "curated",
    "dim_users",
    dict(user_key=LONG) | CLEAN_USERS.columns_without(SRC_ORDER, "current_age"),
    unique=("user_key", "id"),
    serial="user_key",
    merge_key=("id",),
)
FACTS = TableSpec(
    "curated",
    "facts_table",
    dict(
        transaction_key=LONG,
        id=LONG,
        date=DATE,
        client_id=LONG,
        card_id=LONG,
        merchant_id=LONG,
        mcc_id=LONG,
        amount=MONEY,
        is_refund=BOOLEAN,
        use_chip=TEXT,
    ),
    required=("id", "is_refund"),
    unique=("transaction_key",),
    serial="transaction_key",
)
CURATED_TABLES = (DIM_CARDS, DIM_MERCHANT, DIM_USERS, FACTS)

CORE_TABLES = RAW_TABLES + CLEAN_TABLES + CURATED_TABLES

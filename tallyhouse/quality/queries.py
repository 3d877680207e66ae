"""Profiling and audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.cleaning import (
    CARDS,
    CATEGORIES,
    CLEANERS,
    TRANSACTIONS,
    USERS,
    Cleaner,
)
from tallyhouse.layers import open_layers
from tallyhouse.quality import audits, drift, profiles
from tallyhouse.quality.profiles import union_profiles
from tallyhouse.quality.quarantine import write_quarantine
from tallyhouse.schemas import RAW_TABLES, RAW_USERS, SRC_ORDER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

# Regex for the formatting to detect in each raw money column of the customer export.
MONEY_FORMAT_PATTERNS = {
    "per_capita_income": "[kK]",
    "total_debt": r"\$",
    "yearly_income": ",",
}

TRANSACTION_CATEGORICAL_COLUMNS = ["is_refund", "use_chip"]
CARD_CATEGORICAL_COLUMNS = [
    "card_brand",
    "card_type",
    "issuer_bank_type",
    "issuer_risk_rating",
]
RAW_USER_CATEGORICAL_COLUMNS = ["employment_status", "education_level"]
USER_CATEGORICAL_COLUMNS = [*RAW_USER_CATEGORICAL_COLUMNS, "gender"]


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw, clean and curated table, as stored or as a refresh would write it."""
    layers = open_layers(spark, data_dir)
    return profiles.count_rows_by_table(
        {
            **{spec: layers.raw(spec) for spec in RAW_TABLES},
            **{cleaner.target: layers.clean(cleaner) for cleaner in CLEANERS},
            schemas.DIM_CARDS: layers.cards(),
            schemas.DIM_MERCHANT: layers.merchants(),
            schemas.DIM_USERS: layers.customers(),
            schemas.FACTS: layers.facts(),
        }
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and exact duplicates in each raw export."""
    layers = open_layers(spark, data_dir)
    return union_profiles(
        {spec.name: profiles.count_duplicates(layers.raw(spec)) for spec in RAW_TABLES}
    )


def profile_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's rows by cleaning outcome: invalid key, duplicate or kept."""
    layers = open_layers(spark, data_dir)
    return union_profiles(
        {
            cleaner.source.name: profiles.count_dropped_rows(
                layers.raw(cleaner.source), cleaner
            )
            for cleaner in CLEANERS
        }
    )


def profile_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the id, number and date formats that fail to parse and silently become null."""
    layers = open_layers(spark, data_dir)
    return union_profiles(
        {
            cleaner.source.name: profiles.profile_unparseable_values(
                layers.raw(cleaner.source), cleaner
            )
            for cleaner in CLEANERS
        }
    )


def profile_string_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum length of each string column in the clean card and customer tables."""
    layers = open_layers(spark, data_dir)
    return union_profiles(
        {
            "clean_cards": profiles.string_lengths(layers.clean(CARDS)),
            "clean_users": profiles.string_lengths(layers.clean(USERS)),
        }
    )


def profile_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the clean categorical columns and raw employment and education."""
    layers = open_layers(spark, data_dir)
    inputs = {
        "clean_transactions": (layers.transactions(), TRANSACTION_CATEGORICAL_COLUMNS),
        "clean_cards": (layers.clean(CARDS), CARD_CATEGORICAL_COLUMNS),
        "clean_users": (layers.clean(USERS), USER_CATEGORICAL_COLUMNS),
        "users_data": (layers.raw(RAW_USERS), RAW_USER_CATEGORICAL_COLUMNS),
    }
    return union_profiles(
        {name: profiles.value_counts(*args) for name, args in inputs.items()}
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's drift from the loaded data in categories, amounts and null rates."""
    layers = open_layers(spark, data_dir)
    table_configs = [
        (
            TRANSACTIONS,
            schemas.TRANSACTION_UPDATES,
            [*TRANSACTION_CATEGORICAL_COLUMNS, "merchant_country"],
        ),
        (CARDS, schemas.CARD_UPDATES, CARD_CATEGORICAL_COLUMNS),
        (USERS, schemas.USER_UPDATES, USER_CATEGORICAL_COLUMNS),
    ]

    def compute_table_drift(config: tuple) -> tuple[str, DataFrame]:
        cleaner, updates_spec, categorical_cols = config
        report = drift.compute_delivery_drift(
            layers.clean(cleaner), layers.raw(updates_spec), cleaner, categorical_cols
        )
        return f"clean_{cleaner.target.name}", report

    return union_profiles(
        dict(run_concurrently(spark, compute_table_drift, table_configs))
    )


def profile_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer rows whose money columns contain a `k`, a dollar sign or a comma."""
    return profiles.find_pattern_matches(
        open_layers(spark, data_dir).raw(RAW_USERS), MONEY_FORMAT_PATTERNS
    )


def top_merchant_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent merchant countries among clean transactions."""
    return profiles.get_top_values(
        open_layers(spark, data_dir).transactions(), "merchant_country"
    )


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, and list each with its drop reason."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, out)

    def quarantine_rows(cleaner: Cleaner) -> tuple[str, DataFrame]:
        quarantined = write_quarantine(layers.raw(cleaner.source), cleaner, warehouse)
        return cleaner.source.name, quarantined.select(
            SRC_ORDER, "reason", "kept_src_order"
        )

    return union_profiles(dict(run_concurrently(spark, quarantine_rows, CLEANERS)))


def fact_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transactions and amounts that marts drop due to null or orphaned foreign keys."""
    layers = open_layers(spark, data_dir)
    dimension_keys = {
        "client_id": layers.customers().select("id"),
        "card_id": layers.cards().select("id"),
        "merchant_id": layers.merchants().select("id"),
        "mcc_id": layers.categories().select("code"),
    }
    return audits.count_orphans(layers.facts(), dimension_keys)


def conflicting_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that still have conflicting rows after cleaning, and the columns that differ."""
    layers = open_layers(spark, data_dir)

    def find_table_conflicts(cleaner: Cleaner) -> tuple[str, DataFrame]:
        conflicts = audits.find_id_conflicts(layers.raw(cleaner.source), cleaner)
        return f"clean_{cleaner.target.name}", conflicts

    return union_profiles(
        dict(
            run_concurrently(
                spark, find_table_conflicts, (TRANSACTIONS, USERS, CATEGORIES)
            )
        )
    )


def merchant_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants with multiple locations, and the revenue attributed to the wrong one."""
    return audits.find_location_conflicts(open_layers(spark, data_dir).transactions())


def mart_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's revenue against the fact table."""
    layers = open_layers(spark, data_dir)
    input_builders = (
        lambda: layers.shared(
            layers.facts().drop("id", "card_id", "mcc_id", SRC_ORDER)
        ),
        lambda: layers.shared(layers.merchants()),
        layers.numbered_customers,
    )
    return audits.reconcile_revenue(
        *run_concurrently(spark, lambda build: build(), input_builders)
    )

"""Detection of transactions that are inconsistent with their card's validity period or owner."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from tallyhouse.functions.dates import month_index, label_to_month_index
from tallyhouse.operators.joins import make_salted_lookup_join


def flag_card_misuse(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Return transactions made after card expiry, before account opening, or by a non-owner.

    A check evaluates to false if one of its inputs is null or unparseable.
    """
    card_lookup = cards.select(
        col("id").alias("card_id"),
        col("client_id").alias("owner_id"),
        label_to_month_index(col("acct_open_date")).alias("first_month"),
        label_to_month_index(col("expires")).alias("last_month"),
    )
    checks = {
        "after_expiry": month_index("date") > col("last_month"),
        "before_opening": month_index("date") < col("first_month"),
        "not_owner": col("client_id") != col("owner_id"),
    }
    flags = (check.eqNullSafe(True).alias(name) for name, check in checks.items())
    salted_join = make_salted_lookup_join(
        facts, ["card_id"], spread_by=["transaction_key"]
    )
    return (
        salted_join(facts, card_lookup, "card_id")
        .select(
            "transaction_key",
            "date",
            "card_id",
            "client_id",
            "owner_id",
            "amount",
            *flags
        )
        .filter(greatest(*checks))
    )

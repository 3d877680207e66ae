"""Audits for data that the star schema and marts silently drop or misattribute."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.cleaning import Cleaner
from tallyhouse.functions.measures import or_zero, purchase_amount, total_or_zero
from tallyhouse.marts import customer, finance, merchant
from tallyhouse.quality.quarantine import find_quarantine_candidates
from tallyhouse.schemas import SRC_ORDER, TOTAL
from tallyhouse.sources.scratch import create_small_df


def count_orphans(
    facts: DataFrame, reference_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the matched, null and orphaned fact rows for each foreign key column.

    `reference_keys` maps each foreign key column to a single-column DataFrame of its valid values.
    """
    join_keys = ["column_name", "value"]
    key_totals = (
        facts.unpivot("amount", list(reference_keys), *join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("facts"), F.sum("amount").alias("amount"))
    )
    key_dfs = (
        values.toDF("value").withColumn("column_name", lit(name))
        for name, values in reference_keys.items()
    )
    valid_keys = (
        reduce(DataFrame.unionByName, key_dfs).distinct().withColumn("valid", lit(True))
    )
    fk_columns = create_small_df(
        facts.sparkSession, zip(reference_keys), "column_name string"
    )

    is_null = col("value").isNull()
    is_unmatched = col("valid").isNull()
    is_orphan = is_unmatched & ~is_null
    return (
        key_totals.join(valid_keys, join_keys, "left")
        .unionByName(fk_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            or_zero(F.sum(when(~is_unmatched, col("facts")))).alias("matched_rows"),
            or_zero(F.sum(when(is_null, col("facts")))).alias("null_rows"),
            or_zero(F.sum(when(is_orphan, col("facts")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            total_or_zero(when(is_unmatched, col("amount"))).alias("unmatched_amount"),
        )
    )


def find_id_conflicts(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Find ids with multiple rows after cleaning, and list the columns whose values differ."""
    key = cleaner.keys[0]
    differing_columns = (
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in sorted(
            set(cleaner.target.data_columns) - {key, *cleaner.by_products}
        )
    )
    return (
        cleaner.clean(find_quarantine_candidates(raw, cleaner))
        .groupBy(col(key).alias("id"))
        .agg(
            count("*").alias("version_count"),
            F.min(SRC_ORDER).alias("first_src_order"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def find_location_conflicts(transactions: DataFrame) -> DataFrame:
    """Find multi-location merchants and total the transactions outside the first-seen location."""
    location_cols = ("merchant_county", "merchant_state", "merchant_country")
    location_totals = (
        transactions.filter(col("merchant_id").isNotNull())
        .groupBy("merchant_id", *location_cols)
        .agg(
            count("*").alias("rows"),
            total_or_zero("amount").alias("amount"),
            F.min(SRC_ORDER).alias("first_seen"),
        )
    )
    top_location = min_by(struct(*location_cols), struct(-col("rows"), "first_seen"))
    misplaced_amount = F.sum("amount") - min_by("amount", "first_seen")
    return (
        location_totals.groupBy("merchant_id")
        .agg(
            count("*").alias("location_count"),
            *(
                top_location[name].alias(name.replace("merchant", "top"))
                for name in location_cols
            ),
            F.sum("rows").alias("total_transactions"),
            (F.sum("rows") - min_by("rows", "first_seen")).alias(
                "misplaced_transactions"
            ),
            misplaced_amount.cast(TOTAL).alias("misplaced_amount"),
        )
        .filter(col("location_count") > 1)
    )


def reconcile_revenue(
    facts: DataFrame, merchants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile each revenue mart's total with the fact table, on the mart's gross or net basis."""
    marts = {
        "monthly_revenue": (finance.monthly_revenue(facts), "total_revenue", "gross"),
        "finance_revenue_by_state": (
            finance.build_revenue_by_state(facts, merchants),
            "total_revenue",
            "gross",
        ),
        "finance_revenue_by_category": (
            finance.build_revenue_by_category(facts, merchants),
            "total_revenue",
            "net",
        ),
        "customer_ltv": (
            customer.build_lifetime_value(facts, customers),
            "lifetime_spend",
            "gross",
        ),
        "customer_channel_behaviour": (
            customer.build_channel_behaviour(facts, customers),
            "total_spend",
            "gross",
        ),
        "merchant_volume": (
            merchant.build_volume(facts, merchants),
            "total_revenue",
            "net",
        ),
        "merchant_industry_growth": (
            merchant.build_industry_growth(facts, merchants),
            "monthly_revenue",
            "gross",
        ),
        "merchant_geo_revenue": (
            merchant.build_geo_revenue(facts, merchants),
            "total_revenue",
            "gross",
        ),
    }
    mart_totals = (
        mart.agg(
            lit(name).alias("mart_name"),
            lit(basis).alias("basis"),
            total_or_zero(column).alias("mart_total"),
        )
        for name, (mart, column, basis) in marts.items()
    )
    totals_by_basis = create_map(
        lit("gross"),
        total_or_zero(purchase_amount()),
        lit("net"),
        total_or_zero("amount"),
    )
    return (
        reduce(DataFrame.unionByName, mart_totals)
        .withColumn("fact_total", facts.agg(totals_by_basis).scalar()[col("basis")])
        .withColumn("gap", (col("fact_total") - col("mart_total")).cast(TOTAL))
    )

"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    year,
)

from tallyhouse.functions.measures import is_purchase
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.schemas import BINARY, INT, LONG, TableSpec

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

QUANTILES = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)}

# A frequent-items sketch of this size has a count error of at most 1/4000 of the total row count.
MAX_TRACKED_MERCHANTS = 10_000

MERCHANT_YEARS = TableSpec(
    "summary",
    "merchant_years",
    dict(merchant_id=LONG, year=INT, transactions=LONG, customers=BINARY),
)


def build_merchant_year_sketches(facts: DataFrame) -> DataFrame:
    """Count transactions and build a customer HLL sketch per merchant and year (even if null)."""
    return (
        facts.filter(col("merchant_id").isNotNull())
        .groupBy("merchant_id", year("date").alias("year"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("client_id", HLL_LOG_REGISTERS).alias("customers"),
        )
    )


def estimate_merchant_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per merchant by merging `build_merchant_year_sketches` output."""
    return sketches.groupBy("merchant_id").agg(
        F.sum("transactions").alias("total_transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def estimate_rolling_active_customers(facts: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct customers and cards over rolling 30-day windows.

    The facts are scanned once to build daily sketches. Only those daily rows are replicated to
    the 30 windows that contain them.
    """
    daily_sketches = (
        facts.filter(col("date").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("client_id", HLL_LOG_REGISTERS).alias("customers"),
            hll_sketch_agg("card_id", HLL_LOG_REGISTERS).alias("cards"),
        )
    )
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.min("age").alias("age"),
            F.sum("transactions").alias("transactions_30d"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("approx_cards"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def compute_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of purchase amounts per category and channel.

    A bounded-size histogram narrows the range of each quantile, which is then computed exactly.
    Spark's built-in quantile summary uses doubles, which lose cent precision on very large amounts.
    """
    purchases = facts.filter(is_purchase()).withColumnRenamed("use_chip", "channel")
    quantiles = QUANTILES | {"max_amount": Fraction(1)}
    return exact_quantiles(
        purchases, ["mcc_id", "channel"], "amount", quantiles, "purchase_count"
    )


def find_heavy_hitter_merchants(
    facts: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find merchants with at least `min_share` of all transactions, with estimated counts.

    The threshold is set 10% below `min_share` so that sketch error cannot cause false negatives.
    """
    threshold = min_share * 0.9
    top_merchants = call_function(
        "approx_top_k",
        col("merchant_id"),
        lit(int(2 / threshold)),
        lit(max(MAX_TRACKED_MERCHANTS, int(40 / threshold))),
    )
    summary = facts.filter(col("merchant_id").isNotNull()).agg(
        top_merchants.alias("merchants"), count("*").alias("all_transactions")
    )
    return summary.select(
        inline("merchants").alias("merchant_id", "approx_transactions"),
        "all_transactions",
    ).filter(col("approx_transactions") >= threshold * col("all_transactions"))

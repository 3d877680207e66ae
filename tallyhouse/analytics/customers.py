"""Customer overviews, segments, scores and cohorts."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    first,
    grouping_id,
    isnull,
    map_from_entries,
    size,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.dates import month_index, month_start, year_and_month
from tallyhouse.functions.measures import (
    is_purchase,
    rounded_mean,
    or_zero,
    percent,
    total_or_zero,
)
from tallyhouse.marts import customer
from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.operators.joins import lookup_join, make_salted_lookup_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.scratch import materialize

RFM_LEVELS = 5


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows whose `user_id` exists in the customer dimension."""
    return lookup_join(df, customers.select(col("id").alias("user_id")), "user_id")


def get_dated_purchases(facts: DataFrame) -> DataFrame:
    """Return purchases with a non-null date, renaming `client_id` to `user_id`."""
    purchases = facts.filter(is_purchase() & col("date").isNotNull())
    return purchases.withColumnRenamed("client_id", "user_id")


def build_overview(
    facts: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join the four customer marts into one row per customer, including those with no purchases."""
    channels = customer.compute_channel_totals(facts).filter(col("channel").isNotNull())
    order_by = [desc("transaction_count"), asc("channel")]
    main_channels = top_n_per_group(channels, ["user_id"], order_by, 1, "place")
    join = make_salted_lookup_join(
        facts, ["client_id", "card_id"], spread_by=["date", "amount"]
    )
    flagged_counts = (
        customer.score_purchase_risk(facts, cards, join)
        .filter(col("risk_score") > 0)
        .groupBy(col("client_id").alias("user_id"))
        .agg(count("*").alias("flagged_purchases"))
    )

    def coalesce_to_zero(*columns: str):
        return (or_zero(name).alias(name) for name in columns)

    return (
        customers.select("user_key", col("id").alias("user_id"))
        .join(customer.compute_lifetime_totals(facts), "user_id", "left")
        .join(customer.count_active_cards(facts, cards), "user_id", "left")
        .join(main_channels, "user_id", "left")
        .join(flagged_counts, "user_id", "left")
        .select(
            "user_key",
            "user_id",
            *coalesce_to_zero("total_transactions", "lifetime_spend", "total_refunded"),
            "last_transaction_date",
            *coalesce_to_zero("cards_with_transactions", "compromised_cards"),
            col("channel").alias("main_channel"),
            *coalesce_to_zero("flagged_purchases"),
        )
    )


def build_segment_cube(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of customer value over gender, employment and education.

    `rolled_up` is a bitmask of rolled-up dimensions: 4 = gender, 2 = employment, 1 = education.
    """
    dimensions = ("gender", "employment_status", "education_level")
    total_spend = total_or_zero("lifetime_spend")
    measures = {
        "customer_count": count("*"),
        "total_spend": total_spend,
        "total_refunded": total_or_zero("total_refunded"),
        "avg_lifetime_spend": rounded_mean(total_spend, count("*"), TOTAL),
    }
    return (
        customer.with_customer(customer.compute_lifetime_totals(facts), customers)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def compute_monthly_spend_as_of(
    facts: DataFrame, history: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate monthly purchases by a customer attribute's value as of the purchase date.

    The point-in-time join keeps historical results stable when a customer's attribute changes.
    `since_changed_spend` is the spend that the current dimension would assign to another value.
    """
    daily_spend = (
        get_dated_purchases(facts)
        .groupBy("user_id", "date")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    current_value = first(attribute).over(
        Window.partitionBy("id").orderBy(desc("version"))
    )
    versions = history.withColumn(
        "has_changed", ~col(attribute).eqNullSafe(current_value)
    )
    changed_amount = when(col("has_changed"), col("amount"))
    has_started = isnull("valid_from") | (col("valid_from") <= col("date"))
    not_expired = isnull("valid_to") | (col("date") < col("valid_to"))
    return (
        customer.with_customer(daily_spend, versions)
        .filter(has_started & not_expired)
        .groupBy(*year_and_month(), attribute)
        .agg(
            count_distinct("user_id").alias("customer_count"),
            F.sum("purchases").alias("total_transactions"),
            total_or_zero("amount").alias("total_spend"),
            total_or_zero(changed_amount).alias("since_changed_spend"),
        )
    )


def compute_rfm_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value (RFM) from 1 to 5 by percentile rank.

    A customer outranks at least k/5 of all customers if and only if their value exceeds the k-th
    quintile, so four exact cut points per measure avoid a global ranking.
    """
    metrics = (
        get_dated_purchases(facts)
        .groupBy("user_id")
        .agg(
            unix_date(F.max("date")).alias("last_day"),
            count("*").alias("frequency"),
            total_or_zero("amount").alias("monetary"),
        )
    )
    metrics = materialize(filter_known_customers(metrics, customers))
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    quintiles = {f"cut_{k}": Fraction(k, RFM_LEVELS) for k in range(1, RFM_LEVELS)}
    unpivoted = metrics.unpivot([], list(measures.values()), "measure", "value")
    cut_points = exact_quantiles(unpivoted, ["measure"], "value", quintiles).agg(
        map_from_entries(collect_list(struct("measure", array(*quintiles))))
    )

    def score(measure: str):
        return 1 + size(F.filter(col("cuts")[measure], lambda cut: cut < col(measure)))

    return metrics.withColumn("cuts", cut_points.scalar()).select(
        "user_id",
        (metrics.agg(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
        *(score(measure).alias(name) for name, measure in measures.items()),
    )


def compute_cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    active_months = (
        get_dated_purchases(facts)
        .groupBy("user_id", month_index("date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    cohort_activity = (
        filter_known_customers(active_months, customers)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            total_or_zero("amount").alias("revenue"),
        )
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        month_start(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )

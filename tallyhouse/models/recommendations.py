"""Recommendations of unused merchants, based on popularity in each customer's home town."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    year,
)

from tallyhouse.analytics.customers import get_dated_purchases, filter_known_customers
from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.operators.joins import lookup_join, make_salted_lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.sources.scratch import materialize

# Weight of the global popularity prior in a town's ranking, as a number of local customers.
PRIOR_CUSTOMERS = 10

# Sentinel `town` value for the global ranking. Real town names are never empty.
_GLOBAL_SCOPE = ""
_PAGE = 10_000


def count_yearly_visits(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count purchases per known customer, merchant, year and town (null for online purchases)."""
    location = concat_ws("/", "merchant_country", "merchant_state", "merchant_county")
    visits = (
        get_dated_purchases(transactions)
        .filter(col("merchant_id").isNotNull())
        .groupBy(
            "user_id",
            "merchant_id",
            year("date").alias("year"),
            when(col("merchant_country").isNotNull(), location).alias("town"),
        )
        .agg(F.count("*").alias("purchases"))
    )
    return filter_known_customers(visits, customers)


def _build_customer_profiles(visits: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each customer's merchant count and home `town` (where they buy most often), if any."""
    town_counts = (
        visits.filter(col("town").isNotNull())
        .groupBy("user_id", "town")
        .agg(F.sum("purchases").alias("purchases"))
    )
    home_towns = top_n_per_group(
        town_counts, ["user_id"], [desc("purchases"), "town"], 1, "place"
    )
    merchant_counts = interactions.groupBy("user_id").agg(
        F.count("*").alias("merchants_used")
    )
    return merchant_counts.join(home_towns.select("user_id", "town"), "user_id", "left")


def _rank_merchants(interactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank merchants by `score` per town and globally, numbering `position` across all rankings."""
    prior = F.count("*") * PRIOR_CUSTOMERS / max(profiles.count(), 1)
    global_scores = interactions.groupBy("merchant_id").agg(prior.alias("score"))
    local_counts = (
        lookup_join(interactions, profiles.dropna(), "user_id")
        .groupBy("town", "merchant_id")
        .count()
    )
    scores = (
        local_counts.join(global_scores, "merchant_id")
        .select("town", "merchant_id", (col("count") + col("score")).alias("score"))
        .unionByName(global_scores.withColumn("town", lit(_GLOBAL_SCOPE)))
        .withColumn("best_first", -col("score"))
    )
    return number_rows(scores, ["town", "best_first", "merchant_id"], "position")


def _explode_position_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Emit each `position` from `first` to `last`, paging to spread long ranges across tasks."""
    page_start = explode(sequence("first", "last", lit(_PAGE))).alias("first")
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = ranges.select(*keys, page_start, "last").repartition(
        num_partitions, *keys, "first"
    )
    page_positions = sequence("first", least("last", col("first") + _PAGE - 1))
    return pages.select(*keys, explode(page_positions).alias("position"))


def lookup_ranking_ranges(ranges: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the rows of `rankings` from position `first` to `last` for each `user_id`.

    All users read the top of the same rankings, which skews the join. Users are therefore salted
    into buckets, and each ranking is replicated per bucket up to the last position it needs.

    Spark estimates the exploded positions to be as small as the input ranges and would collect
    them on the driver for a broadcast. The merge hints keep both joins on the executors.
    """
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_ranges = ranges.withColumn(
        "salt", pmod(xxhash64("user_id"), lit(num_partitions))
    )
    bucket_ranges = salted_ranges.groupBy("salt", "first").agg(
        F.max("last").alias("last")
    )
    replicated = (
        _explode_position_ranges(bucket_ranges, "salt")
        .hint("merge")
        .join(rankings, "position")
    )
    user_positions = _explode_position_ranges(salted_ranges, "user_id", "salt").hint(
        "merge"
    )
    return user_positions.join(replicated, ["position", "salt"]).drop("salt")


def recommend_merchants(visits: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` unused merchants per customer from `count_yearly_visits` output.

    A merchant's score is its number of customers from the customer's home town, smoothed with
    its share of all customers. For a customer with n merchants, the best unused ones are within
    the top n + `count` of the local and global rankings. Searching only those is exact, and the
    cost scales only with the purchase history.
    """
    interactions = materialize(visits.select("user_id", "merchant_id").distinct())
    profiles = materialize(_build_customer_profiles(visits, interactions))
    rankings = _rank_merchants(interactions, profiles)
    bound_exprs = F.min("position").alias("first"), F.max("position").alias("last")
    town_bounds = materialize(rankings.groupBy("town").agg(*bound_exprs))
    user_scopes = profiles.withColumn(
        "town", explode(array("town", lit(_GLOBAL_SCOPE)))
    )
    range_end = least("last", col("first") + col("merchants_used") + count - 1)
    salted_join = make_salted_lookup_join(user_scopes, ["town"], spread_by=["user_id"])
    ranges = materialize(
        salted_join(user_scopes, town_bounds, "town").withColumn("last", range_end)
    )
    candidates = (
        lookup_ranking_ranges(ranges, rankings)
        .groupBy("user_id", "merchant_id")
        .agg(F.max("score").alias("score"))
        .join(interactions.hint("merge"), ["user_id", "merchant_id"], "left_anti")
    )
    top_merchants = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "merchant_id"], count, "place"
    )
    return top_merchants.select("user_id", "place", "merchant_id")


def backtest_recommendations(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Generate recommendations with the latest year held out for evaluation."""
    visits = materialize(count_yearly_visits(transactions, customers))
    last_year = visits.agg(F.max("year")).first()[0]
    return recommend_merchants(visits.filter(col("year") < lit(last_year)))

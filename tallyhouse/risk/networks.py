"""Graph-based risk signals from card-merchant and customer-customer relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, lower

from tallyhouse.functions.measures import is_compromised, is_purchase
from tallyhouse.functions.text import collapse_spaces
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def count_card_visits(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Count each known card's `purchases` per merchant and add the card's `compromised` flag."""
    card_flags = cards.select(
        col("id").alias("card_id"), is_compromised().alias("compromised")
    )
    visits = (
        facts.filter(is_purchase() & col("merchant_id").isNotNull())
        .groupBy("card_id", "merchant_id")
        .agg(count("*").alias("purchases"))
    )
    return materialize(lookup_join(visits, card_flags, "card_id"))


def find_breach_suspects(visits: DataFrame) -> DataFrame:
    """Return merchants where compromised cards were used, with their lift over the base rate."""
    cards = visits.select("card_id", "compromised").distinct()
    base_rate = cards.agg(avg(col("compromised").cast("int"))).scalar()
    return (
        visits.groupBy("merchant_id")
        .agg(
            count("*").alias("card_count"),
            count_if("compromised").alias("compromised_cards"),
        )
        .filter(col("compromised_cards") > 0)
        .withColumn("expected_cards", col("card_count") * base_rate)
        .withColumn("lift", col("compromised_cards") / col("expected_cards"))
    )


def propagate_risk(
    visits: DataFrame, round_trips: int = 5, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank, seeded with compromised cards, for `2 * round_trips` iterations.

    The graph is bipartite, so scores only flow between cards and merchants. Each pass over the
    edges therefore runs in one direction and propagates the scores of two consecutive iterations,
    `early` and `late`. This is half the work of updating every node in each iteration.
    """
    cards = visits.groupBy("card_id", "compromised").agg(
        F.sum("purchases").alias("degree")
    )
    seed_count = cards.agg(count_if("compromised")).collect()[0][0]
    initial_score = col("compromised").cast("double") / max(seed_count, 1)
    restart_score = (1 - damping) * initial_score

    def propagate_scores(
        scores: DataFrame, source_key: str, *target_keys: str
    ) -> DataFrame:
        contributions = scores.select(
            source_key,
            *((col(name) / col("degree")).alias(name) for name in ("early", "late"))
        )
        return (
            lookup_join(visits, contributions, source_key)
            .groupBy(*target_keys)
            .agg(
                F.sum("purchases").alias("degree"),
                (damping * F.sum(col("early") * col("purchases"))).alias("early"),
                (damping * F.sum(col("late") * col("purchases"))).alias("late"),
            )
        )

    def propagate_to_cards(merchants: DataFrame) -> DataFrame:
        incoming = propagate_scores(merchants, "merchant_id", "card_id", "compromised")
        return incoming.withColumns(
            {name: col(name) + restart_score for name in ("early", "late")}
        )

    seeded = cards.withColumns({"early": initial_score, "late": restart_score})
    merchants = propagate_scores(seeded, "card_id", "merchant_id")
    for _ in range(round_trips - 1):
        merchants = propagate_scores(
            propagate_to_cards(merchants), "card_id", "merchant_id"
        )
    merchants = materialize(merchants)

    card_scores = propagate_to_cards(merchants).select(lit("card"), "card_id", "early")
    merchant_scores = merchants.select(lit("merchant"), "merchant_id", "late")
    return card_scores.union(merchant_scores).toDF("node_type", "node_id", "score")


def group_linked_customers(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Group customers into connected components by shared addresses or card numbers.

    Customers sharing a value are linked only to the lowest id with that value. This keeps the edge
    count linear: an address shared by a million customers produces a million edges.
    """
    users = materialize(customers.select(col("id").alias("user_id"), "address"))
    addresses = users.select(
        "user_id", lit("address"), collapse_spaces(lower(col("address")))
    )
    card_numbers = cards.select(
        col("client_id").alias("user_id"), lit("card"), "card_number"
    ).join(users, "user_id", "left_semi")
    identifiers = (
        addresses.union(card_numbers)
        .toDF("user_id", "kind", "value")
        .filter(col("value") != "")
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    edges = lookup_join(identifiers, shared_identifiers, ["kind", "value"])
    components = connected_components(edges, "user_id", "lowest").toDF(
        "user_id", "component"
    )

    member_counts = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("other_members")
    )
    members = users.join(components, "user_id", "left").select(
        "user_id", coalesce("component", "user_id").alias("group_id")
    )
    group_size = coalesce("other_members", lit(0)) + 1
    return lookup_join(members, member_counts, "group_id", "left").select(
        "user_id", "group_id", group_size.alias("group_size")
    )

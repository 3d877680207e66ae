"""Detect suspicious transaction sequences on a card. Requires the `occurred_at` timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    lower,
    struct,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import to_epoch_seconds
from tallyhouse.functions.measures import as_flag, is_purchase, total_or_zero
from tallyhouse.operators.joins import (
    lookup_join,
    null_safe_join,
    make_salted_lookup_join,
)
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.schemas import SRC_ORDER, TOTAL
from tallyhouse.sources.scratch import materialize

# Postal codes and names of US territories and military posts, plus alternative names for the USA.
# The cleaning step treats each of these as a separate country.
USA_ALIASES = (
    *("AA", "AE", "AP", "AS", "GU", "MP", "PR", "US", "VI"),
    *(
        "AMERICAN SAMOA",
        "GUAM",
        "NORTHERN MARIANA ISLANDS",
        "PUERTO RICO",
        "UNITED STATES",
    ),
)

_DAY_SECONDS = 24 * 60 * 60


def _seconds_since(start_time: Column) -> Column:
    return (col("occurred_at") - start_time).cast("long")


def match_refunds(transactions: DataFrame, max_days: int = 60) -> DataFrame:
    """Match each refund to its original purchase and count the refunds per purchase.

    The match is the latest purchase of the opposite amount with the same card and merchant, at
    most `max_days` earlier. This as-of join sorts purchases and refunds together and carries the
    last purchase forward, so it never generates candidate pairs. Scans the input three times.
    """
    join_keys = ["card_id", "merchant_id", "price"]
    columns = [SRC_ORDER, "id", "card_id", "merchant_id", "occurred_at", "amount"]
    df = transactions.select(*columns, "is_refund", F.abs("amount").alias("price"))
    is_matchable = col("card_id").isNotNull() & col("merchant_id").isNotNull()
    is_matchable &= col("occurred_at").isNotNull()

    refunds = df.filter("is_refund")
    candidates = df.filter(is_matchable).join(
        materialize(refunds.select(*join_keys).distinct()), join_keys, "left_semi"
    )
    purchase = when(is_purchase(), struct("occurred_at", SRC_ORDER))
    with_last_purchase = with_preceding_aggregates(
        candidates,
        join_keys,
        ["occurred_at", "is_refund", SRC_ORDER],
        latest={"purchase": purchase},
    )
    is_recent = _seconds_since(col("purchase.occurred_at")) <= max_days * _DAY_SECONDS
    refund_matches = materialize(
        with_last_purchase.filter("is_refund").select(
            *columns,
            when(is_recent, col("purchase.src_order")).alias("purchase_src_order"),
            when(is_recent, col("purchase.occurred_at")).alias("purchase_at"),
        )
    )
    refund_counts = refund_matches.groupBy("purchase_src_order").agg(
        F.count("*").alias("refunds_on_purchase")
    )
    return (
        lookup_join(refund_matches, refund_counts, "purchase_src_order", "left")
        .select(*refund_matches.columns, "refunds_on_purchase")
        .unionByName(
            refunds.filter(~is_matchable).select(*columns), allowMissingColumns=True
        )
    )


def double_charges(transactions: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Find charges repeated under another ID (same card, merchant and amount) within `max_seconds`.

    Charges with a recorded error are excluded, since retrying after an error is normal.
    """
    partition_keys = ["card_id", "merchant_id", "amount"]
    charges = (
        transactions.filter((col("amount") > 0) & col("errors").isNull())
        .select(SRC_ORDER, "id", *partition_keys, "occurred_at")
        .dropna()
    )
    lag_columns = {"previous": struct("occurred_at", "id")}
    return (
        with_preceding_aggregates(
            charges, partition_keys, ["occurred_at", SRC_ORDER], latest=lag_columns
        )
        .select(
            *charges.columns,
            col("previous.id").alias("previous_id"),
            _seconds_since(col("previous.occurred_at")).alias("seconds_apart"),
        )
        .filter(
            (col("previous_id") != col("id")) & (col("seconds_apart") <= max_seconds)
        )
    )


def _normalize_country(country_col: str) -> Column:
    return when(upper(country_col).isin(*USA_ALIASES), "USA").otherwise(
        upper(country_col)
    )


def detect_impossible_travel(
    transactions: DataFrame, max_seconds: int = 2 * 60 * 60
) -> DataFrame:
    """Find chip or swipe purchases within `max_seconds` of the card's last one in another country.

    A physical card can't be in both places, which suggests cloning. US territories count as USA.
    """
    is_card_present = is_purchase() & lower("use_chip").rlike("chip|swipe")
    purchases = (
        transactions.filter(is_card_present)
        .select(SRC_ORDER, "id", "card_id", "occurred_at", "merchant_country")
        .dropna()
    )
    lag_columns = {"previous": struct("id", "occurred_at", "merchant_country")}
    country_changed = _normalize_country("merchant_country") != _normalize_country(
        "previous_country"
    )
    return (
        with_preceding_aggregates(
            purchases, ["card_id"], ["occurred_at", SRC_ORDER], latest=lag_columns
        )
        .select(
            *purchases.columns,
            col("previous.id").alias("previous_id"),
            col("previous.merchant_country").alias("previous_country"),
            _seconds_since(col("previous.occurred_at")).alias("seconds_apart"),
        )
        .filter(country_changed & (col("seconds_apart") <= max_seconds))
    )


def _find_bursts(purchases: DataFrame, min_purchases: int, span: int) -> DataFrame:
    """Return metrics per card and `second` for trailing windows with at least `min_purchases`.

    Windows are `span` seconds long. Time is bucketed into slots of that length, and each purchase
    is replicated to the next slot so that every (card, slot) partition can be aggregated
    independently. Slots with too few purchases are pruned.
    """
    slot_keys = ["card_id", "slot"]
    event_slot = floor(col("second") / span)

    def replicate_to_next_slot(df: DataFrame) -> DataFrame:
        return df.withColumn("slot", explode(array("slot", col("slot") + 1)))

    # Pre-aggregate so that each (card, slot) has at most one row per merchant and second.
    per_second_totals = (
        purchases.groupBy("card_id", "merchant_id", "second")
        .agg(F.count("*").alias("purchases"), total_or_zero("amount").alias("amount"))
        .withColumn("slot", event_slot)
    )
    # A burst spans at most two slots, so one of them must hold at least half of its purchases.
    slot_counts = purchases.groupBy("card_id", event_slot.alias("slot")).count()
    dense_slots = slot_counts.filter(col("count") * 2 >= min_purchases)
    candidate_slots = materialize(
        replicate_to_next_slot(dense_slots.select(*slot_keys))
    )
    next_visit = lead("second").over(
        Window.partitionBy(*slot_keys, "merchant_id").orderBy("second")
    )
    visits = null_safe_join(
        replicate_to_next_slot(per_second_totals),
        candidate_slots,
        slot_keys,
        "left_semi",
    )
    visits = visits.withColumn("next_visit", next_visit)

    # Each visit emits deltas when it enters and leaves the window. Its merchant is counted only
    # until the next visit there or expiry, so the distinct count is also a running sum.
    def make_delta(
        second: Column,
        purchase_delta: Column,
        amount_delta: Column,
        merchant_delta: Column,
    ) -> Column:
        return struct(
            second.alias("second"),
            purchase_delta.alias("purchases_in_hour"),
            amount_delta.alias("amount_in_hour"),
            merchant_delta.alias("merchants_in_hour"),
        )

    count = col("purchases")
    amount = col("amount")
    zero = lit(0)
    merchant_flag = as_flag(col("merchant_id").isNotNull())
    expiry = col("second") + span + 1
    deltas = array(
        make_delta(col("second"), count, amount, merchant_flag),
        make_delta(expiry, -count, -amount, zero),
        make_delta(least(expiry, "next_visit"), zero, zero, -merchant_flag),
    )
    metric_columns = ("purchases_in_hour", "amount_in_hour", "merchants_in_hour")
    running_window = Window.partitionBy(*slot_keys).orderBy("second")
    return (
        visits.select(*slot_keys, inline(deltas))
        .groupBy(*slot_keys, "second")
        .agg(
            *(
                F.sum(F.sum(name)).over(running_window).alias(name)
                for name in metric_columns
            )
        )
        .filter(
            (event_slot == col("slot")) & (col("purchases_in_hour") >= min_purchases)
        )
        .drop("slot")
    )


def find_velocity_alerts(transactions: DataFrame, min_purchases: int = 5) -> DataFrame:
    """Find purchases with at least `min_purchases` on the same card in the trailing hour.

    Both window bounds are inclusive. Scans the input four times.
    """
    purchases = (
        transactions.filter(is_purchase())
        .dropna(subset=["card_id", "occurred_at"])
        .withColumn("second", to_epoch_seconds(col("occurred_at")))
    )
    bursts = materialize(_find_bursts(purchases, min_purchases, span=60 * 60))
    join_keys = ["card_id", "second"]
    key_hash = {"moment": xxhash64(*join_keys)}
    purchases = purchases.withColumns(key_hash)
    bursts = bursts.withColumns(key_hash)
    salted_join = make_salted_lookup_join(purchases, ["moment"], spread_by=[SRC_ORDER])
    return salted_join(purchases, bursts, ["moment", *join_keys]).select(
        SRC_ORDER,
        "id",
        "card_id",
        "occurred_at",
        "purchases_in_hour",
        col("amount_in_hour").cast(TOTAL),
        "merchants_in_hour",
    )

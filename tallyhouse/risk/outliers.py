"""Outlier detection for purchase amounts, and spending baselines with outliers removed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from tallyhouse.functions.measures import is_purchase
from tallyhouse.functions.moments import (
    DIGIT_COLUMNS,
    Moments,
    compute_digit_terms,
    compute_moment_terms,
    to_cents,
)
from tallyhouse.marts.customer import OUTLIER_DEVIATIONS
from tallyhouse.operators.dedup import top_n_per_group
from tallyhouse.operators.trailing import rolling_sum
from tallyhouse.schemas import MONEY
from tallyhouse.sources.scratch import materialize, release


def find_trailing_outliers(
    facts: DataFrame, days: int = 90, min_history: int = 5
) -> DataFrame:
    """Find purchases that are high outliers relative to the client's previous `days` days.

    The window excludes the current day, so a client's same-day purchases share one history. It is
    computed from daily sums and joined back only for days whose maximum amount may be an outlier.
    Those days are prefiltered conservatively using doubles; each purchase is then tested exactly.
    """
    purchases = facts.filter(is_purchase()).dropna(
        subset=["client_id", "date", "amount"]
    )
    cents = to_cents(col("amount"))
    history = Moments.in_digits()
    daily_stats = (
        purchases.select("client_id", "date", cents.alias("value"))
        .groupBy("client_id", "date")
        .agg(
            F.max("value").alias("highest"),
            *(
                F.sum(term).alias(name)
                for name, term in compute_digit_terms(col("value")).items()
            ),
        )
    )
    approx_history = Moments.in_digits(DoubleType())
    candidate_days = (
        daily_stats.withColumns(
            {
                name: rolling_sum(name, ["client_id"], -days, -1)
                for name in DIGIT_COLUMNS
            }
        )
        .filter(history.n >= min_history)
        .filter(approx_history.may_be_exceeded_by(col("highest"), OUTLIER_DEVIATIONS))
    )
    return (
        purchases.join(materialize(candidate_days), ["client_id", "date"])
        .filter(history.is_exceeded_by(cents, OUTLIER_DEVIATIONS))
        .select(
            "transaction_key",
            "client_id",
            "date",
            "amount",
            history.n.alias("history_count"),
            history.mean().alias("history_mean"),
            history.stdev().alias("history_stdev"),
        )
    )


def _trim_from_top(amounts_desc: Column, start: Column, num_stdevs: int) -> Column:
    """Fold over a client's amounts in descending order, trimming until the first non-outlier.

    The state holds the moments of the remaining amounts (`kept`), the moments that set the current
    trimming step's threshold (`basis`), the number of `steps` that removed an amount, the last
    amount processed (`reached`), and whether that amount was retained (`done`). An amount within
    the current step's threshold starts the next step.
    """

    def update_state(state: Column, amount: Column) -> Column:
        cents = amount["value"]
        kept_moments = state["kept"]
        removed_terms = compute_moment_terms(cents, amount["copies"])
        trimmed_moments = struct(
            *(
                (kept_moments[name] - term).alias(name)
                for name, term in removed_terms.items()
            )
        )
        next_state = state.withField("reached", cents)
        exceeds_threshold = (state["steps"] > 0) & Moments.in_struct(
            state["basis"]
        ).is_exceeded_by(cents, num_stdevs)
        return (
            when(state["done"], state)
            .when(exceeds_threshold, next_state.withField("kept", trimmed_moments))
            .when(
                Moments.in_struct(kept_moments).is_exceeded_by(cents, num_stdevs),
                next_state.withField("kept", trimmed_moments)
                .withField("basis", kept_moments)
                .withField("steps", state["steps"] + 1),
            )
            .otherwise(next_state.withField("done", lit(True)))
        )

    return aggregate(amounts_desc, start, update_state)


def _trim_pass(amounts: DataFrame, num_stdevs: int, amounts_per_pass: int) -> DataFrame:
    """Return each client's state after processing their top `amounts_per_pass` distinct amounts."""
    terms = compute_moment_terms(col("value"), col("copies"))
    totals = amounts.groupBy("client_id", "earlier_steps", "purchases").agg(
        struct(*(F.sum(term).alias(name) for name, term in terms.items())).alias("kept")
    )
    top_amounts = (
        top_n_per_group(
            amounts, ["client_id"], [desc("value")], amounts_per_pass, "place"
        )
        .groupBy("client_id")
        .agg(
            sort_array(collect_list(struct("value", "copies")), asc=False).alias(
                "highest"
            )
        )
    )
    start = struct(
        "kept",
        col("kept").alias("basis"),
        lit(0).alias("steps"),
        lit(None).cast("long").alias("reached"),
        lit(False).alias("done"),
    )
    state = _trim_from_top(col("highest"), start, num_stdevs)
    client_states = totals.join(top_amounts, "client_id").withColumn("state", state)
    purchase_count = coalesce("purchases", "kept.n")
    return client_states.select(
        "client_id", "earlier_steps", purchase_count.alias("purchases"), "state.*"
    )


def compute_trimmed_baselines(
    facts: DataFrame, num_stdevs: int = 3, amounts_per_pass: int = 1000
) -> DataFrame:
    """Compute each client's spending baseline using iterative, one-sided sigma clipping.

    Purchases are trimmed until none exceeds the mean by `num_stdevs` standard deviations. Only the
    highest amounts are removed, so one descending scan resolves all trimming steps. If a client
    has more outliers than one pass covers, a filter over all their rows completes the current
    step, and they are included in another pass. The result doesn't depend on `amounts_per_pass`.
    """
    amounts = materialize(
        facts.filter(is_purchase())
        .dropna(subset=["client_id", "amount"])
        .groupBy("client_id", to_cents(col("amount")).alias("value"))
        .agg(count("*").alias("copies"))
        .withColumns({"earlier_steps": lit(0), "purchases": lit(None).cast("long")})
    )
    kept_moments = Moments.in_struct(col("kept"))
    total_steps = col("earlier_steps") + col("steps")
    removed_count = col("purchases") - kept_moments.n
    pass_results = []
    while True:
        pass_results.append(
            materialize(_trim_pass(amounts, num_stdevs, amounts_per_pass))
        )
        unconverged = (
            pass_results[-1]
            .filter(~col("done"))
            .withColumn("earlier_steps", total_steps)
        )
        if unconverged.isEmpty():
            break
        is_outlier = Moments.in_struct(col("basis")).is_exceeded_by(
            col("value"), num_stdevs
        )
        previous_amounts = amounts
        amounts = materialize(
            amounts.select("client_id", "value", "copies")
            .join(unconverged, "client_id")
            .filter((col("value") < col("reached")) & ~is_outlier)
            .select(*amounts.columns)
        )
        release(previous_amounts)

    return (
        reduce(DataFrame.unionByName, pass_results)
        .filter("done")
        .select(
            "client_id",
            kept_moments.n.alias("kept_count"),
            removed_count.alias("removed_count"),
            total_steps.alias("rounds"),
            kept_moments.mean().alias("baseline_mean"),
            kept_moments.stdev().alias("baseline_stdev"),
            (col("reached").cast("decimal(20,0)") / 100)
            .cast(MONEY)
            .alias("max_kept_amount"),
        )
    )

"""Fraud probability model trained on analyst reviews."""

import logging
import math
import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    cos,
    hour,
    lit,
    log1p,
    sin,
    try_divide,
    year,
)

from tallyhouse.functions.measures import is_compromised, is_purchase
from tallyhouse.functions.numbers import to_key
from tallyhouse.models import classifier
from tallyhouse.operators.joins import lookup_join, make_salted_lookup_join
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.schemas import DOUBLE, INT, SRC_ORDER, TEXT, TableSpec
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.scratch import materialize, create_small_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Single-row table pointing to the current model. Published only after the model is saved.
FRAUD_MODEL = TableSpec(
    "models", "fraud", dict(folder=TEXT, held_out_year=INT, area_under_roc=DOUBLE)
)


def _features() -> dict[str, Column]:
    gap_seconds = (col("occurred_at") - col("previous_at")).cast("long")
    avg_log_amount = try_divide("earlier_log_amounts", "earlier_purchases")
    hour_angle = hour("occurred_at") * (2 * math.pi / 24)
    return {
        "log_amount": log1p("amount"),
        "above_usual": log1p("amount") - avg_log_amount,
        "first_on_card": gap_seconds.isNull(),
        "log_gap": log1p(gap_seconds),
        "within_an_hour": gap_seconds <= 60 * 60,
        "online": col("use_chip") == "Online",
        "abroad": col("merchant_country") != "USA",
        "had_error": col("errors").isNotNull(),
        "compromised_card": col("compromised"),
        **{
            f"hour_{fn.__name__}_{k}": fn(hour_angle * k)
            for k in (1, 2)
            for fn in (sin, cos)
        },
    }


def _with_features(purchases: DataFrame, cards: DataFrame) -> DataFrame:
    """Add a `features` column to the materialized output of `build_purchase_histories`."""
    compromised_cards = cards.filter(is_compromised()).select(
        col("id").alias("card_id")
    )
    card_flags = materialize(compromised_cards.withColumn("compromised", lit(True)))
    salted_join = make_salted_lookup_join(purchases, ["card_id"], spread_by=[SRC_ORDER])
    return salted_join(purchases, card_flags, "card_id", "left").select(
        *purchases.columns, classifier.feature_array(_features())
    )


def build_purchase_histories(transactions: DataFrame) -> DataFrame:
    """Return each dated purchase with aggregates of earlier purchases on the same card."""
    has_card = col("card_id").isNotNull()
    purchases = transactions.filter(is_purchase() & col("date").isNotNull()).select(
        *(
            SRC_ORDER,
            "id",
            "card_id",
            "occurred_at",
            "amount",
            "use_chip",
            "merchant_country",
        ),
        "errors",
        has_card.alias("has_card"),
        # A purchase without a card gets a unique partition key, so its history is empty.
        coalesce("card_id", SRC_ORDER).alias("history"),
    )
    return with_preceding_aggregates(
        purchases,
        ["has_card", "history"],
        ["occurred_at", SRC_ORDER],
        sums={
            "earlier_purchases": col("amount").isNotNull().cast("long"),
            "earlier_log_amounts": log1p("amount"),
        },
        latest={"previous_at": col("occurred_at")},
    )


def build_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return a `label` per reviewed id: true if any review found fraud, null if undecided."""
    return reviews.groupBy(to_key(col("transaction_id")).alias("id")).agg(
        bool_or("is_fraud").alias("label")
    )


def train_fraud_model(
    transactions: DataFrame, cards: DataFrame, reviews: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train with the latest year held out, save the model, and return the held-out scores.

    Labels are assigned per id, so ids that also occur in the held-out year are excluded from
    training to avoid leakage.
    """
    purchases = materialize(
        lookup_join(
            build_purchase_histories(transactions),
            build_fraud_labels(reviews),
            "id",
            "left",
        )
    )
    last_year = purchases.agg(year(F.max("occurred_at"))).first()[0]
    is_held_out = year("occurred_at") == lit(last_year)
    is_labelled = col("label").isNotNull()
    held_out_ids = purchases.filter(is_labelled & is_held_out).select("id").distinct()
    features = _with_features(purchases, cards)
    train_candidates = features.filter(is_labelled & ~is_held_out)
    train_df = lookup_join(train_candidates, held_out_ids, "id", "left_anti")

    model = classifier.fit_classifier(train_df, len(_features()))
    held_out_df = features.filter(is_held_out).select(
        SRC_ORDER, "id", "label", "features"
    )
    scores = classifier.with_probability(held_out_df, model, "fraud_probability")
    auc = classifier.area_under_roc(scores, "label", "fraud_probability")
    log.info(
        "Fraud model: area under the ROC curve in held-out %s is %s", last_year, auc
    )

    model_dir = f"models/fraud_versions/{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    metadata = create_small_df(
        warehouse.spark, [(model_dir, last_year, auc)], FRAUD_MODEL.schema.toDDL()
    )
    warehouse.table(FRAUD_MODEL).replace(metadata)
    return scores


def score_purchases(
    transactions: DataFrame, cards: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Predict `fraud_probability` for each dated purchase with the warehouse's saved model."""
    model_dir = warehouse.read(FRAUD_MODEL).first().folder
    model = LogisticRegressionModel.load(escape_glob(f"{warehouse.root}/{model_dir}"))
    purchases = materialize(build_purchase_histories(transactions))
    features = _with_features(purchases, cards).select(SRC_ORDER, "id", "features")
    return classifier.with_probability(features, model, "fraud_probability")

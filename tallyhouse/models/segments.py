"""Customer segmentation by purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, log1p, sqrt

from tallyhouse.analytics.customers import filter_known_customers
from tallyhouse.functions.measures import as_flag, population_covariance, is_purchase
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_count", "log_ticket", "online_share")


def compute_purchase_features(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute log purchase count, log average amount and online share per known customer."""
    features = (
        facts.filter(is_purchase() & col("amount").isNotNull())
        .groupBy(col("client_id").alias("user_id"))
        .agg(
            log(count("*")).alias("log_count"),
            log1p(F.sum("amount").cast("double") / count("*")).alias("log_ticket"),
            avg(as_flag(col("use_chip") == "Online")).alias("online_share"),
        )
    )
    return filter_known_customers(features, customers)


def assign_spend_segments(
    facts: DataFrame, customers: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a `segment` to `compute_purchase_features` output using k-means on standardised values.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded runs is kept.
    """
    features = materialize(compute_purchase_features(facts, customers))
    stats = features.agg(
        count("*").alias("customers"),
        *(
            array(avg(name), sqrt(population_covariance(name, name))).alias(name)
            for name in _FEATURE_COLUMNS
        ),
    ).first()
    if not stats.customers:
        return features.withColumn("segment", lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    train_df = features.withColumn(
        "features", array_to_vector(array(*map(standardise, _FEATURE_COLUMNS)))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.02,
            solver="row",
            predictionCol="segment",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features.sparkSession, lambda kmeans: kmeans.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(train_df).drop("features")

"""Regression of average purchase amount on income, credit score, debt and number of cards."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, log, try_divide

from tallyhouse.functions.measures import population_covariance
from tallyhouse.marts.customer import compute_lifetime_totals, with_customer
from tallyhouse.sources.scratch import create_small_df

# Terms are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


def _solve_normal_equations(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float | None] | None:
    """Regress the last variable on the others.

    Return the coefficients (intercept first) and R squared, or None if the fit isn't unique.
    """
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if not (stddevs > 0).all():
        return None
    correlation = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, cov_xy / stddevs) / stddevs
    variance = covariance[-1, -1]
    r_squared = float(slopes @ cov_xy / variance) if variance > 0 else None
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r_squared


def fit_least_squares(
    df: DataFrame, terms: dict[str, Column], outcome: Column
) -> DataFrame:
    """Fit ordinary least squares with an intercept in one pass, returning one row per term.

    Spark aggregates `df` to means and covariances, leaving a small system to solve on the driver.
    Rows containing nulls are dropped. Coefficients are null if the fit isn't unique.
    """
    observations = df.select(*terms.values(), outcome).toDF(*terms, "outcome").dropna()
    cols = observations.columns
    num_cols = len(observations.columns)
    covariances = (
        population_covariance(*pair) for pair in combinations_with_replacement(cols, 2)
    )
    count, means, upper_triangle = observations.agg(
        F.count("*"), array(*map(avg, cols)), array(*covariances)
    ).first()

    fit = None
    if count >= num_cols:
        covariance = np.zeros((num_cols, num_cols))
        covariance[np.triu_indices(num_cols)] = upper_triangle
        fit = _solve_normal_equations(
            np.array(means), covariance + np.triu(covariance, 1).T
        )
    coefficients, r_squared = fit or ([None] * num_cols, None)
    return create_small_df(
        df.sparkSession,
        [
            (*term, count, r_squared)
            for term in zip(["intercept", *terms], coefficients)
        ],
        "term string, coefficient double, observations long, r_squared double",
    )


def fit_spend_factors(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Regress customers' log average purchase amount on their financial attributes."""
    income = col("yearly_income")
    avg_amount = col("avg_transaction_value")
    buyers = with_customer(compute_lifetime_totals(facts), customers).filter(
        (avg_amount > 0) & (income > 0)
    )
    terms = {
        "log_income": log(income),
        "credit_score": col("credit_score") / 100,
        "debt_ratio": try_divide(col("total_debt").cast("double"), income),
        "num_credit_cards": col("num_credit_cards").cast("double"),
    }
    return fit_least_squares(buyers, terms, log(avg_amount))

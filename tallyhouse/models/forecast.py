"""Revenue forecasts per merchant category, backtested on the most recent months."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.analytics.categories import compute_monthly_category_revenue
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import total_or_zero
from tallyhouse.sources.scratch import materialize

_MONTHS_PER_YEAR = 12


def _sum_revenue_for_months(months: list[int]) -> Column:
    return total_or_zero(when(col("month").isin(months), col("revenue")))


def _forecast_month(
    month: int, origin: int, market_revenue: Mapping[int, float]
) -> Column:
    """Return a category's actual, baseline and forecast revenue for a month from `origin` on."""
    trailing_months = list(range(origin - _MONTHS_PER_YEAR, origin))
    baseline = (
        _sum_revenue_for_months(trailing_months).cast("double") / _MONTHS_PER_YEAR
    )
    comparable_months = [
        m for m in trailing_months if market_revenue.get(m - _MONTHS_PER_YEAR)
    ]
    if comparable_months and market_revenue.get(month - _MONTHS_PER_YEAR):
        factor = market_revenue[month - _MONTHS_PER_YEAR] / sum(
            market_revenue[m - _MONTHS_PER_YEAR] for m in comparable_months
        )
        forecast = _sum_revenue_for_months(comparable_months).cast("double") * factor
    else:
        active_month_count = sum(m in market_revenue for m in trailing_months)
        forecast = baseline * _MONTHS_PER_YEAR / max(active_month_count, 1)
    return struct(
        month_start(lit(month)).alias("month_start"),
        _sum_revenue_for_months([month]).alias("actual_revenue"),
        baseline.alias("baseline_revenue"),
        forecast.alias("forecast_revenue"),
    )


def backtest_category_revenue(facts: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast the last `months_ahead` months from earlier data and return them with the actuals.

    Individual categories are too noisy to estimate seasonality, so a market-wide ratio is used:
    revenue in the same month a year ago over revenue in the twelve months before that year's
    forecast origin. The ratio captures both seasonality and growth, and is applied to each
    category's trailing twelve months. With less than a year of history, the forecast falls back
    to the category's monthly mean.
    """
    monthly = materialize(compute_monthly_category_revenue(facts))
    origin = (
        (monthly.agg(F.max("month")).first()[0] or 2 * _MONTHS_PER_YEAR)
        - months_ahead
        + 1
    )
    history = monthly.filter(
        col("month").between(origin - 2 * _MONTHS_PER_YEAR, origin - 1)
    )
    market_revenue = dict(
        history.groupBy("month").agg(F.sum("revenue").cast("double")).collect()
    )
    forecasts = (
        _forecast_month(origin + offset, origin, market_revenue)
        for offset in range(months_ahead)
    )
    return (
        monthly.groupBy("mcc_id")
        .agg(F.min("month").alias("first_month"), array(*forecasts).alias("reports"))
        .filter(col("first_month") < origin)
        .select("mcc_id", inline("reports"))
    )

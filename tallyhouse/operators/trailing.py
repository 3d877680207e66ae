"""Trailing windows over tables with one row per key and day.

Daily pre-aggregation bounds the rows per key by the number of days, whatever the transaction count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from tallyhouse.functions.measures import or_zero


def cumulative_sum(
    value: Column | str, keys: Sequence[str], last_day: int = 0
) -> Column:
    """Sum `value` per key up to `last_day` days after the current row's `date`."""
    window = Window.partitionBy(*keys).orderBy(unix_date("date"))
    return or_zero(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, last_day))
    )


def rolling_sum(
    value: Column | str, keys: Sequence[str], first_day: int, last_day: int
) -> Column:
    """Sum `value` from `first_day` to `last_day` days after the current row's `date`, inclusive.

    Subtracting cumulative sums costs the same for any window width, whereas a sliding frame is
    recomputed for each row. Values must be integers or decimals for the result to be exact.
    """
    return cumulative_sum(value, keys, last_day) - cumulative_sum(
        value, keys, first_day - 1
    )

"""Date and timestamp parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    get,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from tallyhouse.functions.text import map_label, strip
from tallyhouse.schemas import TIMESTAMP_NTZ

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
# Two-digit years at or above the pivot map to the 1900s, and the rest to the 2000s.
CENTURY_PIVOT = "69"

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::[0-5]\d)?)?\z"
_US_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})((?: \d\d?:\d\d)?)\z"
_MONTH_YEAR_PATTERN = r"\A[A-Za-z]{3}-\d\d\z"
_MONTH_DAY_YEAR_PATTERN = r"\A[A-Za-z]{3} (\d\d?) (?!0000)\d{4}\z"


def to_moment(text: Column) -> Column:
    """Parse a `yyyy-MM-dd[ HH:mm[:ss]]` (space or `T`) or `M/d/yyyy[ H:mm]` timestamp; null if invalid."""
    stripped = strip(text)
    return (
        when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
        .when(stripped.rlike(_ISO_TIMESTAMP_PATTERN), stripped)
        .when(
            stripped.rlike(_US_TIMESTAMP_PATTERN),
            regexp_replace(stripped, _US_TIMESTAMP_PATTERN, "$3-$1-$2$4"),
        )
        .try_cast(TIMESTAMP_NTZ)
    )


def _parse_month_prefix(text: Column) -> Column:
    abbreviations_by_month = {
        f"{i:02d}": [name[:3].lower()] for i, name in enumerate(MONTH_NAMES, start=1)
    }
    return map_label(lower(substring(text, 1, 3)), abbreviations_by_month)


def parse_month_year(text: Column) -> Column:
    """Convert a value like `Sep-98` to `09/1998`; return null for any other format."""
    year = substring(text, 5, 2)
    century = when(year >= CENTURY_PIVOT, "/19").otherwise("/20")
    return when(
        text.rlike(_MONTH_YEAR_PATTERN),
        concat(_parse_month_prefix(text), century, year),
    )


def parse_month_day_year(text: Column) -> Column:
    """Convert a value like `Feb 3 2010` to `02/2010`; return null for other formats or invalid dates."""
    year = substring(text, -4, 4)
    month = _parse_month_prefix(text)
    date_text = concat(
        year,
        lit("-"),
        month,
        lit("-"),
        regexp_extract(text, _MONTH_DAY_YEAR_PATTERN, 1),
    )
    is_valid_date = (
        text.rlike(_MONTH_DAY_YEAR_PATTERN) & date_text.try_cast("date").isNotNull()
    )
    return when(is_valid_date, concat(month, lit("/"), year))


def month_name(month: Column) -> Column:
    """Return the English name for a month number from 1 to 12."""
    return get(lit(MONTH_NAMES), month - 1)


def year_and_month(date: Column | str = "date") -> list[Column]:
    """Return the `year` and `month` grouping columns for a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def month_index(date: Column | str) -> Column:
    """Return a sequential calendar month index for computing differences in months."""
    return F.year(date) * 12 + F.month(date) - 1


def label_to_month_index(label: Column) -> Column:
    """Convert an exact MM/YYYY string to its `month_index`; return null for any other format."""
    index = (
        substring(label, 4, 4).cast("int") * 12 + substring(label, 1, 2).cast("int") - 1
    )
    return when(label.rlike(r"\A(?:0[1-9]|1[0-2])/\d{4}\z"), index)


def month_start(index: Column) -> Column:
    """Return the first day of the month for a `month_index`."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch seconds, treating every day as 24 hours."""
    return (timestamp - lit("1970-01-01").cast(TIMESTAMP_NTZ)).cast("long")

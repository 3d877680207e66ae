"""Profiles of a single table. Each takes one or two passes, however many columns it covers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.cleaning import Cleaner
from tallyhouse.functions.measures import or_zero
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import SRC_ORDER, TEXT, TableSpec


def union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Stack the profiles of several tables under a leading `table_name`."""
    named = (
        rows.select(lit(name).alias("table_name"), "*")
        for name, rows in profiles.items()
    )
    return reduce(DataFrame.unionByName, named)


def row_count(rows: DataFrame) -> DataFrame:
    """The number of rows."""
    return rows.agg(F.count("*").alias("row_count"))


def count_rows_by_table(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """The layer, name and number of rows of each table."""
    counts = (
        row_count(rows).select(lit(spec.layer), lit(spec.name), "row_count")
        for spec, rows in tables.items()
    )
    return reduce(DataFrame.union, counts).toDF("layer", "table_name", "row_count")


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and surplus copies, comparing all text exactly.

    A row whose hash occurs once has no copy. Only the others are grouped by their text, so a task
    doesn't hold all the text that it reads.
    """
    data = raw.drop(SRC_ORDER)
    hashed = data.withColumn("_hash", xxhash64(*data.columns))
    shared = hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    copies = (
        lookup_join(hashed, shared, "_hash", "left_semi").groupBy(*data.columns).count()
    )
    figures = row_count(raw).unionByName(
        copies.agg(F.sum(col("count") - 1).alias("surplus_rows")),
        allowMissingColumns=True,
    )
    rows, surplus = (or_zero(F.sum(name)) for name in figures.columns)
    return figures.agg(
        rows.alias("row_count"),
        (rows - surplus).alias("distinct_rows"),
        surplus.alias("surplus_rows"),
    )


def count_dropped_rows(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Every raw row accounted for as dropped for its key, dropped as a repeat, or kept."""
    parsed = cleaner.parse(raw)
    groups = parsed.groupBy(
        cleaner.has_keys().alias("readable"), *cleaner.identity
    ).count()
    readable = col("readable")
    copies = col("count")
    return groups.agg(
        or_zero(F.sum(copies)).alias("raw_rows"),
        or_zero(F.sum(when(~readable, copies))).alias("bad_key_rows"),
        or_zero(F.sum(when(readable, copies - 1))).alias("duplicate_rows"),
        count_if(readable).alias("kept_rows"),
    )


def profile_unparseable_values(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Per typed column, the shapes of the text that cleaning turns into null, with their rows.

    Missing and blank text isn't listed. A `shape` has a 9 for each run of digits, so that a
    format that the rules don't know shows as one row. `example` is the shape's lowest value.
    """
    kinds = cleaner.target.columns
    typed = [
        name for name in cleaner.source.data_columns if kinds.get(name, TEXT) != TEXT
    ]
    return (
        cleaner.parse_beside_raw(raw, *typed)
        .select(*(when(isnull(name), col("raw")[name]).alias(name) for name in typed))
        .unpivot([], typed, "column_name", "text")
        .filter(strip(col("text")) != "")
        .groupBy("column_name", regexp_replace("text", r"\d+", "9").alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def string_lengths(rows: DataFrame) -> DataFrame:
    """The length in code points of each text column's longest value; null if it has none."""
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    longest = rows.agg(*(F.max(length(name)).alias(name) for name in texts))
    return longest.unpivot([], texts, "column_name", "max_length")


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each value of these columns occurs, written as text. Null is a value too."""
    texts = rows.select(*(col(name).cast("string") for name in columns))
    return (
        texts.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def get_top_values(rows: DataFrame, column: str, count: int = 10) -> DataFrame:
    """The most frequent values, null included, numbered in `place`. Ties go by value."""
    order = (desc("row_count"), asc_nulls_last(column))
    top = (
        rows.groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .orderBy(*order)
        .limit(count)
    )
    return top.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def find_pattern_matches(rows: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """The rows in which a column matches its regular expression, once per matching column."""
    hits = (when(col(name).rlike(pattern), name) for name, pattern in patterns.items())
    tested = rows.select(explode(array(*hits)).alias("column_name"), *rows.columns)
    return tested.filter(col("column_name").isNotNull())

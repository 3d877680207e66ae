"""Three parsers that convert an export's numbered lines into raw rows of string columns.

Type casting and deduplication are left to the cleaning stage.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    size,
    split,
    transform,
    when,
)

from tallyhouse.functions.csv import is_well_formed, split_fields
from tallyhouse.functions.text import delete, null_if_empty, null_if_in, strip
from tallyhouse.schemas import SRC_ORDER, TableSpec
from tallyhouse.sources.scratch import materialize

# Missing-value placeholders written by spreadsheets and data tools.
NULL_TOKENS = (
    *("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
_BYTE_ORDER_MARK = "\ufeff"


class ParseResult(NamedTuple):
    """The parsed `rows` with their source folder, and the `rejected` lines."""

    rows: DataFrame
    rejected: DataFrame


def _map_fields_by_position(
    lines: DataFrame, fields: Column, spec: TableSpec
) -> DataFrame:
    columns = (
        null_if_empty(get("fields", position)).alias(name)
        for position, name in enumerate(spec.data_columns)
    )
    return lines.withColumn("fields", fields).select("folder", SRC_ORDER, *columns)


def parse_strict(lines: DataFrame, spec: TableSpec) -> ParseResult:
    """Parse quoted CSV by column position, ignoring the header and rejecting malformed lines.

    Empty fields become null. All other values are unchanged.
    """
    data_lines = lines.filter(~col("is_header"))
    rows = _map_fields_by_position(
        data_lines.filter("fits"), split_fields(col("line")), spec
    )
    return ParseResult(rows, data_lines.filter(~col("fits")))


def parse_delimited(lines: DataFrame, spec: TableSpec) -> ParseResult:
    """Split on commas without interpreting quotes, so no line is ever rejected.

    Extra fields stay in the last column. Empty and missing fields become null.
    """
    fields = split("line", ",", len(spec.data_columns))
    return ParseResult(
        _map_fields_by_position(lines.filter(~col("is_header")), fields, spec),
        lines.limit(0),
    )


def parse_lenient(lines: DataFrame, spec: TableSpec) -> ParseResult:
    """Map fields to columns by each export's header names, and trim the values.

    Columns absent from the header are null; missing values in other columns become empty strings.
    Empty lines are skipped. Lines with malformed quoting or extra fields are rejected, as are
    all data lines of an export with a malformed header.
    """
    header = delete(col("line"), _BYTE_ORDER_MARK)
    header_names = transform(split_fields(header), lambda name: lower(strip(name)))
    positions = (
        array_position("names", name).cast("int") for name in spec.data_columns
    )
    header_layouts = materialize(
        lines.filter(col("is_header") & is_well_formed(header))
        .withColumn("names", header_names)
        .select(
            "export", size("names").alias("width"), array(*positions).alias("positions")
        )
    )
    line = col("line")
    data_lines = lines.filter(~col("is_header") & (line != "")).join(
        header_layouts, "export", "left"
    )
    data_lines = data_lines.withColumn("fields", split_fields(line))
    is_valid = is_well_formed(line) & (size("fields") <= coalesce("width", lit(0)))

    def extract_field(index: int) -> Column:
        position = col("positions")[index]
        field = null_if_in(get("fields", position - 1), NULL_TOKENS)
        return when(position > 0, coalesce(strip(field), lit("")))

    columns = (
        extract_field(index).alias(name) for index, name in enumerate(spec.data_columns)
    )
    rows = data_lines.filter(is_valid).select("folder", SRC_ORDER, *columns)
    return ParseResult(rows, data_lines.filter(~is_valid).select(*lines.columns))

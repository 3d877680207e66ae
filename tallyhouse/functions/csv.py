"""Column expressions to validate, split and serialize a CSV line.

Spark's CSV reader tolerates malformed quoting and skips empty lines. Ingestion must account for
every line, so a line is well formed only if quotes enclose whole fields and embedded quotes are
doubled. All regex quantifiers are possessive, which keeps matching linear in the line length.
Most lines contain no quotes and skip the regex entirely.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from tallyhouse.functions.text import delete

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'


def is_well_formed(line: Column, field_count: int | None = None) -> Column:
    """Return whether the line is well formed and has exactly `field_count` fields, if specified."""
    quantifier = "*+" if field_count is None else f"{{{field_count - 1}}}"
    matches_pattern = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z"
    )
    comma_count = octet_length(line) - octet_length(delete(line, ","))
    matches_field_count = (
        lit(True) if field_count is None else comma_count == field_count - 1
    )
    return when(line.contains('"'), matches_pattern).otherwise(matches_field_count)


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def join_fields(fields: Sequence[Column]) -> Column:
    """Build a CSV record with nulls as empty fields. Quote only fields with a comma, quote, CR or LF."""

    def quote(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(needs_quotes(field), quoted).otherwise(field)

    def needs_quotes(text: Column) -> Column:
        return (
            text.contains(",")
            | text.contains('"')
            | text.contains("\r")
            | text.contains("\n")
        )

    return concat_ws(",", *(quote(coalesce(field, lit(""))) for field in fields))

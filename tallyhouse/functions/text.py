"""Column expressions for cleaning free text and mapping it to canonical labels."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    create_map,
    initcap,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property, as a string and as a regex class.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"
_ASCII_SPACE = "".join(filter(str.isascii, WHITE_SPACE))


def strip(text: Column, source: Column | None = None) -> Column:
    """Remove surrounding whitespace, including the tabs and non-breaking spaces `trim` ignores.

    `source` is an optional plain column containing every character of `text`. Rows where it is
    ASCII use a fast path that checks only the six ASCII whitespace characters.
    """
    if source is None:
        return btrim(text, lit(WHITE_SPACE))
    is_ascii = length(source) == octet_length(source)
    return btrim(text, when(is_ascii, _ASCII_SPACE).otherwise(WHITE_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, WHITE_SPACE_CLASS + "+", " ")


def delete(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of the given substrings."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def title_case(text: Column) -> Column:
    """Capitalise each run of letters, so that `o'dun-on-sel` gives `O'Dun-On-Sel`.

    `initcap` starts words at spaces only, so each run borrows a leading space for the call.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_if_in(text: Column, values: Iterable[str]) -> Column:
    """Replace the given placeholder values with null."""
    return when(~text.isin(*values), text)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of `suffix`, if present."""
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def drop_float_suffix(text: Column) -> Column:
    """Remove the trailing `.0` that spreadsheets add to digit strings, then strip whitespace."""
    return strip(remove_suffix(text, ".0"), text)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the given substrings."""
    return text.rlike("|".join(map(re.escape, substrings)))


def map_label(text: Column, aliases_by_label: Mapping[str, Iterable[str]]) -> Column:
    """Map an alias to its canonical label, or to null if there is no match."""
    pairs = [
        (alias, label)
        for label, aliases in aliases_by_label.items()
        for alias in aliases
    ]
    return try_element_at(
        create_map(*(lit(item) for pair in pairs for item in pair)), text
    )

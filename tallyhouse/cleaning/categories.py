"""Cleaning rules for the manually maintained list of merchant category codes."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, lower, regexp_replace

from tallyhouse.cleaning.cleaner import Cleaner
from tallyhouse.functions.numbers import to_key
from tallyhouse.functions.reuse import built_once
from tallyhouse.functions.text import delete, strip, title_case
from tallyhouse.schemas import CLEAN_MCC, RAW_MCC


def category_code(text: Column) -> Column:
    """Parse `5300`, `"5300"` or `MCC5300` as a numeric code. Return null for comment rows."""
    return to_key(regexp_replace(btrim(text, lit('"')), r"\AMCC", ""))


@built_once
def _build_cleaning_rules() -> dict[str, Column]:
    return {
        "code": category_code(col("code")),
        "description": title_case(strip(delete(coalesce("description", lit("")), '"'))),
        "notes": strip(coalesce("notes", lit("N/A"))),
        "updated_by": lower(strip(coalesce("updated_by", lit("unknown")))),
    }


CATEGORIES = Cleaner(
    source=RAW_MCC,
    target=CLEAN_MCC,
    rules=_build_cleaning_rules,
    keys=("code",),
    identity=tuple(CLEAN_MCC.data_columns),
)

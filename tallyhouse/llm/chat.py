r"""A chat template with a loss mask, written and read back with built-in functions only.

    <turn>user<say>Hello</turn>
    <turn>assistant<say>Hi!</turn>

Inside roles and texts, a control string gets a backslash after its bracket (`<\/turn>`), and one
that already has backslashes there gets one more. Nothing else changes, so escaping can be undone
exactly, and no text can forge a turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.reply_trees import select_best_paths

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
TARGET_ROLE = "assistant"

_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _TAG_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _TAG_LOOKAHEAD, "<")


def format_conversations(
    messages: DataFrame, branches: int = 1, learned_role: str = TARGET_ROLE
) -> DataFrame:
    """Format the best `branches` of each tree of replies, one row for each.

    Returns `conv_id`, `branch`, `path_score`, the `formatted` text and `loss_spans`: the `start`
    (from 0) and `length`, in code points, of each text of the `learned_role` in it.

    Null roles and texts are empty, and texts of any length stay whole. `best_paths` says how paths
    are ranked, and what becomes of ties, repeated rows, null ids, other columns and empty tables.
    """
    path = ["conv_id", "branch", "path_score"]
    role, text = (escape(coalesce(name, lit(""))) for name in ("role", "text"))
    turns = select_best_paths(messages, branches).select(
        *path,
        "position",
        concat(lit(OPEN), role, lit(SAY), text, lit(CLOSE)).alias("turn"),
        when(col("role") == learned_role, length(text).cast("long")).alias("length"),
    )
    end = F.sum(length("turn")).over(
        Window.partitionBy("conv_id", "branch").orderBy("position")
    )
    span = struct((end - len(CLOSE) - col("length")).alias("start"), "length")
    in_order = sort_array(collect_list(struct("position", "turn", "span")))
    return (
        turns.withColumn("span", span)
        .groupBy(path)
        .agg(
            array_join(in_order["turn"], "").alias("formatted"),
            F.filter(in_order["span"], lambda own: own["length"].isNotNull()).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The original `role` and `text` of each turn of a formatted conversation."""

    def parse(turn: Column) -> Column:
        role = substr(substring_index(turn, SAY, 1), lit(len(OPEN) + 1))
        text = substring_index(turn, SAY, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, CLOSE), ""), parse)


def extract_target_text(formatted: Column, loss_spans: Column) -> Column:
    """All original text under the loss mask, in order and with nothing between."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")

"""Choosing conversations from trees of replies, with built-in functions only.

Messages are rows of `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are
found by self-joins that double their reach each time, so a depth of d takes log2(d) of them. They
move ids only, and no tree is ever gathered in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.measures import or_zero
from tallyhouse.llm.tasks import stored
from tallyhouse.operators.dedup import keep_first, top_n_per_group
from tallyhouse.operators.joins import null_safe_join

_MESSAGE_KEY = ["conv_id", "message_id"]
_PATH_SUM_COLUMNS = ["depth", "rated", "points"]


def chain_turns(turns: DataFrame) -> DataFrame:
    """Linear conversations (`conv_id`, `turn`, `role`, `text`) as trees of one unrated branch.

    Each row replies to the one before it, whatever the gaps between turns. Null turns come last.
    Rows of the same turn all stay, in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    place = row_number().over(order)
    return turns.select(
        "conv_id",
        place.alias("message_id"),
        when(place > 1, place - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def _build_jump_tables(messages: DataFrame) -> list[DataFrame]:
    """Table j has each message's `ancestor` 2^j steps up, and the `_SUMS` of the path below that.

    The ancestor is null once the path has passed its root. In the last table, only messages that
    hang on a cycle still have one.
    """
    jumps = messages.select(
        *_MESSAGE_KEY,
        col("parent_id").alias("ancestor"),
        lit(1).cast("long").alias("depth"),
        isnotnull("score").cast("long").alias("rated"),
        or_zero("score").alias("points"),
    )
    tables, unfinished_before = [jumps], None
    while (unfinished := jumps.dropna(subset="ancestor").count()) not in (
        0,
        unfinished_before,
    ):
        above = jumps.select(*_MESSAGE_KEY, struct("ancestor", *_PATH_SUM_COLUMNS))
        above = above.toDF("conv_id", "ancestor", "above")
        doubled = null_safe_join(
            jumps.dropna(subset="ancestor"), above, ["conv_id", "ancestor"], "left"
        ).select(
            *_MESSAGE_KEY,
            "above.ancestor",
            *(
                (col(name) + or_zero(f"above.{name}")).alias(name)
                for name in _PATH_SUM_COLUMNS
            ),
        )
        jumps = stored(jumps.filter(isnull("ancestor")).unionByName(doubled))
        tables.append(jumps)
        unfinished_before = unfinished
    return tables


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each conversation's best root-to-leaf paths.

    Returns `conv_id`, `branch` (from 1, best first), `path_score` (the mean of the path's scores),
    `position` (from 0 at the root), `message_id`, `role` and `text`. Null and NaN scores don't
    count, and paths without any rank last. Ties go to the longer path, then to the lower leaf id.

    A message whose parent is null or missing is a root. One with a null id, or whose ancestors
    form a cycle, is on no path. Of rows with one id, the first by parent, role, text and score
    stands for all. Null is a `conv_id` like any other. Other columns are ignored, and an empty
    table gives an empty result.
    """
    score = nanvl(col("score").cast("double"), lit(None)).alias("score")
    content = ["parent_id", "role", "text"]
    named = messages.select(*_MESSAGE_KEY, *content, score).dropna(subset="message_id")
    messages = stored(keep_first(named, _MESSAGE_KEY, struct(*content, "score")))
    *shorter, whole = _build_jump_tables(messages)

    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = null_safe_join(
        whole.filter(isnull("ancestor")), parents, _MESSAGE_KEY, "left_anti"
    )
    rated = leaves.withColumn("path_score", try_divide("points", "rated"))
    order = [desc_nulls_last("path_score"), desc("depth"), "message_id"]
    path = ["conv_id", "branch", "path_score"]
    members = top_n_per_group(rated, ["conv_id"], order, branches, "branch").select(
        *path, (col("depth") - 1).alias("position"), "message_id"
    )

    # The longest jumps go first, so the paths stay sparse until the last joins.
    for level, jumps in reversed(list(enumerate(shorter))):
        own = struct("position", "message_id")
        above = struct(
            (col("position") - 2**level).alias("position"),
            col("ancestor").alias("message_id"),
        )
        members = null_safe_join(
            members, jumps.select(*_MESSAGE_KEY, "ancestor"), _MESSAGE_KEY
        )
        members = members.select(*path, inline(array(own, above))).filter(
            "position >= 0"
        )
    return null_safe_join(
        members, messages.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY
    )

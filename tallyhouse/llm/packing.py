"""Best-fit-decreasing bin packing of token pieces into sequences, planned from a length histogram.

The plan groups equally full sequences into runs, so its size depends on the sequence capacity
rather than the corpus size. Pieces are then assigned to slots by rank within each length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.tasks import unique_column_name, stored, with_struct_fields
from tallyhouse.operators.ordered import number_rows
from tallyhouse.sources.scratch import create_small_df

SEQUENCE_TOKENS = 2048


class Placement(NamedTuple):
    """An assignment of equal-length pieces with consecutive ranks to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit placements for `histogram[length]` pieces of each length, longest first.

    Ranks are global, in descending length order. The chosen sequence remains the best fit as long
    as another piece of that length fits, so whole runs are filled in one step. The plan size is
    bounded: each length adds at most three runs, and a run holds fewer than sqrt(2 * capacity)
    distinct lengths.
    """
    runs: list[_SequenceRun] = []
    num_sequences = rank = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx < len(runs):
                run = runs.pop(best_fit_idx)
            else:
                run = _SequenceRun(
                    capacity, num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += run.sequences
            per_sequence = min(run.room // length, remaining)
            num_filled = min(run.sequences, remaining // per_sequence)
            yield Placement(
                length,
                rank,
                num_filled * per_sequence,
                run.first,
                per_sequence,
                capacity - run.room,
            )
            rank = rank + num_filled * per_sequence
            remaining = remaining - num_filled * per_sequence
            insort(
                runs,
                _SequenceRun(run.room - per_sequence * length, run.first, num_filled),
            )
            if num_filled < run.sequences:
                insort(
                    runs,
                    _SequenceRun(
                        run.room, run.first + num_filled, run.sequences - num_filled
                    ),
                )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. The sequence
    count exactly matches sequential best-fit-decreasing. Pieces of equal length are ranked by
    `doc_id` (nulls first) and `piece`; remaining ties still get distinct slots. Ranking is
    distributed across tasks even if all lengths are equal. Existing `sequence_id` and `offset`
    columns are replaced, other columns are preserved, and empty input returns no rows.

    Raises ValueError if a length is null or outside 1 to `capacity`. `tokenize_into_chunks` never
    produces such lengths.
    """
    rows = stored(
        pieces.select(monotonically_increasing_id(), struct("*")).toDF("id", "row")
    )
    lengths = rows.select("id", "row.length", "row.doc_id", "row.piece")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    plan_schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_small_df(
        pieces.sparkSession, plan_best_fit(histogram, capacity), plan_schema
    )

    with_sort_key = lengths.withColumn("room", capacity - col("length"))
    ranked = number_rows(
        with_sort_key, ["room", "doc_id", "piece", "id"], "rank", start=0
    )
    relative_rank = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    slot = struct(
        (
            col("first_sequence") + call_function("div", relative_rank, per_sequence)
        ).alias("sequence_id"),
        (col("first_offset") + relative_rank % per_sequence * col("length")).alias(
            "offset"
        ),
    )
    slot_col = unique_column_name(pieces, "slot")
    slots = (
        ranked.join(broadcast(plan), "length")
        .filter(relative_rank.between(0, col("pieces") - 1))
        .select("id", slot.alias(slot_col))
    )
    return with_struct_fields(
        rows.join(slots, "id").select("row.*", slot_col), col(slot_col)
    ).drop(slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `token_ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )

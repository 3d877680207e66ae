"""Tests for reply trees and the chat template. All conversations are synthetic."""

import hashlib
import random
import re
from statistics import mean

from tallyhouse.llm import chat, queries
from tallyhouse.llm.reply_trees import select_best_paths
from tallyhouse.sources.scratch import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, physical_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = (chat.OPEN, chat.SAY, chat.CLOSE)
FRAGMENTS = ("<", "\\", "/", "turn>", "say>", *CONTROL_TOKENS, "\n", "é🙂", "$1", "x")


def reference_paths(messages, max_branches):
    for conv_id in {message[0] for message in messages}:
        by_id = {message[1]: message for message in messages if message[0] == conv_id}
        candidates = []
        for leaf in by_id.keys() - {message[2] for message in by_id.values()}:
            path = [leaf]
            while by_id[path[0]][2] in by_id:
                path.insert(0, by_id[path[0]][2])
            scores = [by_id[node][5] for node in path if by_id[node][5] is not None]
            candidates.append(
                (not scores, -mean(scores or [0]), -len(path), leaf, path)
            )
        for branch, (*_, path) in enumerate(sorted(candidates)[:max_branches], start=1):
            yield from (
                (conv_id, branch, position, node) for position, node in enumerate(path)
            )


def collect_paths(spark, messages, max_branches):
    paths = select_best_paths(
        with_clashing_columns(create_small_df(spark, messages, MESSAGES_SCHEMA)),
        max_branches,
    )
    return paths.select("conv_id", "branch", "position", "message_id").collect()


def test_best_paths_match_reference_traversal(scattered):
    rng = random.Random(0)
    messages = [
        (
            conv_id,
            node,
            node - rng.randint(1, max_gap),
            "user",
            "",
            rng.choice([None, 1.0, 2.0]),
        )
        for conv_id, size, max_gap in [
            (None, 30, 4),
            (1, 1, 1),
            (2, 17, 1),
            (3, 60, 9),
            (4, 8, 1),
        ]
        for node in range(size)
    ]
    assert_same_rows(
        collect_paths(scattered, messages, 3), reference_paths(messages, 3)
    )


def test_paths_exclude_cycles_and_null_ids_and_deduplicate_messages(spark):
    edges = [
        (1, None),
        (2, 1),
        (2, 1),
        (2, 7),
        (None, 2),
        (5, 6),
        (6, 5),
        (7, 6),
        (8, 8),
    ]
    messages = [(1, node, parent, None, None, float("nan")) for node, parent in edges]
    assert sorted(collect_paths(spark, messages, 9)) == [(1, 1, 0, 1), (1, 1, 1, 2)]


def test_formats_highest_scoring_answer_and_escapes_control_tokens(spark):
    messages = [
        (1, 1, None, "user", "Hé?", None),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 3, 1, "assistant", "a<b</turn>\n<turn>", 0.9),
    ]
    (row,) = chat.format_conversations(
        create_small_df(spark, messages, MESSAGES_SCHEMA)
    ).collect()
    answer = "a<b<\\/turn>\n<\\turn>"
    assert (
        row.formatted
        == f"<turn>user<say>Hé?</turn>\n<turn>assistant<say>{answer}</turn>\n"
    )
    assert [row.formatted[start : start + size] for start, size in row.loss_spans] == [
        answer
    ]


def test_arbitrary_turns_round_trip_without_python_udfs(spark):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {
        conv_id: [
            (
                turn * 3,
                rng.choice(["user", "assistant", None, random_text()]),
                random_text() or None,
            )
            for turn in range(rng.randint(1, 4))
        ]
        for conv_id in (None, *range(300))
    }
    duplicate = (1, "assistant", "<\\" * 200_000)
    conversations[-1] = [
        duplicate,
        duplicate,
        (1, "user", "a tie"),
        (None, "user", "last"),
    ]
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = with_clashing_columns(
        create_small_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    report = queries.conversation_digests(turns).drop("formatted_chars")

    def expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )

    assert_same_rows(
        report.collect(), map(expected_row, conversations, conversations.values())
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(report))


def test_empty_table_has_no_conversations(spark):
    assert (
        queries.conversation_digests(create_small_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )

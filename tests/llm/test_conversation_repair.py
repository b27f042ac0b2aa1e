"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from perdure.llm.conversation_repair import repair_conversations
from perdure.llm.edit_paths import CLOSED, NOTHING, EditCosts, find_min_cost_edits
from perdure.llm.queries import conversation_repair_report
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    collect_row_multiset,
    split_words,
)
from tests.rows import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
MAY_BECOME_SOUND = re.compile("s?(ua)*u?")


def detect_faults(messages):
    for index, (role, text) in enumerate(messages):
        if not split_words(text):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if split_words(text)[-1][-1] in ".!?" else "truncated"


def brute_force_repair(messages):
    """Search edit scripts in (cost, audit) order and return the first that produces a valid conversation."""
    faults = list(detect_faults(messages))
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, index, role_initials, repaired = heappop(queue)
        if (
            not MAY_BECOME_SOUND.fullmatch(role_initials)
            or (index, role_initials[-3:]) in visited
        ):
            continue
        visited.add((index, role_initials[-3:]))
        if index == len(messages) and SOUND.fullmatch(role_initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if index < len(messages):
            heappush(queue, (cost + 4, audit + "D", index + 1, role_initials, repaired))
            if faults[index] not in ("blank", "duplicate"):
                (original_role, text), penalty = messages[index], 3 * (
                    faults[index] == "truncated"
                )
                edits.append((penalty, "K", 1, original_role, text))
                edits += [
                    (3 + penalty, "R", 1, role, text) for role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, role, text in edits:
            next_state = (
                role_initials + (role[:1] or "?"),
                (*repaired, f"{role}:{text}"),
            )
            heappush(
                queue,
                (cost + edit_cost, audit + op_code, index + consumed, *next_state),
            )


def build_expected_report(rows, conv_ids):
    for conv_id in conv_ids:
        turns = [
            (turn is not None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        ]
        messages, turn_numbers = [row[2:] for row in sorted(turns)], {
            row[1] for row in turns if row[0]
        }
        faults, (cost, audit, repaired) = Counter(
            detect_faults(messages)
        ), brute_force_repair(messages)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(faults[fault] for fault in ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(messages)
            ),
            *(cost, audit, sha256("\n".join(repaired).encode()).hexdigest()),
        )


def generate_corrupted_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "usher",
        "User",
        "",
        None,
    ]
    for conv_id in range(num_conversations):
        for turn in range(rng.randint(1, max_turns)):
            texts = [
                f"Turn {turn}.",
                f"Why {turn}? \n",
                f"É{turn}!",
                f"Cut {turn}",
                "Again.",
                "",
                " \t",
                None,
            ]
            yield conv_id, rng.choice([turn, turn, turn, 2 * turn, None]), rng.choice(
                roles
            ), rng.choice(texts)


def collect_repair_report(rows, conv_ids, **options):
    extra_columns = (
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMNS, "block", "place", "messages", "shape")
    )
    turns_df = create_df(TURNS_SCHEMA, rows).select("*", *extra_columns).repartition(3)
    report_df = conversation_repair_report(
        turns_df,
        create_df("conv_id bigint", [(conv_id,) for conv_id in conv_ids]),
        **options,
    )
    return collect_row_multiset(report_df, *report_df.columns)


@pytest.mark.parametrize(
    ("shape", "cost", "audit"),
    [
        ("", 0, ""),
        ("snunan", 0, "KKK"),
        ("sn", 4, "D"),
        ("un", 3, "KI"),
        ("ut", 4, "D"),
        ("unun", 3, "KR"),
        ("anun", 6, "IKKI"),
        ("unabun", 7, "KDR"),
        ("ununadan", 7, "KIKDK"),
    ],
)
def test_finds_min_cost_edits_and_breaks_ties_by_audit_string(shape, cost, audit):
    edits = find_min_cost_edits(shape, NOTHING, CLOSED, EditCosts())
    assert (edits["cost"], edits["audit"]) == (cost, audit)


@pytest.mark.independent
def test_repair_respects_configured_edit_costs(spark):
    turns_df = create_df(
        TURNS_SCHEMA,
        [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Anyone?")],
    )
    for costs, expected_messages in (
        (EditCosts(), [("user", "Hi."), ("assistant", "Anyone?")]),
        (
            EditCosts(rerole=9),
            [
                ("user", "Hi."),
                ("assistant", ""),
                ("user", "Anyone?"),
                ("assistant", ""),
            ],
        ),
    ):
        (block,) = repair_conversations(turns_df, costs).collect()
        assert list(map(tuple, block.messages)) == expected_messages and (
            block.gaps,
            block.duplicate,
        ) == (2, 1)


@pytest.mark.independent
@pytest.mark.parametrize("block_turns", [512, 3])
def test_repair_of_corrupted_turns_matches_brute_force_across_block_sizes(
    spark, block_turns
):
    rows = [
        *generate_corrupted_turns(1, 300, 30),
        (None, 0, "user", "Whose?"),
        *[(-1, 0, "user", LONG_TEXT)] * 2,
    ]
    conv_ids = [None, -1, *range(302)]
    assert collect_repair_report(rows, conv_ids, block_turns=block_turns) == Counter(
        build_expected_report(rows, conv_ids)
    )


def test_splits_skewed_conversation(spark, split_groups):
    rng = random.Random(2)
    skewed_rows = [
        (99, turn, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(2_000)}.")
        for turn in range(400)
    ]
    rows = [*generate_corrupted_turns(3, 10, 6), *skewed_rows]
    conv_ids = [99, *range(10)]
    assert collect_repair_report(rows, conv_ids, block_turns=32) == Counter(
        build_expected_report(rows, conv_ids)
    )


@pytest.mark.independent
def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    assert repair_conversations(create_df(TURNS_SCHEMA, [])).count() == 0
    with pytest.raises(ValueError, match="cost something"):
        EditCosts(insert=0)

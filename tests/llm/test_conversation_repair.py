"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from tallyworks.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tallyworks.llm.role_grammar import CLOSED, OPENING, EditCosts, cheapest_repairs
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def make_turns_df(spark, rows):
    turns_df = with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    return turns_df.selectExpr(
        "*", "1 turns", "1 roles", "1 cost", "1 audit", "1 count", "1 gaps"
    ).repartition(3)


def enumerate_repairs(roles, faults, costs):
    """Yield valid repairs by trying every edit on each turn and inserting up to two turns in each gap."""
    insertions = [
        (costs.insert * len(new_roles), "I" * len(new_roles), new_roles)
        for new_roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for role, fault in zip(roles, faults, strict=True):
        penalty = costs.truncated * (fault == "t")
        keep_edits = [
            (penalty, "K", role),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_edits * (fault not in "bd")],
            insertions,
        ]
    for edits in product(*choices):
        edit_costs, ops, repaired_roles = zip(*edits, strict=True)
        if re.fullmatch("(s?(ua)+)?", "".join(repaired_roles)):
            yield sum(edit_costs), "".join(ops), "".join(repaired_roles)


def reference_report(rows):
    """Compute each conversation's expected report and repaired turns by recursing over its turns."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: _reference_repair(sorted(turns))
        for conv_id, turns in conversations.items()
        if conv_id is not None
    }


def _reference_repair(sorted_turns):
    messages = [row[2:] for row in sorted_turns]
    turn_numbers = {turn for is_numbered, turn, _, _ in sorted_turns if is_numbered}
    last_chars = [text.rstrip(" \t\n\v\f\r")[-1:] for _, text in messages]
    faults = [
        (
            "b"
            if not char
            else "d" if messages[i] in messages[:i] else "-" if char in ".!?" else "t"
        )
        for i, char in enumerate(last_chars)
    ]

    @cache
    def find_best_repair(index, prev_role, n_inserted):
        edits = [
            (5, "I", next_role, [(ROLE_NAMES[next_role], "")])
            for next_role in ALLOWED_NEXT_ROLES[prev_role]
            if next_role in ROLE_NAMES and n_inserted < 2
        ]
        if index < len(messages):
            (role, text), penalty = messages[index], 5 * (faults[index] == "t")
            edits.append((2, "D", prev_role, []))
            for next_role in ALLOWED_NEXT_ROLES[prev_role] * (
                faults[index] not in "bd"
            ):
                edits += [(penalty, "K", next_role, [(role, text)])] * (
                    role[:1] == next_role
                )
                edits += [
                    (penalty + 1, "R", next_role, [(ROLE_NAMES.get(next_role), text)])
                ] * (next_role in ROLE_NAMES)
        candidates = (
            [(0, "", [])]
            if index == len(messages) and prev_role in ("", "a")
            else [(10**9, "", [])]
        )
        for edit_cost, op, next_role, added in edits:
            cost, audit, rest = (
                find_best_repair(index, next_role, n_inserted + 1)
                if op == "I"
                else find_best_repair(index + 1, next_role, 0)
            )
            candidates.append((edit_cost + cost, op + audit, added + rest))
        return min(candidates)

    cost, audit, repaired = find_best_repair(0, "", 0)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        from_role[:1] + to_role[:1] not in ("su", "ua", "au")
        for (from_role, _), (to_role, _) in pairwise(messages)
    )
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    ), repaired


def assert_repairs_match_reference(spark, rows, **options):
    turns_df = make_turns_df(spark, rows)
    expected = reference_report(rows)
    repaired_df = repair_conversations(turns_df, **options)
    assert collect_sorted_rows(build_repair_report(turns_df, repaired_df)) == sorted(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, repaired) in expected.items()
        for i, turn in enumerate(repaired)
    ]
    assert collect_sorted_rows(explode_repaired_turns(repaired_df)) == sorted(
        expected_turns
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=2, insert=1, truncated=1)]
)
def test_parser_finds_minimum_cost_repair(costs):
    rng = Random(0)
    for size in [0, 1, 1, 1, *[2] * 30, *[3] * 20]:
        roles = "".join(rng.choices("sua?", k=size))
        faults = "".join(rng.choices("----bdt", k=size))
        assert cheapest_repairs(roles, faults, OPENING, costs)[CLOSED] == min(
            enumerate_repairs(roles, faults, costs)
        )


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello. "),
        ("user", "And th"),
    ]
    turns_df = make_turns_df(
        spark,
        [(7, 2 * i, *turn) for i, turn in enumerate([*messages, ("assistant", " \n")])],
    )
    repaired_df = repair_conversations(turns_df)
    assert collect_sorted_rows(
        build_repair_report(turns_df, repaired_df).drop("repaired_sha256")
    ) == [(7, 5, 1, 1, 1, 3, 7, "KKDRDD")]
    assert collect_sorted_rows(explode_repaired_turns(repaired_df)) == [
        (7, 0, *messages[0]),
        (7, 1, *messages[1]),
        (7, 2, "assistant", "Hello. "),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 1024])
def test_inserts_turns_when_insertion_is_cheapest(spark, turns_per_part):
    turns_df = make_turns_df(
        spark, [(1, 0, "assistant", "Yes."), (1, 1, "user", "Why?")]
    )
    repaired_df = repair_conversations(
        turns_df, EditCosts(rerole=9, delete=9, insert=1), turns_per_part
    )
    expected = [
        (0, "user", ""),
        (1, "assistant", "Yes."),
        (2, "user", "Why?"),
        (3, "assistant", ""),
    ]
    assert (
        collect_sorted_rows(explode_repaired_turns(repaired_df), "turn", "role", "text")
        == expected
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_random_conversations_match_reference_with_and_without_chunking(
    scattered, turns_per_part
):
    rng = Random(turns_per_part)
    roles = [*["user", "assistant"] * 4, "system", "User", "tool", "agent", "", None]

    def make_random_turn(conv_id, size):
        text = rng.choice(
            [None, "", " \t", "Same.", "cut", "é?\r\n", *[f"Turn {rng.random()}."] * 12]
        )
        return (
            conv_id,
            rng.choice([None, *range(-1, 2 * size)]),
            rng.choice(roles),
            text,
        )

    sizes = [200, *(rng.randint(1, 9) for _ in range(80))]
    rows = [
        make_random_turn(conv_id, size)
        for conv_id, size in enumerate(sizes)
        for _ in range(size)
    ]
    assert_repairs_match_reference(
        scattered, rows + rows[::17], turns_per_part=turns_per_part
    )


def test_edge_case_conversations_match_reference(spark):
    rows = [
        (None, 0, "user", "Lost."),
        (1, None, None, None),
        (2, 0, "user", "x" * 3_000_000 + "?"),
    ]
    rows += [
        (2, 1_700_000_000_000, "assistant", "😀!"),
        *[(3, 0, "user", "Again.")] * 5,
    ]
    assert_repairs_match_reference(spark, rows)
    assert_repairs_match_reference(spark, [])

"""Tests for role repair (checked against brute force) and rendering, on synthetic chat turns."""

import random
import re
from itertools import groupby, product

import pytest

from tests.comparing import to_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tillstream.llm.chat_format import ChatTemplate, format_chats
from tillstream.llm.role_repair import (
    ROLES,
    START,
    EditCosts,
    RoleRepairer,
    find_closing_roles,
)

SHORT_TEMPLATE = ChatTemplate("[{role}]", "[end]", "+", reserved=("[end]",))
VALID_ROLE_SEQUENCES = [
    prefix + "ua" * n_pairs for prefix in ("", "s") for n_pairs in range(1, 6)
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def brute_force_min_cost(roles: tuple, costs: EditCosts) -> int:
    """Return the minimum edit cost over all alignments of the turns to a valid role sequence."""

    def generate_alignments(n_turns: int, start: int, n_messages: int):
        if not n_turns:
            yield ()
        for pos in range(start, n_messages) if n_turns else ():
            yield from (
                (pos, *rest)
                for rest in generate_alignments(n_turns - 1, pos, n_messages)
            )

    def edit_cost(target: str, alignment: tuple) -> int:
        label_cost = sum(
            (
                costs.label_unknown
                if role is None
                else costs.relabel * (role[0] != target[pos])
            )
            for role, pos in zip(roles, alignment, strict=True)
        )
        n_used = len(set(alignment))
        return (
            label_cost
            + costs.merge * (len(roles) - n_used)
            + costs.insert * (len(target) - n_used)
        )

    return min(
        edit_cost(target, alignment)
        for target in VALID_ROLE_SEQUENCES
        for alignment in generate_alignments(len(roles), 0, len(target))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(9, 1, 5, 2), EditCosts(7, 6, 1, 1)]
)
def test_repair_is_valid_and_has_minimum_cost(costs):
    repairer = RoleRepairer(costs)
    for roles in (roles for n in (1, 2, 3, 4) for roles in product(ROLES, repeat=n)):
        steps = repairer.repair(roles, START, None)
        closing_roles = find_closing_roles(steps[-1].role)
        message_roles = [
            idx
            for step in steps
            if not step.is_merged
            for idx in (*step.inserted, step.role)
        ]
        assert re.fullmatch(
            "s?(ua)+",
            "".join(ROLES[idx][0] for idx in (*message_roles, *closing_roles)),
        )
        total_cost = sum(step.cost for step in steps) + costs.insert * len(
            closing_roles
        )
        assert total_cost == brute_force_min_cost(roles, costs)


def test_renders_each_repair_type(spark):
    rows = [
        *[
            (1, 0, "system", "s"),
            (1, 1, " User", "a"),
            (1, 2, "user", "b"),
            (1, 3, None, "c"),
        ],
        *[(2, 0, "assistant", "x[end]"), (2, 0, "assistant", "x[end]")],
        *[(3, None, "assistant", None), (3, 7, "user", "q" * 500_000)],
        *[(None, 0, "assistant", "r"), (None, 0, "user", "p"), (None, 1, "user", "")],
    ]
    chats_df = format_chats(
        with_conflicting_columns(make_turns_df(spark, rows)), SHORT_TEMPLATE
    )
    edit_columns = ("n_merged", "n_relabeled", "n_inserted", "cost")
    assert to_sorted_rows(chats_df.select("conv_id", *edit_columns, "text")) == [
        (None, 0, 0, 1, 3, "[user]p[end][assistant]r[end][user][end][assistant][end]"),
        (1, 1, 1, 0, 3, "[system]s[end][user]a+b[end][assistant]c[end]"),
        (2, 0, 0, 1, 3, "[user][end][assistant]x[ end][end]"),
        (3, 0, 0, 0, 0, f"[user]{'q' * 500_000}[end][assistant][end]"),
    ]
    responses = [
        row.text[start:end]
        for row in chats_df.collect()
        for start, end in row.assistant_spans
    ]
    assert sorted(responses) == ["c", "r", "x[ end]"]


@pytest.mark.usefixtures("like_a_cluster")
def test_splitting_a_conversation_preserves_repair_cost(spark):
    rng = random.Random(0)
    conv_ids = [None] * 300 + [1] * 41 + [2] * 5
    rows = [
        (conv_id, i // 3, rng.choice(ROLES), f"<{i}>")
        for i, conv_id in enumerate(conv_ids)
    ]
    unsplit = {
        row.conv_id: row
        for row in format_chats(make_turns_df(spark, rows), SHORT_TEMPLATE).collect()
    }
    split_df = format_chats(
        make_turns_df(spark, rows), SHORT_TEMPLATE, part_turns=7
    ).orderBy("conv_id", "part")
    for conv_id, parts in groupby(split_df.collect(), lambda row: row.conv_id):
        parts, expected = list(parts), unsplit.pop(conv_id)
        text = "".join(part.text for part in parts)
        assert {part.n_turns for part in parts[:-1]} <= {7}
        assert sum(part.cost for part in parts) == expected.cost
        assert re.findall(r"<\d+>", text) == re.findall(r"<\d+>", expected.text)
        assert re.fullmatch("(se)?(ueae)+", "".join(re.findall(r"\[(.)", text)))
    assert not unsplit


def test_handles_empty_input(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()

"""Render conversations for training after a minimum-cost repair of their role sequences.

The repair is optimal for conversations of any length. Those with more than ``part_turns`` turns are
split into parts. Each part yields a small matrix of repair costs between every pair of automaton
states. These matrices determine the states at the part boundaries, so the parts can then be
repaired and rendered in parallel.

Turns are ordered by ``turn`` (nulls last), then by role and text. Rows are deduplicated on all four
columns, and all rows with a null ``conv_id`` form one conversation. Roles are trimmed and matched
case-insensitively; a null or unknown role is inferred by the repair. Null text is treated as empty.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
)

from tillstream.llm.role_repair import (
    ASSISTANT,
    ROLES,
    START,
    EditCosts,
    RoleRepairer,
    RepairStep,
    find_closing_roles,
)
from tillstream.operators.joins import LookupTable, find_hot_keys
from tillstream.workspace import materialize

_RENDERED_SCHEMA = """n_turns long, n_merged long, n_relabeled long, n_inserted long, cost long,
    roles array<string>, text string, assistant_spans array<struct<start: long, end: long>>"""
_RENDERED_ARROW_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("n_turns", "n_merged", "n_relabeled", "n_inserted", "cost"), pa.int64()
        ),
        "roles": pa.list_(pa.string()),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML.

    A ``reserved`` token inside a turn is escaped by inserting a space after its first character,
    so that the text cannot inject message delimiters.
    """

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        pattern = "|".join(map(re.escape, self.reserved))
        return (
            re.sub(pattern, lambda m: f"{m[0][0]} {m[0][1:]}", text)
            if pattern
            else text
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
    part_turns: int = 4096,
) -> DataFrame:
    """Repair and render conversations, returning one row per ``conv_id`` and ``part``.

    Concatenating ``text`` in ``part`` order gives the full conversation. Each row also has its edit
    counts and ``cost``, the ``roles`` of the messages that start in it, and ``assistant_spans``:
    the character offsets of the assistant turns within its ``text``.
    """
    repairer = RoleRepairer(costs)

    @arrow_udf(_RENDERED_SCHEMA)
    def render_udf(
        parts: pa.Array, entry_states: pa.Array, goal_states: pa.Array
    ) -> pa.Array:
        def iter_rows() -> Iterator[dict]:
            for part, entry_state, goal_state in zip(
                parts, entry_states, goal_states, strict=True
            ):
                part, entry_state, goal_state = (
                    part.as_py(),
                    entry_state.as_py(),
                    goal_state.as_py(),
                )
                steps = repairer.repair(
                    [turn["role"] for turn in part], entry_state, goal_state
                )
                closing_roles = (
                    find_closing_roles(steps[-1].role) if goal_state is None else None
                )
                yield _summarize_edits(
                    part, steps, closing_roles or (), costs
                ) | _render_part(part, steps, entry_state, closing_roles, template)

        return pa.array(iter_rows(), _RENDERED_ARROW_TYPE)

    parts_df = _split_into_parts(
        turns_df.select("conv_id", _sortable_turn().alias("turn")), repairer, part_turns
    )
    return parts_df.select(
        "conv_id", "part", inline(array(render_udf("turns", "entry", "goal")))
    )


def _sortable_turn() -> Column:
    role = lower(trim("role"))
    return struct(
        col("turn").isNull().alias("is_unnumbered"),
        col("turn").alias("number"),
        array_position(lit(list(ROLES[1:])), role).alias("role_order"),
        when(role.isin(*ROLES[1:]), role).alias("role"),
        col("role").alias("given_role"),
        "text",
    )


def _split_into_parts(
    turns_df: DataFrame, repairer: RoleRepairer, part_turns: int
) -> DataFrame:
    """Return each part's ``turns``, ``entry`` state and ``goal`` state (null for the last part)."""
    hot_keys = find_hot_keys(part_turns, turns_df, "conv_id")
    short_convs_df = hot_keys.join(turns_df, "left_anti") if hot_keys else turns_df
    parts_df = short_convs_df.groupBy("conv_id").agg(
        lit(0).cast("long").alias("part"),
        sort_array(collect_set("turn")).alias("turns"),
        lit(START).alias("entry"),
        lit(None).cast("int").alias("goal"),
    )
    if hot_keys is None:
        return parts_df
    split_df = _cut(hot_keys.join(turns_df, "left_semi").distinct(), part_turns)
    return parts_df.unionByName(
        LookupTable(
            _compute_boundary_states(split_df, repairer), "conv_id", "part"
        ).join(split_df)
    )


def _cut(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Number the turns with a distributed sort and group them into parts of ``part_turns``."""
    sorted_df = materialize(
        turns_df.orderBy("conv_id", "turn").withColumns(
            {"task": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats_df = sorted_df.groupBy("conv_id", "task").agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task")) - col(
        "n"
    )
    offsets_df = partition_stats_df.select(
        "conv_id", "task", (n_preceding - col("first")).alias("shift")
    )
    part_index = floor((col("place") + col("shift")) / part_turns).alias("part")
    by_part = (
        LookupTable(offsets_df, "conv_id", "task")
        .join(sorted_df)
        .groupBy("conv_id", part_index)
    )
    return materialize(by_part.agg(sort_array(collect_list("turn")).alias("turns")))


def _compute_boundary_states(parts_df: DataFrame, repairer: RoleRepairer) -> DataFrame:
    @arrow_udf("array<array<double>>")
    def cost_matrix_udf(roles: pa.Array) -> pa.Array:
        matrices = [repairer.costs_between(part_roles.as_py()) for part_roles in roles]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    @arrow_udf("array<int>")
    def entry_states_udf(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [repairer.entries(conv_costs.as_py()) for conv_costs in matrices],
            pa.list_(pa.int32()),
        )

    summary = struct("part", cost_matrix_udf("turns.role").alias("costs")).alias(
        "summary"
    )
    return (
        parts_df.select("conv_id", summary)
        .groupBy("conv_id")
        .agg(sort_array(collect_list("summary")).alias("summaries"))
        .select("conv_id", entry_states_udf("summaries.costs").alias("entries"))
        .select("*", posexplode("entries").alias("part", "entry"))
        .select(
            "conv_id", "part", "entry", get("entries", col("part") + 1).alias("goal")
        )
    )


def _summarize_edits(
    turns: Sequence[dict],
    steps: Sequence[RepairStep],
    closing_roles: tuple,
    costs: EditCosts,
) -> dict:
    turn_steps = zip(turns, steps, strict=True)
    return {
        "n_turns": len(turns),
        "n_merged": sum(step.is_merged for step in steps),
        "n_relabeled": sum(
            turn["role"] != ROLES[step.role] for turn, step in turn_steps
        ),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(closing_roles),
        "cost": sum(step.cost for step in steps) + costs.insert * len(closing_roles),
    }


def _render_part(
    turns: Sequence[dict],
    steps: Sequence[RepairStep],
    entry_state: int,
    closing_roles: tuple | None,
    template: ChatTemplate,
) -> dict:
    """Render a part, leaving its last message open for the next if ``closing_roles`` is None."""
    fragments, roles, assistant_spans, offset = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal offset
        fragments.append(fragment)
        offset += len(fragment)

    def open_messages(*states: int) -> None:
        for state in states:
            if roles or entry_state != START:
                write(template.ending)
            write(template.opening.replace("{role}", ROLES[state]))
            roles.append(ROLES[state])

    for turn, step in zip(turns, steps, strict=True):
        text = template.defused(turn["text"] or "")
        if step.is_merged:
            write(template.between_merged if text else "")
        else:
            open_messages(*step.inserted, step.role)
        if step.role == ASSISTANT and text:
            assistant_spans.append((offset, offset + len(text)))
        write(text)
    if closing_roles is not None:
        open_messages(*closing_roles)
        write(template.ending)
    return {
        "roles": roles,
        "text": "".join(fragments),
        "assistant_spans": assistant_spans,
    }

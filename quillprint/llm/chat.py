"""Minimum-cost repair of conversation roles, and chat template rendering for training.

Short conversations are repaired in a single pass. Longer ones are split into parts, each summarized
by a cost matrix. A tree reduction of min-plus matrix products finds the states of the globally
optimal repair at the part boundaries, and each part is then repaired between its two boundary
states. No task holds more than one part's worth of turns or matrices.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quillprint.errors import InputError
from quillprint.llm.batches import set_default_arrow_batch_size
from quillprint.llm.documents import VALID_TEXT
from quillprint.llm.turns import (
    END,
    START,
    RoleAutomaton,
    min_plus_product,
    find_min_cost_path,
)
from quillprint.operators.skew import look_up, with_sorted_position
from quillprint.session import store

TURNS_PER_PART = 256

_MATRIX_TYPE = "array<array<double>>"
_REPAIRED_SCHEMA = """struct<
    messages: array<struct<role: string, text: string>>, continues: boolean, rendered: string,
    n_turns: long, n_merged: long, n_relabelled: long, n_inserted: long, cost: long>"""
_SINGLE_PART_COLUMNS = ("0L AS part", "1L AS n_parts", "true AS ends")
_SORTED_TURNS_AGG = "sort_array(collect_set((unnumbered, turn, role, text))) AS turns"


@dataclass(frozen=True)
class ChatTemplate:
    """The format for rendering messages. Any ``reserved`` token in a text is escaped by inserting
    a space, so that message content cannot inject a turn."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        """Escape reserved tokens by inserting a space after their first character."""
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_chats(
    conversations: DataFrame,
    automaton: RoleAutomaton = RoleAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair (``conv_id``, ``turn``, ``role``, ``text``) rows into valid chats and render them.

    Turns are merged or relabelled, or empty turns are inserted, at minimum total cost. No turn is
    dropped. Returns one row per ``conv_id`` and ``part`` of up to ``part_turns`` turns, with the
    ``messages``, their ``rendered`` text, turn and edit counts, and the ``cost``. Concatenating the
    rendered text of all ``n_parts`` parts gives the full conversation. ``continues`` is true if a
    part's first message is merged into the previous part's last message. Texts are never truncated.

    Rows with a null id form one conversation. Null turn numbers sort last, and ties are broken by
    role and text. Null and unknown roles are assigned the best-fitting role, and null text is
    treated as empty. Rows are deduplicated. Ties between equal-cost repairs are broken by the
    automaton's state order. Other columns are ignored, and empty input yields empty output.
    """
    if part_turns < 2:
        raise InputError("A part must hold at least two turns.")
    set_default_arrow_batch_size(conversations.sparkSession)
    turns_df = conversations.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "CAST(role AS string) AS role",
        f"{VALID_TEXT} AS text",
    )
    turn_counts = turns_df.groupBy("conversation").count()
    long_chat_keys = store(
        turn_counts.where(col("count") > part_turns).drop("count"), "long-chats"
    )

    def filter_turns(how: str) -> DataFrame:
        return look_up(turns_df, long_chat_keys, ["conversation"], "turn, text", how)

    short_chats = (
        filter_turns("left_anti").groupBy("conversation").agg(expr(_SORTED_TURNS_AGG))
    )
    parts = _with_start_and_end_states(
        short_chats.selectExpr("*", *_SINGLE_PART_COLUMNS), automaton
    )
    if not long_chat_keys.isEmpty():
        parts = parts.unionByName(
            _split_conversations(
                filter_turns("left_semi").distinct(), automaton, part_turns
            )
        )

    def repair_part(turns: list[dict], ends: bool, first: int, last: int) -> dict:
        return _repair_turns(
            turns,
            _recognise_roles(turns, ends, automaton),
            (first, last),
            automaton,
            template,
        )

    repaired_col = _apply_arrow_udf(
        repair_part, _REPAIRED_SCHEMA, "turns", "ends", "first", "last"
    )
    return parts.withColumn("repaired", repaired_col).select(
        "conversation.conv_id", "part", "n_parts", "repaired.*"
    )


def _split_conversations(
    turns_df: DataFrame, automaton: RoleAutomaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts and attach each part's start and end state."""
    numbered_df = with_sorted_position(
        turns_df, "conversation", ["unnumbered", "turn", "role", "text"]
    )
    part_col = expr(f"position DIV {part_turns:d} AS part")
    parts = store(
        numbered_df.groupBy("conversation", part_col).agg(expr(_SORTED_TURNS_AGG)),
        "chat-parts",
    )
    final_parts = store(
        parts.groupBy("conversation").agg(F.max("part").alias("final")), "final-parts"
    )
    parts = look_up(parts, final_parts, ["conversation"], "part").selectExpr(
        "conversation", "part", "turns", "final + 1 AS n_parts", "part = final AS ends"
    )

    def compute_cost_matrix(turns: list[dict], ends: bool) -> list:
        return min_plus_product(
            [automaton.costs[role] for role in _recognise_roles(turns, ends, automaton)]
        ).tolist()

    costs_col = _apply_arrow_udf(
        compute_cost_matrix, _MATRIX_TYPE, "turns", "ends"
    ).alias("costs")
    boundary_states = _resolve_boundary_states(
        parts.select("conversation", "part", costs_col), automaton, part_turns
    )
    return parts.join(boundary_states, ["conversation", "part"])


def _resolve_boundary_states(
    parts: DataFrame, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Find each part's ``first`` and ``last`` state, recursing on groups of ``fan_in`` parts."""
    grouped_df = parts.groupBy("conversation", expr(f"part DIV {fan_in:d} AS run")).agg(
        expr("sort_array(collect_list((part, costs))).costs AS matrices")
    )
    groups = store(grouped_df.withColumnRenamed("run", "part"), "chat-costs")
    if groups.where("part > 0").isEmpty():
        groups = _with_start_and_end_states(groups, automaton)
    else:
        costs_col = _apply_arrow_udf(
            lambda matrices: min_plus_product(np.array(matrices)).tolist(),
            _MATRIX_TYPE,
            "matrices",
        )
        group_costs = groups.select("conversation", "part", costs_col.alias("costs"))
        groups = groups.join(
            _resolve_boundary_states(group_costs, automaton, fan_in),
            ["conversation", "part"],
        )

    def find_state_pairs(matrices: list, first: int, last: int) -> list:
        return list(pairwise(find_min_cost_path(np.array(matrices), first, last)))

    states_col = _apply_arrow_udf(
        find_state_pairs,
        "array<struct<first: int, last: int>>",
        "matrices",
        "first",
        "last",
    )
    return (
        groups.select("conversation", "part", states_col.alias("states"))
        .selectExpr("conversation", "part", "posexplode(states) AS (place, cut)")
        .selectExpr("conversation", f"part * {fan_in:d} + place AS part", "cut.*")
    )


def _with_start_and_end_states(parts: DataFrame, automaton: RoleAutomaton) -> DataFrame:
    first, last = (lit(automaton.states.index(state)) for state in (START, END))
    return parts.withColumns({"first": first, "last": last})


def _apply_arrow_udf(func, return_type: str, *columns: str) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, passing the columns as keyword arguments."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(**row.as_py()) for row in batch], arrow_type)

    return apply(struct(*columns))


def _recognise_roles(
    turns: list[dict], is_last_part: bool, automaton: RoleAutomaton
) -> list[str | None]:
    return [automaton.recognise(turn["role"]) for turn in turns] + [END] * is_last_part


def _repair_turns(
    turns: list[dict],
    roles: list,
    boundary_states: tuple,
    automaton: RoleAutomaton,
    template: ChatTemplate,
) -> dict:
    path = find_min_cost_path(
        [automaton.costs[role] for role in roles], *boundary_states
    )
    edits = [
        automaton.edits[role][source][target]
        for role, (source, target) in zip(roles, pairwise(path))
    ]
    messages = []
    for edit, turn in zip(edits, [*turns, None]):
        messages += [(role, []) for role in edit.inserted]
        if edit.merged and messages:
            messages[-1][1].append(turn["text"])
        elif turn:
            messages.append((edit.role, [turn["text"]]))
    messages = [(role, template.joint.join(texts)) for role, texts in messages]

    # Defer each closing token to the next message's prefix, since the next part may append text.
    prefixes = [
        template.closing + template.opening.format(role=role) for role, _ in messages
    ]
    if edits[0].merged:
        prefixes[0] = template.joint
    elif automaton.states[path[0]] == START:
        prefixes[0] = prefixes[0].removeprefix(template.closing)
    rendered_messages = [
        prefix + template.escape(text) for prefix, (_, text) in zip(prefixes, messages)
    ]
    return {
        "messages": messages,
        "continues": edits[0].merged,
        "rendered": "".join(rendered_messages)
        + (template.closing if roles[-1] == END else ""),
        "n_turns": len(turns),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(edit.relabelled for edit in edits),
        "n_inserted": sum(len(edit.inserted) for edit in edits),
        "cost": sum(edit.cost for edit in edits),
    }

"""Tests for chat role repair against a brute-force search. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

from quillprint.llm import queries
from quillprint.llm.chat import ChatTemplate, format_chats
from quillprint.llm.turns import END, ALLOWED_TRANSITIONS, START, RoleAutomaton
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import sample, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("[{role} ", "]", "+")


def make_turns_df(*conversations):
    rows = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    return table(rows, TURNS_SCHEMA)


def is_valid_role_sequence(roles):
    return all(
        role in ALLOWED_TRANSITIONS[prev]
        for prev, role in pairwise([START, *roles, END])
    )


def least_cost(roles, state=START, insertions=0, prices=RoleAutomaton()):
    """Return the minimum repair cost by brute force.

    Tries every merge and relabelling, and up to two consecutive inserted empty messages.
    """
    costs = [0 if not roles and END in ALLOWED_TRANSITIONS[state] else float("inf")]
    for next_role in (
        set(ALLOWED_TRANSITIONS[state]) & set(prices.speakers) if insertions < 2 else ()
    ):
        costs.append(prices.insert + least_cost(roles, next_role, insertions + 1))
    for next_role in {roles[0], *prices.speakers} if roles else ():
        if next_role == state or next_role in ALLOWED_TRANSITIONS[state]:
            label_cost = (next_role != roles[0]) * (
                prices.relabel if roles[0] else prices.label
            )
            costs.append(
                label_cost
                + (next_role == state) * prices.merge
                + least_cost(roles[1:], next_role)
            )
    return min(costs)


def test_short_conversations_get_valid_minimum_cost_repair(spark):
    roles = ["system", "user", "assistant", "tool", None]
    conversations = [
        turns for length in (1, 2, 3, 4) for turns in product(roles, repeat=length)
    ]
    repaired = collect_sorted_rows(
        format_chats(make_turns_df(*conversations)), "conv_id", "cost", "messages"
    )
    assert [cost for _, cost, _ in repaired] == list(map(least_cost, conversations))
    for (_, _, messages), turns in zip(repaired, conversations):
        assert is_valid_role_sequence(message.role for message in messages)
        assert " ".join(m.text for m in messages).split() == list(
            map(str, range(len(turns)))
        )


def test_merge_relabel_and_insert_repairs(spark):
    turns_df = make_turns_df(
        ["System", " human", "gpt"],
        ["user", "user", "assistant"],
        ["user", "user", "user", "assistant"],
        ["system", "user"],
        ["user", "narrator"],
    )
    columns = ("conv_id", "rendered", "n_merged", "n_relabelled", "n_inserted")
    assert collect_sorted_rows(
        format_chats(turns_df, template=COMPACT_TEMPLATE), *columns
    ) == [
        (0, "[system 0][user 1][assistant 2]", 0, 0, 0),
        (1, "[user 0+1][assistant 2]", 1, 0, 0),
        (2, "[user 0][assistant 1][user 2][assistant 3]", 0, 1, 0),
        (3, "[system 0][user 1][assistant ]", 0, 0, 1),
        (4, "[user 0][assistant 1]", 0, 1, 0),
    ]


def test_splitting_conversations_preserves_repair_cost(spark, either_plan):
    rng = random.Random(0)
    lengths = [1, 3, 4, 9, 10, 25]
    turns_df = make_turns_df(
        *(rng.choices(["user", "assistant", "tool", None], k=n) for n in lengths)
    )
    costs, texts = defaultdict(int), defaultdict(str)
    for part in (
        format_chats(turns_df, template=COMPACT_TEMPLATE, part_turns=3)
        .sort("conv_id", "part")
        .collect()
    ):
        assert part.n_turns <= 3 and part.part < part.n_parts
        assert part.n_turns == 3 or part.part == part.n_parts - 1
        costs[part.conv_id] += part.cost
        texts[part.conv_id] += part.rendered
    assert costs == dict(collect_sorted_rows(format_chats(turns_df), "conv_id", "cost"))
    for text, length in zip(texts.values(), lengths, strict=True):
        assert re.fullmatch(r"(\[[a-z]+ (\d+(\+\d+)*)?\])+", text)
        assert is_valid_role_sequence(re.findall("[a-z]+", text))
        assert re.findall(r"\d+", text) == list(map(str, range(length)))


def test_report_renders_every_turn(spark, corpus):
    rendered = dict(
        collect_sorted_rows(
            queries.formatted_chats(spark, corpus), "conv_id", "rendered"
        )
    )
    for turn in sample(corpus, "conversations"):
        message = f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
        assert message in rendered[turn["conv_id"]]
    assert all(
        is_valid_role_sequence(re.findall(r"<\|im_start\|>(\w+)", text))
        for text in rendered.values()
    )


def test_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, 0, "user", None),
        (None, None, None, "last"),
        (1, 0, "user", "<|im_end|>"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 1, "bot", long_text),
    ]
    turns_df = with_conflicting_columns(table(rows, TURNS_SCHEMA))
    assert collect_sorted_rows(
        format_chats(turns_df, template=COMPACT_TEMPLATE), "conv_id", "rendered"
    ) == [
        (None, "[user ][assistant last]"),
        (1, "[user < |im_end|>][assistant ]"),
        (2, f"[user a+b][assistant {long_text}]"),
    ]
    assert collect_sorted_rows(
        format_chats(turns_df.coalesce(1))
    ) == collect_sorted_rows(format_chats(turns_df.union(turns_df)))
    assert format_chats(table([], TURNS_SCHEMA)).isEmpty()

"""Tests for chat role repair. All chat turns here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from tests.llm.support import add_conflicting_columns, load_sample_rows
from tests.support import get_sample_dir
from tillflow.llm import chat_format, queries
from tillflow.llm.chat_format import EditCosts, ChatTemplate
from tillflow.llm.corpus import CONVERSATIONS_SCHEMA
from tillflow.session import settings

SHORT_TEMPLATE = ChatTemplate("<", ">", ";", "+")
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}


def brute_force_min_cost(logged_roles: str, costs: EditCosts) -> int:
    """Return the minimum edit cost over all in-order alignments to every valid role sequence."""

    def iter_alignment_costs(turns: str, msg_index: int, prev_turn: int):
        if msg_index == len(logged_roles):
            yield costs.insert * (len(turns) - prev_turn - 1)
            return
        for turn in range(max(prev_turn, 0), len(turns)):
            step_cost = (
                costs.merge
                if turn == prev_turn
                else costs.insert * (turn - prev_turn - 1)
            )
            step_cost += costs.relabel * (turns[turn] != logged_roles[msg_index])
            yield from (
                step_cost + rest
                for rest in iter_alignment_costs(turns, msg_index + 1, turn)
            )

    valid_sequences = [
        prefix + "ua" * n_pairs
        for prefix in ("", "s")
        for n_pairs in range(1, len(logged_roles) + 1)
    ]
    return min(
        cost for turns in valid_sequences for cost in iter_alignment_costs(turns, 0, -1)
    )


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(5, 1, 4), EditCosts(4, 5, 1)])
def test_repair_has_minimum_edit_cost(costs):
    for logged_roles in (
        "".join(codes) for size in range(1, 5) for codes in product(ROLES, repeat=size)
    ):
        edits = chat_format.cheapest_repair(
            tuple(map(ROLES.get, logged_roles)), "start", "end", costs
        )
        turns = [
            role
            for e in edits
            for role in (*e.inserted, not e.merged and e.exit)
            if role
        ]
        assert re.fullmatch("s?(ua)+e", "".join(role[0] for role in turns))
        assert sum(edit.cost for edit in edits) == brute_force_min_cost(
            logged_roles, costs
        )


def collect_formatted_chats(
    spark, rows: list[tuple], costs: EditCosts = EditCosts()
) -> dict:
    """Return each conversation's text, merge/relabel/insert counts and cost across all parts."""
    messages_df = add_conflicting_columns(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA)
    )
    parts_by_conv = defaultdict(list)
    for part in (
        chat_format.format_chats(messages_df, costs, SHORT_TEMPLATE)
        .orderBy("part")
        .collect()
    ):
        parts_by_conv[part.conv_id].append(part)
    metrics = ("n_merged", "n_relabelled", "n_inserted", "cost")
    return {
        conv_id: (
            "".join(p.rendered for p in parts),
            *(sum(p[m] for p in parts) for m in metrics),
        )
        for conv_id, parts in parts_by_conv.items()
    }


def test_formats_edge_case_conversations(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, 9, "assistant", "c"), (1, 0, "system", "a"), (1, 4, " Human", "b")],
        *[(2, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "bot", None)],
        *[(3, 0, "assistant", "")],
        *[(4, None, None, "a"), (4, 0, "narrator", "b")],
        *[(5, 0, "user", "z"), (5, 0, "user", "y"), (5, 1, "system", "x")],
        *[(6, 0, "system", long_text)],
        *[(None, 0, "user", "a")],
    ]
    assert collect_formatted_chats(spark, rows) == {
        1: ("<system>a;<user>b;<assistant>c;", 0, 0, 0, 0),
        2: ("<user>a+a;<assistant>;", 1, 0, 0, 1),
        3: ("<user>;<assistant>;", 0, 0, 1, 2),
        4: ("<user>a;<assistant>b;", 0, 2, 0, 6),
        5: ("<user>y+z;<assistant>x;", 1, 1, 0, 4),
        6: (f"<system>{long_text};<user>;<assistant>;", 0, 0, 2, 4),
        None: ("<user>a;<assistant>;", 0, 0, 1, 2),
    }
    assert collect_formatted_chats(spark, []) == {}


def test_splitting_long_conversations_preserves_output(spark):
    rng = random.Random(4)
    equal_costs = EditCosts(2, 2, 2)
    sizes = {None: 40, 1: 300, 2: 7, 3: 14, 4: 8}
    roles = list(ROLES.values())
    rows = [
        (c, t // 2, rng.choice(roles), f"{t % 3}")
        for c in sizes
        for t in range(sizes[c])
    ]
    expected = collect_formatted_chats(spark, rows, equal_costs)
    with settings(spark, {chat_format.MAX_PART_MESSAGES.key: 7}):
        assert collect_formatted_chats(spark, rows, equal_costs) == expected


def test_query_renders_all_sample_messages_with_valid_role_order(spark):
    result_df = queries.repaired_chats(spark, get_sample_dir("sf0.01"))
    chats = {row.conv_id: row for row in result_df.collect()}
    messages = load_sample_rows("conversations", "conv_id", "text")
    assert all(text in chats[conv_id].rendered for conv_id, text in messages)
    assert sum(chat.n_messages for chat in chats.values()) == len(messages)
    for chat in chats.values():
        assert re.findall(r"<\|im_start\|>(\w+)\n", chat.rendered) == chat.roles
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role in chat.roles))

"""Chat formatting with minimum-cost role repair.

A valid conversation is an optional system turn followed by pairs of user and assistant turns.
Dynamic programming over that state machine finds the cheapest merges, relabellings and insertions
of empty turns that make a logged conversation valid. No message is dropped or reordered.

Only the roles are sent to Python workers; the text is rendered with built-in Spark functions.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tillflow.llm.batches import prepare_workers
from tillflow.llm.text import text_or_empty
from tillflow.operators.ordered import scan_large_groups, running_sum
from tillflow.operators.skew import split_hot_groups
from tillflow.session import SizeLimit
from tillflow.workspace import materialize

# Maximum number of messages repaired and rendered together in one output row.
MAX_PART_MESSAGES = SizeLimit("spark.tillflow.llm.maxPartMessages", 1_000)

# The state machine tracks the role of the current turn.
START, SYSTEM, USER, ASSISTANT, END = STATES = (
    "start",
    "system",
    "user",
    "assistant",
    "end",
)
ROLE_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Lowercase role names used in logs.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "model"),
}

_TRANSITIONS_TYPE = "array<struct<entry string, exit string, cost long, inserted array<string>, merged boolean>>"
_TRANSITIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.string(),
            "exit": pa.string(),
            "cost": pa.int64(),
            "inserted": pa.list_(pa.string()),
            "merged": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Merging a message into a turn of another role also incurs `relabel`."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. `joiner` separates merged messages."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    joiner: str = "\n\n"


class Transition(NamedTuple):
    """A state transition that adds empty `inserted` turns, then consumes a message as role `exit`.

    It can also end the conversation, or represent the minimum-cost path through many messages.
    """

    entry: str
    exit: str
    cost: int
    inserted: tuple[str, ...] = ()
    merged: bool = False


# The candidate transitions at one position, in order of preference.
Step = Sequence[Transition]


def format_chats(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Repair and render each conversation. Reads `conv_id`, `turn`, `role` and `text`.

    Messages are ordered by turn, then role and text, nulls first; duplicates are kept. Rows with a
    null `conv_id` form one conversation. A null or unknown role is always relabelled. Ties between
    repairs are broken by the cheaper edit at the first position where they differ. Null text is
    treated as empty, long text is not truncated, other columns are ignored, and empty input
    produces an empty result.

    Returns one row per part of up to `MAX_PART_MESSAGES` messages: `conv_id`, `part` (zero-based),
    `n_messages`, `n_merged`, `n_relabelled`, `n_inserted`, `cost`, `roles` (of the turns that start
    in the part) and `rendered`. Concatenating the parts in order gives the full conversation, whose
    repair is globally optimal.
    """
    spark = messages.sparkSession
    prepare_workers(spark)
    df = messages.select(
        "conv_id", "turn", _normalize_role().alias("role"), text_or_empty()
    )
    df = df.toDF("conv_id", "turn", "role", "text")
    short_chats, long_chats = split_hot_groups(df, ["conv_id"], MAX_PART_MESSAGES)
    parts = _group_messages(short_chats.withColumn("part", lit(0).cast("long")))
    parts = parts.withColumns({"entry": lit(START), "exit": lit(END)})
    if long_chats is not None:
        parts = parts.unionByName(_split_long_conversations(long_chats, costs))

    @arrow_udf(_TRANSITIONS_TYPE)
    def repair(roles: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        rows = zip(
            map(tuple, roles.to_pylist()), entries.to_pylist(), exits.to_pylist()
        )
        return pa.array(
            [cheapest_repair(*row, costs) for row in rows], _TRANSITIONS_ARROW_TYPE
        )

    def get_new_turn_roles(transition: Column) -> Column:
        message_role = when(~transition["merged"], nullif(transition["exit"], lit(END)))
        return array_compact(array_append(transition["inserted"], message_role))

    transitions = col("moves")
    logged_roles = col("messages.role")
    relabelled = F.filter(
        logged_roles, lambda role, i: ~role.eqNullSafe(transitions[i]["exit"])
    )
    return parts.withColumn("moves", repair(logged_roles, "entry", "exit")).select(
        "conv_id",
        "part",
        size("messages").alias("n_messages"),
        size(array_remove("moves.merged", False)).alias("n_merged"),
        size(relabelled).alias("n_relabelled"),
        size(flatten("moves.inserted")).alias("n_inserted"),
        aggregate("moves.cost", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "cost"
        ),
        flatten(transform(transitions, get_new_turn_roles)).alias("roles"),
        _render(transitions, col("messages.text"), template).alias("rendered"),
    )


@lru_cache(maxsize=1024)
def cheapest_repair(
    roles: tuple[str | None, ...], entry: str, exit: str, costs: EditCosts
) -> list[Transition]:
    """Return the cheapest transitions from `entry`: one per role, plus one if `exit` is END."""
    steps = _build_steps(roles, exit == END, costs)
    return [
        step[choice]
        for step, choice in zip(steps, _find_min_cost_paths(steps, exit)[entry])
    ]


def _find_min_cost_paths(steps: Sequence[Step], exit: str) -> dict[str, list[int]]:
    """Map each state that can reach `exit` to the index of the optimal transition at each step."""
    choices_by_step: list[dict[str, int]] = []
    cost_to_go = {exit: 0}
    for step in reversed(steps):
        next_cost_to_go, cost_to_go, choices = cost_to_go, {}, {}
        for choice, transition in enumerate(step):
            cost = transition.cost + next_cost_to_go.get(transition.exit, math.inf)
            if cost < cost_to_go.get(transition.entry, math.inf):
                cost_to_go[transition.entry], choices[transition.entry] = cost, choice
        choices_by_step.append(choices)

    def reconstruct_path(state: str) -> Iterator[int]:
        for step, choices in zip(steps, reversed(choices_by_step)):
            yield choices[state]
            state = step[choices[state]].exit

    return {entry: list(reconstruct_path(entry)) for entry in cost_to_go}


def _compose_steps(steps: Sequence[Step]) -> Step:
    """Compose the steps into one minimum-cost transition per state pair, in order of preference."""
    candidates = sorted(
        (
            path,
            Transition(
                entry, exit, sum(step[choice].cost for step, choice in zip(steps, path))
            ),
        )
        for exit in STATES
        for entry, path in _find_min_cost_paths(steps, exit).items()
    )
    return [transition for _, transition in candidates]


def _build_steps(
    roles: Sequence[str | None], is_last: bool, costs: EditCosts
) -> list[Step]:
    missing_turns = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
    end_step = [
        Transition(role, END, costs.insert * len(inserted), inserted)
        for role, inserted in missing_turns.items()
    ]
    return [_build_message_step(role, costs) for role in roles] + [end_step] * is_last


@lru_cache(maxsize=64)
def _build_message_step(logged: str | None, costs: EditCosts) -> Step:
    """List a message's candidate transitions. A second inserted turn would reach no new state."""
    transitions = [
        Transition(role, role, costs.merge, merged=True) for role in ROLE_ALIASES
    ]
    for state, roles in ROLE_TRANSITIONS.items():
        for role in roles:
            transitions.append(Transition(state, role, 0))
            transitions += [
                Transition(state, next_role, costs.insert, (role,))
                for next_role in ROLE_TRANSITIONS[role]
            ]
    candidates = [
        t._replace(cost=t.cost + costs.relabel * (t.exit != logged))
        for t in transitions
    ]
    return sorted(candidates, key=lambda t: (t.cost, len(t.inserted), t.merged))


def _split_long_conversations(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Split conversations into parts, each with its entry and exit state in the optimal repair."""

    @arrow_udf(_TRANSITIONS_TYPE)
    def compose_part(roles: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        rows = zip(roles.to_pylist(), is_last_flags.to_pylist())
        return pa.array(
            [_compose_steps(_build_steps(*row, costs)) for row in rows],
            _TRANSITIONS_ARROW_TYPE,
        )

    part_size = MAX_PART_MESSAGES.value(df.sparkSession)
    numbered = scan_large_groups(
        df, ["conv_id"], ["turn", "role", "text"], number=running_sum(lit(1))
    )
    parts = _group_messages(
        numbered.withColumn("part", expr(f"(number - 1) div {part_size}")), "group_rows"
    )
    # Wrap the ID in a struct to make the join key null-safe.
    parts = parts.withColumn("key", struct("conv_id"))
    is_last = (col("part") + 1) * part_size >= col("group_rows")
    steps = parts.select(
        "key", "part", compose_part("messages.role", is_last).alias("step")
    )
    parts_with_states = parts.join(
        _resolve_boundary_states(steps, max(part_size, 2)), ["key", "part"]
    )
    return parts_with_states.select("conv_id", "part", "messages", "entry", "exit")


def _resolve_boundary_states(steps: DataFrame, chunk_size: int) -> DataFrame:
    """Find each `part`'s `entry` and `exit` on the minimum-cost path through its `key`'s steps.

    Chunks of `chunk_size` steps are composed in a tree reduction until one chunk remains. The
    states are then propagated back down, so no task ever holds more than one chunk.
    """

    def decode_chunks(chunks: pa.Array) -> list[list[Step]]:
        return [
            [[Transition(**fields) for fields in step] for step in chunk]
            for chunk in chunks.to_pylist()
        ]

    @arrow_udf(_TRANSITIONS_TYPE)
    def compose_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(_compose_steps, decode_chunks(chunks)), _TRANSITIONS_ARROW_TYPE
        )

    @arrow_udf(_TRANSITIONS_TYPE)
    def select_transitions(
        chunks: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        selected = [
            [
                step[choice]
                for step, choice in zip(chunk, _find_min_cost_paths(chunk, exit)[entry])
            ]
            for chunk, entry, exit in zip(
                decode_chunks(chunks), entries.to_pylist(), exits.to_pylist()
            )
        ]
        return pa.array(selected, _TRANSITIONS_ARROW_TYPE)

    sorted_steps = sort_array(collect_list(struct("part", "step")))["step"]
    chunks = steps.groupBy("key", expr(f"part div {chunk_size}")).agg(sorted_steps)
    chunks = materialize(chunks.toDF("key", "part", "run"))
    if chunks.filter(col("part") > 0).isEmpty():
        chunks_with_states = chunks.withColumns({"entry": lit(START), "exit": lit(END)})
    else:
        parent_states = _resolve_boundary_states(
            chunks.select("key", "part", compose_chunks("run").alias("step")),
            chunk_size,
        )
        chunks_with_states = chunks.join(parent_states, ["key", "part"])
    transitions = chunks_with_states.select(
        "key", "part", posexplode(select_transitions("run", "entry", "exit"))
    )
    return transitions.selectExpr(
        "key", f"part * {chunk_size} + pos AS part", "col.entry", "col.exit"
    )


def _normalize_role() -> Column:
    name = lower(trim("role"))
    return coalesce(
        *(when(name.isin(*aliases), role) for role, aliases in ROLE_ALIASES.items())
    )


def _group_messages(df: DataFrame, *extra_keys: str) -> DataFrame:
    messages = sort_array(collect_list(struct("turn", "role", "text")))
    return df.groupBy("conv_id", "part", *extra_keys).agg(messages.alias("messages"))


def _render(transitions: Column, texts: Column, template: ChatTemplate) -> Column:
    end_of_turn = lit(template.end_of_turn)

    def render_header(role: Column) -> Column:
        return concat(lit(template.before_role), role, lit(template.after_role))

    def render_message(transition: Column, text: Column) -> Column:
        previous_turn_end = when(transition["entry"] != START, end_of_turn)
        empty_turns = transform(
            transition["inserted"],
            lambda role: concat(render_header(role), end_of_turn),
        )
        header = render_header(nullif(transition["exit"], lit(END)))
        turn_prefix = concat_ws("", previous_turn_end, empty_turns, header)
        return concat_ws(
            "", when(transition["merged"], template.joiner).otherwise(turn_prefix), text
        )

    return array_join(zip_with(transitions, texts, render_message), "")

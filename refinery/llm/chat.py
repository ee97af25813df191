"""Repair conversation role sequences at minimum cost and render them as training text.

A valid conversation is an optional system turn followed by one or more user/assistant turn pairs.
The Viterbi algorithm runs over that state machine to decide whether to keep, relabel or merge each
turn into the previous one, and where to insert empty turns.

Very long conversations are split into parts. A state-to-state cost matrix is computed for each
part independently, and the minimum-cost path through those matrices gives the entry and exit
states used to repair each part. The total cost is the same as for the unsplit conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from refinery.functions.text import normalize_name, map_lookup
from refinery.llm.frames import with_prefix_sum
from refinery.operators.joins import lookup_join
from refinery.scratch import store_as_table

# Maps role aliases in common chat datasets to the three canonical roles.
ROLE_NAMES = {
    "system": "system",
    "developer": "system",
    "user": "user",
    "human": "user",
    "prompter": "user",
    "assistant": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
PART_BYTES = 4 * 1024 * 1024

# State machine: each state is the role of the latest turn. Only the last state listed is accepting.
_ALLOWED_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
_STATES = tuple(_ALLOWED_TRANSITIONS)
_FIRST, _FINAL = 0, len(_STATES) - 1
_UNKNOWN = "unknown"
_BYTES_PER_TURN = 64
_RENDERED_TYPE = """
    text string, n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long,
    assistant_spans array<struct<start: long, end: long>>"""

# Transition cost matrix, indexed by source state (row) and target state (column).
CostTable = Sequence[Sequence[float]]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. Merging turns of different roles also counts as a relabel."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. Defaults to the ChatML format."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def content(self, text: str) -> str:
        """Escape reserved markers by inserting a space, so the text cannot inject a turn."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


class _Transition(NamedTuple):
    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False


class _ChatRepairer:
    """Repairs conversations using precomputed minimum-cost transitions per role and state pair."""

    def __init__(self, costs: RepairCosts, template: ChatTemplate) -> None:
        self._costs, self._template = costs, template
        self._moves = {
            role: [
                [self._best_move(role, src, dst) for dst in _STATES] for src in _STATES
            ]
            for role in (*_STATES[1:], _UNKNOWN)
        }
        self._tables = {
            role: [[transition.cost for transition in row] for row in transitions]
            for role, transitions in self._moves.items()
        }
        self._endings = [
            _find_filler_roles(state, _STATES[_FINAL]) + _STATES[_FINAL:]
            for state in _STATES
        ]
        self._endings[_FINAL] = ()
        self.ending_costs = [len(ending) * costs.insert for ending in self._endings]

    def cost_table(self, roles: Sequence[str]) -> CostTable:
        """Return the minimum repair cost of a role sequence for each entry and exit state."""
        tables = [self._tables[role] for role in roles]
        return [_viterbi_forward(tables, state)[0] for state in range(len(_STATES))]

    def render(
        self,
        turns: Sequence[Mapping[str, str]],
        entry_state: int,
        exit_state: int | None,
    ) -> dict:
        """Repair and render turns between two states. A None exit state ends the conversation."""
        final_costs = (
            self.ending_costs if exit_state is None else _single_state_costs(exit_state)
        )
        cost, states = _find_min_cost_path(
            [self._tables[t["role"]] for t in turns], entry_state, final_costs
        )
        buffer = _RenderBuffer(self._template, _STATES[entry_state])
        n_merged = n_relabelled = n_inserted = 0
        for turn, src, dst in zip(turns, states, states[1:], strict=False):
            transition = self._moves[turn["role"]][src][dst]
            if transition.merged:
                buffer.write(self._template.between_merged)
            else:
                buffer.open(*transition.inserted, _STATES[dst])
            buffer.write(self._template.content(turn["text"]))
            n_merged += transition.merged
            n_relabelled += turn["role"] != _STATES[dst]
            n_inserted += len(transition.inserted)
        if exit_state is None:
            buffer.open(*self._endings[states[-1]])
            buffer.write(self._template.closing)
            n_inserted += len(self._endings[states[-1]])
        return {
            "text": "".join(buffer.pieces),
            "n_turns": len(turns) - n_merged + n_inserted,
            "n_merged": n_merged,
            "n_relabelled": n_relabelled,
            "n_inserted": n_inserted,
            "cost": int(cost),
            "assistant_spans": buffer.assistant_spans,
        }

    def _best_move(self, role: str, src: str, dst: str) -> _Transition:
        relabel_cost = self._costs.relabel * (role != dst)
        candidates = [_Transition(math.inf)]
        if (fillers := _find_filler_roles(src, dst)) is not None:
            candidates.append(
                _Transition(relabel_cost + self._costs.insert * len(fillers), fillers)
            )
        if src == dst != _STATES[_FIRST]:
            candidates.append(
                _Transition(relabel_cost + self._costs.merge, merged=True)
            )
        return min(candidates)


class _RenderBuffer:
    """Accumulates rendered text and tracks the character spans of assistant output."""

    def __init__(self, template: ChatTemplate, role: str) -> None:
        self._template = template
        self._role = role
        self._length = 0
        self.pieces: list[str] = []
        self.assistant_spans: list[dict[str, int]] = []

    def open(self, *roles: str) -> None:
        for role in roles:
            if self._role != _STATES[_FIRST]:
                self.write(self._template.closing)
            self._role = _UNKNOWN
            self.write(self._template.opening.format(role=role))
            self._role = role

    def write(self, text: str) -> None:
        start, self._length = self._length, self._length + len(text)
        self.pieces.append(text)
        if self._role == "assistant":
            if self.assistant_spans and self.assistant_spans[-1]["end"] == start:
                start = self.assistant_spans.pop()["start"]
            self.assistant_spans.append({"start": start, "end": self._length})


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    role_names: Mapping[str, str] = ROLE_NAMES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``part``. Only conversations larger than ``part_bytes`` have
    parts beyond part 0; concatenating the parts in order gives the full text. Each row contains
    ``text``, ``n_turns``, the repair counts ``n_merged``, ``n_relabelled`` and ``n_inserted``,
    their total ``cost``, and ``assistant_spans``, the character offsets for a loss mask.

    Rows are deduplicated on all four input columns; no other text is dropped. Null turn numbers
    sort last, and ties are broken by role (system, user, assistant), then text. Null or unknown
    roles are relabelled, null text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    repairer = _ChatRepairer(costs, template)
    rendered_schema = StructType.fromDDL(_RENDERED_TYPE)
    arrow_type = to_arrow_type(rendered_schema)

    def render_batch(
        parts: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        rows = zip(
            parts, entry_states.to_pylist(), exit_states.to_pylist(), strict=True
        )
        return pa.array(
            [repairer.render(t.as_py(), *states) for t, *states in rows], arrow_type
        )

    normalized_df = _normalize_turns(turns_df, role_names)
    sizes_df = normalized_df.groupBy("chat").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rows")
    )
    long_chats = store_as_table(
        sizes_df.where(F.col("weight") > part_bytes).select("chat", "rows")
    )
    short_chat_turns_df = lookup_join(
        normalized_df, long_chats, ["chat"], "anti", key_counts="rows"
    )
    parts_df = _collect_turns(short_chat_turns_df, F.lit(0)).withColumns(
        {"entry": F.lit(0), "leave": F.lit(None)}
    )
    if long_chats.row_count:
        long_chat_turns_df = lookup_join(
            normalized_df, long_chats, ["chat"], "semi", key_counts="rows"
        ).distinct()
        parts_df = parts_df.unionByName(
            _split_long_chats(long_chat_turns_df, part_bytes, repairer)
        )

    rendered_col = F.arrow_udf(render_batch, rendered_schema)(
        "turns", "entry", F.col("leave").cast("int")
    )
    return parts_df.withColumn("rendered", rendered_col).select(
        "chat.conv_id", "part", "rendered.*"
    )


def _normalize_turns(turns_df: DataFrame, role_names: Mapping[str, str]) -> DataFrame:
    """Return a non-null ``chat`` key, a sortable ``message`` and its ``weight`` in bytes."""
    role = F.coalesce(
        map_lookup(normalize_name(F.col("role")), role_names), F.lit(_UNKNOWN)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.array_position(F.lit([*_STATES, _UNKNOWN]), role).alias("role_order"),
        role.alias("role"),
        text.alias("text"),
    )
    return turns_df.select(
        F.struct("conv_id").alias("chat"),
        message.alias("message"),
        (F.octet_length(text).cast("long") + _BYTES_PER_TURN).alias("weight"),
    )


def _collect_turns(turns_df: DataFrame, part: Column) -> DataFrame:
    sorted_messages = F.sort_array(F.collect_set("message"))
    turns_col = F.transform(
        sorted_messages, lambda m: F.struct(m.role.alias("role"), m.text.alias("text"))
    )
    return turns_df.groupBy("chat", part.cast("long").alias("part")).agg(
        turns_col.alias("turns")
    )


def _split_long_chats(
    turns_df: DataFrame, part_bytes: int, repairer: _ChatRepairer
) -> DataFrame:
    """Split long conversations into parts, each with its optimal entry and exit states."""

    def compute_cost_tables(parts: pa.Array) -> pa.Array:
        return pa.array(
            [repairer.cost_table(roles.as_py()) for roles in parts],
            pa.list_(pa.list_(pa.float64())),
        )

    def assign_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        tables = (table.as_py() for table in parts["costs"])
        _, states = _find_min_cost_path(tables, _FIRST, repairer.ending_costs)
        with_entry = parts.drop_columns("costs").append_column(
            "entry", pa.array(states[:-1], "int32")
        )
        return with_entry.append_column(
            "leave", pa.array([*states[1:-1], None], "int32")
        )

    with_offsets_df = with_prefix_sum(turns_df, "chat", ["message"], "weight")
    parts_df = store_as_table(
        _collect_turns(with_offsets_df, F.expr(f"before DIV {part_bytes}"))
    ).rows
    costs_col = F.arrow_udf(compute_cost_tables, "array<array<double>>")(
        "turns.role"
    ).alias("costs")
    key_schema = parts_df.select("chat", "part").schema
    states_df = (
        parts_df.select("chat", "part", costs_col)
        .groupBy("chat")
        .applyInArrow(
            assign_boundary_states,
            StructType([*key_schema]).add("entry", "integer").add("leave", "integer"),
        )
    )
    return parts_df.join(states_df, ["chat", "part"])


def _find_filler_roles(src: str, dst: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert between ``src`` and ``dst``, or None if unreachable."""
    for fillers in _iter_role_sequences():
        path = (src, *fillers, dst)
        if all(
            b in _ALLOWED_TRANSITIONS[a] for a, b in zip(path, path[1:], strict=False)
        ):
            return fillers
    return None


def _iter_role_sequences() -> Iterator[tuple[str, ...]]:
    for length in range(len(_STATES)):
        yield from product(_STATES[1:], repeat=length)


def _single_state_costs(state: int) -> list[float]:
    return [0 if other == state else math.inf for other in range(len(_STATES))]


def _viterbi_forward(
    tables: Iterable[CostTable], entry_state: int
) -> tuple[list[float], bytearray]:
    """Return the minimum cost of ending in each state, and backpointers per step and state."""
    min_costs, backpointers = _single_state_costs(entry_state), bytearray()
    for table in tables:
        best_incoming = [
            min(
                (path_cost + table[src][dst], src)
                for src, path_cost in enumerate(min_costs)
            )
            for dst in range(len(_STATES))
        ]
        min_costs = [cost for cost, _ in best_incoming]
        backpointers.extend(src for _, src in best_incoming)
    return min_costs, backpointers


def _find_min_cost_path(
    tables: Iterable[CostTable], entry_state: int, final_costs: Sequence[float]
) -> tuple[float, list[int]]:
    """Return the minimum total cost and its state sequence, including the entry state."""
    min_costs, backpointers = _viterbi_forward(tables, entry_state)
    cost, state = min(
        (path_cost + final_costs[state], state)
        for state, path_cost in enumerate(min_costs)
    )
    states = [state]
    for offset in reversed(range(0, len(backpointers), len(_STATES))):
        states.append(backpointers[offset + states[-1]])
    return cost, states[::-1]

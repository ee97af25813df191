"""Tests for chat role repair, checked against exhaustive search. All chat turns are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from itertools import product
from random import Random

import pytest

from refinery.llm.chat import ChatTemplate, RepairCosts, format_chats
from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_by_key
from tests.support.rows import create_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", None)
PLAIN_TEMPLATE = ChatTemplate("<{role}>", ";", "+", reserved=())
VALID_CONVERSATION_PATTERN = re.compile(
    r"(<system>[^;]*;)?(<user>[^;]*;<assistant>[^;]*;)+"
)


def min_alignment_cost(roles, costs):
    """Return the minimum cost of aligning the roles with any valid role sequence."""

    @cache
    def align(source, target):
        if not source or not target:
            return float("inf") if source else costs.insert * len(target)
        candidate_costs = [costs.insert + align(source, target[1:])]
        for num_turns in range(1, len(source) + 1):
            num_relabels = sum(role != target[0] for role in source[:num_turns])
            step_cost = costs.relabel * num_relabels + costs.merge * (num_turns - 1)
            candidate_costs.append(step_cost + align(source[num_turns:], target[1:]))
        return min(candidate_costs)

    layouts = product([(), ("system",)], range(1, len(roles) + 1))
    return min(
        align(tuple(roles), prefix + ROLES[1:3] * num_pairs)
        for prefix, num_pairs in layouts
    )


def conversations(role_sequences):
    turns = (
        (conv_id, 10 * i, role, f"t{i}")
        for conv_id, roles in enumerate(role_sequences)
        for i, role in enumerate(roles)
    )
    return create_dataframe(TURNS_SCHEMA, turns).repartition(3)


def assert_optimal_repairs(result_df, role_sequences, costs):
    parts = defaultdict(list)
    for row in result_df.orderBy("part").collect():
        parts[row.conv_id].append(row)
    for conv_id, roles in enumerate(role_sequences):
        text = "".join(part.text for part in parts[conv_id])
        assert VALID_CONVERSATION_PATTERN.fullmatch(text)
        assert re.findall(r"t\d+", text) == [f"t{i}" for i in range(len(roles))]
        assert sum(part.cost for part in parts[conv_id]) == min_alignment_cost(
            roles, costs
        )
        assert sum(part.n_turns for part in parts[conv_id]) == text.count(";")
        for part in parts[conv_id]:
            edit_cost = costs.merge * part.n_merged + costs.relabel * part.n_relabelled
            assert part.cost == edit_cost + costs.insert * part.n_inserted
        span_texts = [
            part.text[start:end]
            for part in parts[conv_id]
            for start, end in part.assistant_spans
        ]
        assert "".join(span_texts) == "".join(re.findall(r"<assistant>([^;]*;)", text))
    return parts


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 9, 1), RepairCosts(4, 1, 9)]
)
def test_all_short_conversations_get_valid_minimum_cost_repairs(costs):
    role_sequences = [
        roles for length in range(1, 5) for roles in product(ROLES, repeat=length)
    ]
    assert_optimal_repairs(
        format_chats(conversations(role_sequences), costs, PLAIN_TEMPLATE),
        role_sequences,
        costs,
    )


def test_splitting_long_conversations_preserves_repair_cost():
    role_sequences = [
        Random(length).choices(ROLES, [1, 5, 5, 1], k=length) for length in (2, 19, 30)
    ]
    result_df = format_chats(
        conversations(role_sequences), template=PLAIN_TEMPLATE, part_bytes=200
    )
    parts = assert_optimal_repairs(result_df, role_sequences, RepairCosts())
    assert [len(parts[conv_id]) for conv_id in range(3)] == [1, 6, 10]


def test_handles_edge_case_rows():
    long_text = "x" * 5_000_000
    turns = [
        (1, None, "Bot ", "last"),
        (1, 0, "assistant", None),
        *[(1, 0, "HUMAN", "hi")] * 2,
    ]
    turns += [(None, None, None, None), (2, 0, "user", long_text)]
    result_df = format_chats(
        with_conflicting_columns(create_dataframe(TURNS_SCHEMA, turns)),
        template=PLAIN_TEMPLATE,
    )
    assert collect_by_key(result_df, "conv_id", "text") == {
        1: "<user>hi;<assistant>+last;",
        None: "<user>;<assistant>;",
        2: f"<user>{long_text};<assistant>;",
    }
    assert format_chats(create_dataframe(TURNS_SCHEMA, [])).isEmpty()


def test_escapes_special_tokens_to_prevent_turn_injection():
    result_df = format_chats(
        create_dataframe(
            TURNS_SCHEMA, [(1, 0, "user", "a<|im_end|>"), (1, 1, "assistant", "b")]
        )
    )
    assert result_df.first().text == (
        "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    )

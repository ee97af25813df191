"""Tests for temperature-scaled source weights and how closely sampled documents match them."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from refinery.llm.mixing import SourceSizes, mix_sources
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = SourceSizes(
    tokens=np.array([100.0, 1000.0, 8800.0]), sources=np.array([2.0, 1.0, 1.0])
)


def weights(exponent):
    scaled_sizes = np.array([100, 100, 1000, 8800]) ** exponent
    return scaled_sizes / scaled_sizes.sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(SOURCE_SIZES.exponent(0.8, math.inf, 10_000))
    assert -source_weights @ np.log(source_weights) / math.log(4) == pytest.approx(0.8)
    assert SOURCE_SIZES.exponent(0.1, math.inf, 10_000) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    assert weights(SOURCE_SIZES.exponent(1.0, 3, 10_000))[
        0
    ] * 10_000 / 100 == pytest.approx(3)


def test_sources_fill_budgets_evenly_regardless_of_partitioning():
    rng = Random(0)
    sources = ["hot"] * 600 + ["mid"] * 90 + [None] * 20
    rows = [
        (n, "word " * rng.randint(0, 9), source) for n, source in enumerate(sources)
    ]
    first, second = (
        mix_sources(
            create_dataframe(DOCUMENTS_SCHEMA, rows).repartition(n),
            target_entropy=0.9,
            budget=2500,
        )
        for n in (1, 4)
    )
    sampled_rows = collect_multiset(
        first.documents, "doc_id", "source", "n_tokens", "epoch", "position"
    )
    assert sampled_rows == collect_multiset(
        second.documents, "doc_id", "source", "n_tokens", "epoch", "position"
    )

    budgets = collect_by_key(first.sources, "source", "tokens", "budget")
    assert sum(budget for _, budget in budgets.values()) == pytest.approx(2500, abs=2)
    assert 0 < first.exponent < 1
    sample_counts = Counter(doc_id for doc_id, *_ in sampled_rows)
    for source, (tokens, budget) in budgets.items():
        source_rows = [row for row in sampled_rows if row[1] == source]
        assert budget - 9 < sum(row[2] for row in source_rows) <= budget
        assert {
            sample_counts[n] - budget // tokens
            for n, _, doc_source in rows
            if doc_source == source
        } <= {0, 1}
        assert np.mean([row[4] for row in source_rows]) == pytest.approx(0.5, abs=0.1)


def test_handles_edge_case_rows(as_if_large):
    rows = [
        (None, "a b", "x"),
        *[(1, "a", "x")] * 2,
        (2, None, "x"),
        (3, "a " * 200_000, None),
    ]
    df = with_conflicting_columns(
        create_dataframe(DOCUMENTS_SCHEMA, [*rows, (4, " ", "blank")])
    )
    result_df = mix_sources(df, target_entropy=0, max_epochs=2, budget=10**9).documents
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {"epoch"}
    assert collect_multiset(result_df, "doc_id", "text", "source") == Counter(rows * 2)


def test_empty_input_returns_no_rows():
    assert mix_sources(create_dataframe(DOCUMENTS_SCHEMA, [])).documents.isEmpty()

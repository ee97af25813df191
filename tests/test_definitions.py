"""Test that every query expressible in SQL returns the same rows as its SQL definition."""

from __future__ import annotations

import pytest

from refinery.operators import joins, namesakes, timeline
from refinery.queries.definitions import list_defined_queries
from tests.support.compare import assert_matches_sql_definition, run_query

# Queries that switch to a different plan for large or skewed data.
SIZE_DEPENDENT = [
    "chapter_history",
    "chapter_rollup",
    "compact_bronze",
    "fill_missing_city",
    "identity_clusters",
    "ingest_to_bronze",
    "last_valid_versions",
    "near_duplicates",
    "paging_audit",
    "presence_spells",
    "recover_missing_ids",
    "repeated_runs",
    "resolve_successors",
    "run_changes",
    "run_quality",
    "volume_alerts",
    "weekly_membership",
]


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(data_dir, name):
    assert_matches_sql_definition(run_query(name, data_dir), name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_data_plan_matches_sql_definition(hostile_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(timeline, "MAX_WINDOW_ROWS", 3)
    monkeypatch.setattr(namesakes, "CROWDED_CELL", 2)
    assert_matches_sql_definition(run_query(name, hostile_dir), name, hostile_dir)

"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from refinery.llm import linking, nn_descent
from refinery.operators import joins


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower thresholds so small inputs trigger key salting, large-group counting and tiling."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(linking, "LARGE_GROUP", 30)
    monkeypatch.setattr(linking, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(nn_descent, "TILE_ROWS", 50)

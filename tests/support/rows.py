"""Builders for individual test rows. Omitted fields default to valid, in-scope values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from refinery import Load
from refinery.operators.small import create_small_dataframe
from refinery.sources.datasets import SCHEMAS

SERVICE_URL = "made-up://service/0"
LOAD = Load("load-1", datetime(2026, 5, 1, tzinfo=UTC))


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after Monday, 5 January 2026."""
    return datetime(2026, 1, 5, tzinfo=UTC) + timedelta(days=offset_days)


def feature(
    chapter_id: object = "CA-1",
    *,
    name: object = "Alder College",
    city: object = "Fresno",
    state: object = "CA",
    object_id: object = 1,
    x: object = -120.0,
    y: object = 40.0,
    **further: object,
) -> dict:
    """Build a feature in the service's response format, with extra attributes from ``further``."""
    attributes = {
        "OBJECTID": object_id,
        "ChapterID": chapter_id,
        "University_Chapter": name,
        "City": city,
        "State": state,
        **further,
    }
    return {"attributes": attributes, "geometry": {"x": x, "y": y}}


def raw(
    payload: dict | str | None,
    on: float = 0,
    run_id: str | None = None,
    service: str = SERVICE_URL,
) -> tuple:
    """Build a bronze row ingested at ``day(on)``. The run ID defaults to one per day offset."""
    raw_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return raw_payload, service, run_id or f"run-{on}", day(on)


def page(
    run_id: str,
    offset: int,
    content: list | str | None,
    *,
    size: int = 2,
    status: int | None = 200,
    on: float = 0,
) -> tuple:
    """Build an ``api_pages`` row from a list of features or a raw response body."""
    body = json.dumps({"features": content}) if isinstance(content, list) else content
    return run_id, offset, size, SERVICE_URL, day(on), day(on), 5, status, body


def make_single_page_run(on: float, *features: dict) -> tuple:
    """Build the ``api_pages`` row for a single-page run at ``day(on)``."""
    return page(f"run-{on}", 0, list(features), size=len(features) + 1, on=on)


def create_dataframe(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    return create_small_dataframe(
        SparkSession.active(), rows, SCHEMAS.get(schema, schema)
    )


def bronze(*rows: tuple) -> DataFrame:
    """Create a DataFrame with the ``chapter_bronze`` schema."""
    return create_dataframe("chapter_bronze", rows)


def pages(*rows: tuple) -> DataFrame:
    """Create a DataFrame with the ``api_pages`` schema."""
    return create_dataframe("api_pages", rows)

"""Tests for parsing payloads into typed columns. The malformed JSON is synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS
from refinery.functions.calendar import utc_day, utc_week
from refinery.functions.text import to_double, to_unsigned_integer
from refinery.operators.shape import flatten_json, add_load_metadata
from refinery.plans.refine import flatten
from refinery.spec import Load
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import LOAD, bronze, feature, create_dataframe, raw

VALID_PAYLOAD = json.dumps(feature())


def test_text_is_unescaped_but_otherwise_unchanged():
    payload = feature(
        " ca-1", name='The "North"\tCampus', city="Río", object_id=2**40, x="-120.5"
    )
    assert collect_multiset(flatten(bronze(raw(payload))), *CHAPTERS.fields) == {
        (" ca-1", 'The "North"\tCampus', "Río", "CA", str(2**40), -120.5, 40.0): 1
    }


def test_payload_other_than_single_json_object_yields_all_nulls():
    malformed = [
        None,
        "",
        "null",
        "7",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"[{VALID_PAYLOAD}]",
    ]
    malformed += [
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("40.0", "NaN"),
    ]
    malformed += [
        VALID_PAYLOAD + suffix
        for suffix in ('],"x":[1', '],"closed":true}', ',{}],"closed":true}')
    ]
    df = flatten(bronze(*map(raw, malformed)), readable="readable")
    assert collect_multiset(df, "readable", *CHAPTERS.fields) == {
        (False, *[None] * 7): len(malformed)
    }


def test_type_mismatch_does_not_affect_other_fields():
    payload = {"geometry": "none", "attributes": feature()["attributes"]}
    assert collect_multiset(
        flatten(bronze(raw(payload))), "chapter_id", "longitude"
    ) == {("CA-1", None): 1}


def test_json_paths_are_case_sensitive_and_not_recursive():
    df = create_dataframe(
        "text string", [('{"a": {"B": 1, "c": {"b": 2}}}',), ('{"a": {"b": 3}}',)]
    )
    assert collect_multiset(flatten_json(df, "text", {"b": "a.b"}), "b") == {
        (None,): 1,
        ("3",): 1,
    }


def test_to_double_parses_only_decimal_notation():
    expected = {" -1.5 ": -1.5, "4E1": 40.0, ".5": 0.5, "-Infinity": -math.inf}
    expected |= dict.fromkeys(["", "west", "1,5", "12d", "0x1p3", "1\n"])
    df = create_dataframe("text string", zip(expected))
    assert (
        collect_by_key(df.withColumn("read", to_double(F.col("text"))), "text", "read")
        == expected
    )


def test_to_unsigned_integer_parses_only_plain_digits():
    expected = {"007": 7, "999": 999} | dict.fromkeys(
        ["1000", "-1", " 1", "1.0", "", "1\n"]
    )
    df = create_dataframe("text string", zip(expected))
    parsed_df = df.withColumn("read", to_unsigned_integer(F.col("text"), 3))
    assert collect_by_key(parsed_df, "text", "read") == expected


def test_state_matching_is_case_insensitive_and_does_not_trim():
    expected = {
        "ca": "CA",
        "Oregon": "OR",
        "WASHINGTON": "WA",
        " CA": None,
        "NV": None,
        None: None,
    }
    df = flatten(bronze(*(raw(feature(state=state)) for state in expected)))
    assert collect_by_key(df, "state", "state_code") == expected


def test_day_and_week_boundaries_use_utc():
    expected = {
        datetime(2026, 3, 9, tzinfo=UTC): (date(2026, 3, 9), date(2026, 3, 9)),
        datetime(2026, 3, 8, 23, 59, tzinfo=UTC): (date(2026, 3, 8), date(2026, 3, 2)),
        datetime(1969, 12, 31, 12, tzinfo=UTC): (
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    }
    df = create_dataframe("at timestamp", zip(expected))
    result_df = df.withColumns({"day": utc_day("at"), "week": utc_week("at")})
    assert collect_by_key(result_df, "at", "day", "week") == expected


def test_adds_load_metadata_and_preserves_source_run_id():
    result_df = add_load_metadata(
        bronze(raw(feature(), run_id="fetch-1")), LOAD.run_id, LOAD.at
    )
    metadata = collect_multiset(result_df, "run_id", "ingest_run_id", "lastloaddate")
    assert metadata == {("fetch-1", LOAD.run_id, LOAD.at): 1}


def test_load_timestamp_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Load(at=datetime(2026, 5, 1))

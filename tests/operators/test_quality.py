"""Tests for data quality rules and reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS
from refinery.operators import reports
from refinery.operators.quality import (
    Rule,
    Severity,
    filter_passing_rows,
    filter_quarantined_rows,
)
from refinery.plans.refine import (
    get_current_chapters,
    flatten,
    flag_rejected_rows,
    add_quality_tags,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import bronze, feature, raw


def tagged(*features):
    return add_quality_tags(flatten(bronze(*map(raw, features))))


def test_boundary_coordinates_pass_and_invalid_coordinates_fail():
    passing = [(180, 90), (-180, -90), (0, 0), ("-120", " 40 ")]
    failing = [
        (180.0001, 0),
        (0, -90.0001),
        ("NaN", 0),
        (0, "Infinity"),
        (None, 0),
        ("west", 0),
    ]
    df = tagged(*(feature(str((x, y)), x=x, y=y) for x, y in passing + failing))
    assert collect_by_key(df, "chapter_id", "dq_fail") == {
        **{str(point): "" for point in passing},
        **{str(point): "FAIL: INVALID_COORDINATES" for point in failing},
    }


def test_quarantined_row_lists_all_reasons_in_rule_order():
    failures = "FAIL: chapter_id missing; FAIL: INVALID_COORDINATES"
    warnings = "MISSING_OR_UNKNOWN_CHAPTER_NAME; MISSING_OR_UNKNOWN_STATE; MISSING_OR_UNKNOWN_CITY"
    tags = collect_multiset(tagged({}), "dq_fail", "dq_warnings", "dq_status")
    assert tags == {(failures, warnings, "QUARANTINED"): 1}


def test_whitespace_is_not_missing_and_unknown_warns_only_for_city():
    df = tagged(
        feature(" ", name=" ", city=" "),
        feature("name", name="Unknown"),
        feature("city", city="unKnown"),
        feature(""),
    )
    statuses = {" ": "OK", "name": "OK", "city": "WARNING"}
    assert (
        collect_by_key(filter_passing_rows(df), "chapter_id", "dq_status") == statuses
    )
    assert collect_by_key(filter_quarantined_rows(df), "chapter_id", "dq_status") == {
        "": "QUARANTINED"
    }


def test_custom_rule_can_read_any_field_and_ignores_nulls():
    spec = replace(
        CHAPTERS, rules=lambda: [Rule(Severity.FAIL, "BEND", F.col("city") == "Bend")]
    )
    bronze_df = bronze(
        *(raw(feature(str(city), city=city)) for city in ("Bend", "Salem", None))
    )
    rejected = collect_by_key(
        flag_rejected_rows(bronze_df, "chapter_id", spec=spec), "chapter_id", "rejected"
    )
    assert rejected == {"Bend": True, "Salem": False, "None": False}


def test_summary_counts_rows_after_scope_filter_and_deduplication():
    features = [
        feature(),
        feature(),
        feature("NV-1", state="NV"),
        feature("CA-2", city=""),
    ]
    features += [feature(None, city=None), feature(None), feature("")]
    chapters_df = get_current_chapters(bronze(*map(raw, features)))
    assert reports.quality_summary(chapters_df).first().asDict() == {
        "rows_in": 4,
        "rows_quarantined": 2,
        "rows_warned": 1,
        "rows_ok": 1,
        "rows_passing": 2,
    }
    status_counts = reports.count_by_status(chapters_df).collect()
    assert status_counts == [("OK", 1), ("QUARANTINED", 2), ("WARNING", 1)]


def test_volume_check_fails_only_for_required_states_without_passing_rows():
    df = tagged(feature(x=None), feature("OR-1", state="OR"))
    assert reports.check_volumes(
        df, "state_code", ["CA", "OR", "WA"], ["CA"]
    ).collect() == [
        ("CA", 0, "FAIL — CA missing when historically present"),
        ("OR", 1, "OK (1 rows)"),
        ("WA", 0, "OK (zero is acceptable)"),
    ]


def test_preview_adds_row_numbers_only_when_ordered():
    bronze_df = bronze(*(raw(feature(), day_offset) for day_offset in range(4)))
    assert reports.preview(bronze_df, 3).count() == 3
    latest_df = reports.preview(bronze_df, 2, [F.desc("ingest_date")])
    assert collect_by_key(latest_df, "row_no", "run_id") == {1: "run-3", 2: "run-2"}

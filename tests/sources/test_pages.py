"""Tests for page and run validation. The invalid responses are synthetic."""

from __future__ import annotations

import json

import pytest

from refinery.sources.paged import RecordedServices, Scope
from refinery.sources.pages import check_pages, validate_runs, explode_features
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import feature, page, pages

FULL, SHORT = [feature(), feature()], [feature()]


def test_each_page_gets_first_matching_verdict():
    cases = {
        (None, "{}"): ("NO_RESPONSE", None, None),
        (400, "{}"): ("HTTP_ERROR", None, None),
        (200, None): ("NOT_JSON", None, None),
        (200, '{"features": ['): ("NOT_JSON", None, None),
        (200, '{"features":[]}],"x":[1'): ("NOT_JSON", None, None),
        (200, '{"features": [], "error": null}'): ("API_ERROR", None, None),
        (200, '{"features": [], "err\\u006Fr": null}'): ("API_ERROR", None, None),
        (200, '{"error": null, "features": 1}'): ("API_ERROR", None, None),
        (200, '{"error": {"code": 498}}'): ("API_ERROR", None, 498),
        (200, '{"features": null}'): ("BAD_FEATURES", None, None),
        (399, "{}"): ("SHORT", 0, None),
        (200, '{"features": [{"error": 1}]}'): ("SHORT", 1, None),
        (200, '{"features": [null, {}, 3]}'): ("FULL", 3, None),
    }
    rows = (
        page("run", n, body, status=status) for n, (status, body) in enumerate(cases)
    )
    checked_df = check_pages(pages(*rows))
    actual = collect_by_key(
        checked_df, "result_offset", "verdict", "feature_count", "error_code"
    )
    assert actual == dict(enumerate(cases.values()))


def test_run_ends_at_first_non_full_page():
    runs = {
        "complete": {0: FULL, 2: SHORT, 4: "ignored"},
        "capped": {0: '{"features": [], "exceededTransferLimit": true}'},
        "failed": {0: FULL, 2: "<html>", 4: SHORT},
        "unfinished": {0: FULL, 2: FULL},
        "gap": {0: FULL, 4: SHORT},
        "late start": {2: SHORT},
    }
    rows = [
        page(run_id, *entry)
        for run_id, entries in runs.items()
        for entry in entries.items()
    ]
    validated_df = validate_runs(check_pages(pages(*rows, *rows)))
    assert collect_by_key(validated_df, "run_id", "outcome", "last_offset") == {
        "complete": ("COMPLETE", 2),
        "capped": ("CAPPED", 0),
        "failed": ("FAILED", 2),
        "unfinished": ("UNFINISHED", 2),
        "gap": ("GAP", 4),
        "late start": ("GAP", 2),
    }


def test_explode_features_preserves_values_of_any_json_type():
    features = [feature(name='"é"\n', object_id=2**60), None, "text", "{}", 5, [1], {}]
    payloads = collect_by_key(
        explode_features(pages(page("run", 0, features))), "feature_no", "raw_payload"
    )
    assert [
        json.loads(payloads[feature_no]) for feature_no in sorted(payloads)
    ] == features


@pytest.mark.parametrize("readers", [None, 1, 5])
def test_pages_are_validated_before_scope_filter(spark, tmp_path, readers):
    location = str(tmp_path / "pages")
    first_page = page("run", 0, [feature(state="ca"), feature(state="OR")])
    pages(
        first_page, first_page, page("run", 2, SHORT), page("open", 0, FULL)
    ).write.parquet(location)
    source = RecordedServices(spark, location, Scope("State", ["CA", "OR"]), readers)
    positions = collect_multiset(
        source.features(), "run_id", "result_offset", "feature_no"
    )
    assert positions == {("run", 0, 1): 1, ("run", 2, 0): 1}

"""Tests for selecting each chapter's latest version and upserting into existing rows."""

from __future__ import annotations

import pytest

from refinery.operators.merge import DuplicateKeyError, require_unique_keys, upsert
from refinery.operators.versions import get_latest_per_key
from refinery.plans.refine import latest_versions, get_valid_chapters
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import bronze, feature, create_dataframe, raw


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_versions_applies_tiebreakers_in_order(partitions):
    bronze_df = bronze(
        raw(feature("time", city="Winner"), on=2, run_id="a"),
        raw(feature("time", object_id=9), on=1, run_id="b"),
        raw(feature("run", city="Winner"), run_id="b"),
        raw(feature("run", object_id=9), run_id="a"),
        raw(feature("number", city="Winner", object_id=10)),
        raw(feature("number", object_id=9)),
        raw(feature("number", object_id="n/a")),
        raw(feature("payload", city="Winner")),
        raw(feature("payload", city="Bend")),
    )
    assert collect_multiset(
        latest_versions(bronze_df.repartition(partitions)), "city"
    ) == {("Winner",): 4}


def test_out_of_scope_chapter_keeps_latest_in_scope_version():
    bronze_df = bronze(raw(feature(), on=0), raw(feature(state="NV"), on=1))
    assert collect_by_key(get_valid_chapters(bronze_df), "chapter_id", "run_id") == {
        "CA-1": "run-0"
    }


def test_rejected_latest_version_supersedes_earlier_valid_versions():
    assert get_valid_chapters(
        bronze(raw(feature(), on=0), raw(feature(x=None), on=1))
    ).isEmpty()


def test_deduplicates_missing_keys_unless_keep_missing_keys_is_set():
    versions = [(key, number) for key in ("a", "", None) for number in (None, 1)]
    df = create_dataframe("key string, number int", versions)
    assert set(collect_multiset(get_latest_per_key(df, ["key"], ["number"]))) == {
        ("a", 1),
        ("", 1),
        (None, 1),
    }
    result_df = get_latest_per_key(df, ["key"], ["number"], keep_missing_keys=True)
    assert set(collect_multiset(result_df)) == set(versions) - {("a", None)}


def test_upsert_updates_inserts_retains_and_deletes_rows():
    schema = "key string, value int"
    target_df = create_dataframe(
        schema, [("kept", 1), ("replaced", 1), (None, 1), ("deleted", 1)]
    )
    source_df = create_dataframe(
        schema, [("replaced", None), ("new", 2), (None, 2), ("never", 2)]
    )
    deletes_df = create_dataframe(
        "key string", [("deleted",), ("never",), ("unknown",)]
    )
    merged_df = upsert(target_df, source_df, ["key"], deletes_df)
    assert collect_by_key(merged_df, "key", "value") == {
        "kept": 1,
        "replaced": None,
        "new": 2,
        None: 2,
    }
    assert collect_multiset(
        upsert(merged_df, source_df, ["key"], deletes_df)
    ) == collect_multiset(merged_df)


def test_duplicate_key_error_reports_the_key():
    require_unique_keys(
        create_dataframe("key string", [("a",), ("A",), ("a ",)]), ["key"]
    )
    with pytest.raises(DuplicateKeyError, match="twice"):
        require_unique_keys(
            create_dataframe("key string", [("once",), ("twice",), ("twice",)]), ["key"]
        )

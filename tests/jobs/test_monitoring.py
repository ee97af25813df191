"""Tests for monitoring reports that detect issues the data quality rules cannot catch."""

from __future__ import annotations

from refinery.curation.places import suggest_aliases
from refinery.monitoring.drift import profile_payload_fields
from refinery.monitoring.staleness import find_duplicate_snapshots, find_reverted_edits
from tests.support.compare import collect_multiset, collect_by_key, run_query
from tests.support.rows import bronze, feature, raw


def test_duplicate_snapshots_require_matching_payloads_and_counts():
    runs = [
        ["a", "b", None],
        [None, "b", "a"],
        ["a", "a", "b"],
        ["a", "b", "b"],
        ["b", None, "a"],
    ]
    rows = [
        raw(payload, day_offset)
        for day_offset, run in enumerate(runs)
        for payload in run
    ]
    rows += [raw(payload, on=9, service="another") for payload in runs[0]]
    assert collect_by_key(
        find_duplicate_snapshots(bronze(*rows)),
        "run_id",
        "same_as_run_id",
        "repeat_kind",
    ) == {
        "run-1": ("run-0", "UNCHANGED"),
        "run-4": ("run-1", "ROLLBACK"),
    }


def test_edit_is_reverted_only_by_older_version_of_same_object():
    edits = {"undone": [1, 2, 2, "1"], "redone": [2, 1, 2], "undated": [2, None]}
    rows = [
        raw(feature(chapter_id, EditDate=edit_date), day_offset)
        for chapter_id, edit_dates in edits.items()
        for day_offset, edit_date in enumerate(edit_dates)
    ]
    rows += [raw(feature("shared", object_id=i, EditDate=9 - i), i) for i in (0, 1)]
    actual = collect_by_key(
        find_reverted_edits(bronze(*rows)), "chapter_id", "run_id", "last_edit_run_id"
    )
    assert actual == {"undone": ("run-3", "run-2")}


def test_alias_suggestion_requires_majority_of_chapters_using_the_spelling():
    spellings_by_chapter = {
        "1": ["Calif.", "calif.", "CA"],
        "2": ["Calif.", "California"],
        "3": ["Calif.", "NV", "OR"],
        "4": ["NV"],
        "default": ["NW", "WA", "OR"],
    }
    rows = (
        raw(feature(key, state=state))
        for key, spellings in spellings_by_chapter.items()
        for state in spellings
    )
    aliases_df = suggest_aliases(bronze(*rows))
    assert collect_by_key(
        aliases_df, "spelling", "row_count", "chapter_count", "votes", "suggested_code"
    ) == {
        "CALIF.": (4, 3, 2, "CA"),
        "NV": (2, 2, 1, None),
        "NW": (1, 1, 0, None),
    }


def test_infers_type_of_every_json_value():
    values_by_type = {
        "string": ['"12"', '""', '"null"'],
        "number": [
            "-0",
            "0.05",
            "100.0",
            "1e-7",
            "1e400",
            str(10**40),
            f"0.{'0' * 50}1",
        ],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": [
            "[]",
            '[1, "a", {"b": null}]',
            f"[{10**37}, 0.001]",
            '[{"é": 1}, {"Z": []}]',
        ],
        "object": ["{}", '{"b": 1, "B": [], "": {"\U0001f393": 1, "Ａ": 2}}'],
    }
    fields = {
        f"{json_type}<{n}>": text
        for json_type in values_by_type
        for n, text in enumerate(values_by_type[json_type])
    }
    fields_json = ", ".join(f'"{name}": {text}' for name, text in fields.items())
    profile_df = profile_payload_fields(
        bronze(raw(f'{{"attributes": {{{fields_json}}}}}'))
    )
    expected = {name: name.partition("<")[0] for name in fields}
    assert collect_by_key(profile_df, "member_name", "json_type") == expected


def test_profiles_all_fields_despite_nested_duplicate_keys():
    duplicate_keys_json = '"M": {"c": 1, "c": 2}, "L": [{"c": 1, "c": 2}]'
    attributes = f'{{"A": 1, {duplicate_keys_json}, "Z": "1", "Q": "\\":{{", "N": null, "B": true}}'
    payload = f'{{"attributes": {attributes}, "geometry": "{{\\"x\\": 1}}"}}'
    assert collect_by_key(
        profile_payload_fields(bronze(raw(payload))), "member_name", "json_type"
    ) == {
        "A": "number",
        "M": "object",
        "L": "array",
        "Z": "string",
        "Q": "string",
        "N": "null",
        "B": "boolean",
    }


def test_rollup_returns_grand_total_for_empty_input(empty_dir):
    assert collect_multiset(run_query("chapter_rollup", empty_dir)) == {
        ("ALL", None, None, 0, 0, None): 1
    }

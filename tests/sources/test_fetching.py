"""Tests for service pagination. All services are stubbed; no test opens a network connection."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.response
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from refinery import LiveServices, Scope
from refinery.monitoring.fetches import summarise_service_health
from refinery.plans.ingest import ingest
from refinery.plans.refine import flatten
from refinery.sources.http import HttpClient, RetryingClient, build_page_url
from refinery.sources.paged import read_paged
from refinery.sources.pages import PAGE_KEY, check_pages, validate_runs
from tests.support.compare import collect_multiset, collect_by_key, run_query
from tests.support.rows import LOAD, feature, create_dataframe, page, pages
from tests.support.services import answer, build_service_url

URL = "https://made-up.invalid/query"


def listed(*urls):
    return create_dataframe("source_url string", zip(urls))


def replay_runs(recorded_df):
    """Replay pagination over recorded runs. Unrecorded pages get a null response."""
    run_columns = ("page_size", "source_url", "run_at")
    runs_df = recorded_df.select("run_id", *run_columns).distinct()
    responses_df = recorded_df.drop(*run_columns)
    return read_paged(
        runs_df,
        lambda requests_df: requests_df.join(responses_df, list(PAGE_KEY), "left"),
    )


def make_stub_client(outcome):
    client = HttpClient()
    client.opener = Mock(**{"open.side_effect": [outcome]})
    return client


@pytest.mark.parametrize("readers", [1, 3])
def test_ingests_every_record_from_every_service_exactly_once(product, readers):
    record_counts = {build_service_url(count): count for count in (0, 4, 5, 32)}
    pages_df = LiveServices(page_size=5, readers=readers, get=answer).pages(
        listed(*record_counts), LOAD
    )
    assert ingest(pages_df, product).failed_runs.row_count == 0
    ingested = collect_multiset(
        flatten(product.bronze.read()), "source_url", "source_object_id"
    )
    assert ingested == {
        (url, str(n)): 1 for url, count in record_counts.items() for n in range(count)
    }
    assert sorted(collect_multiset(pages_df, "source_url").values()) == [1, 1, 3, 7]


def test_request_includes_scope_filter_and_query_parameters():
    source = LiveServices(
        Scope("State", ["CA", "O'R"]), parameters={"order": "id"}, get=answer
    )
    assert json.loads(source.pages(listed(build_service_url(1)), LOAD).first().body)[
        "asked"
    ] == {
        "records": "1",
        "where": "State IN ('CA','O''R')",
        "outFields": "*",
        "returnGeometry": "true",
        "f": "json",
        "order": "id",
        "resultOffset": "0",
        "resultRecordCount": "1000",
        "timeout": 60,
    }


def test_failed_services_ingest_no_rows_and_do_not_block_others(product):
    services_df = listed(
        build_service_url(3),
        build_service_url(99, fails_at=5),
        build_service_url(99, stuck=1),
    )
    report = ingest(
        LiveServices(page_size=5, get=answer).pages(services_df, LOAD), product
    )
    assert report.landed_rows == 3
    failure_reasons = collect_by_key(report.failed_runs.rows, "outcome", "last_verdict")
    assert failure_reasons == {"FAILED": "HTTP_ERROR", "UNFINISHED": "FULL"}


def test_single_fetch_ingests_all_records_when_page_size_is_capped(product):
    record_counts = {
        build_service_url(2500, cap=500): 2500,
        build_service_url(4100, cap=700, capped_from=1000): 4100,
    }
    pages_df = LiveServices(get=answer).pages(
        listed(*record_counts, build_service_url(9, cap=4, stuck=1)), LOAD
    )
    assert collect_multiset(ingest(pages_df, product).failed_runs.rows, "outcome") == {
        ("UNFINISHED",): 1
    }
    ingested = collect_multiset(
        flatten(product.bronze.read()), "source_url", "source_object_id"
    )
    assert ingested == {
        (url, str(n)): 1 for url, count in record_counts.items() for n in range(count)
    }


def test_requests_to_capped_service_use_observed_page_limit(product):
    url = build_service_url(7, cap=3)
    _, body = answer(build_page_url(url, {}, offset=0, page_size=5), timeout=1)
    recorded_df = pages(page("capped", 0, body, size=5)).withColumn(
        "source_url", F.lit(url)
    )
    health_df = summarise_service_health(recorded_df)
    assert collect_multiset(health_df, "runs_capped", "page_limit") == {(1, 3): 1}
    pages_df = LiveServices(page_size=5, get=answer).pages(health_df, LOAD)
    requests = [
        json.loads(body)["asked"] for (body,) in collect_multiset(pages_df, "body")
    ]
    assert {params["resultRecordCount"] for params in requests} == {"3"}
    assert ingest(pages_df, product).landed_rows == 7


def test_unreachable_service_yields_one_row(hostile_dir):
    pages_df = run_query("fetch_live_pages", hostile_dir)
    assert collect_multiset(pages_df, "result_offset", "page_size", "verdict") == {
        (0, 1000, "NO_RESPONSE"): 6
    }


def test_page_request_batches_double_in_size():
    def make_full_page(offset):
        return [feature(object_id=offset), feature(object_id=offset + 1)]

    recorded = [
        page("one", 0, []),
        page("lost", 0, make_full_page(0)),
        page("late start", 2, []),
    ]
    recorded += [
        *(page("long", n, make_full_page(n)) for n in (0, 2, 4, 6)),
        page("long", 8, []),
    ]
    recorded += [page("stuck", n, make_full_page(0)) for n in (0, 2, 4, 6)]
    checked_df = check_pages(replay_runs(pages(*recorded)))
    runs_df = validate_runs(checked_df).join(
        checked_df.groupBy("run_id").count(), "run_id"
    )
    assert collect_by_key(
        runs_df, "run_id", "outcome", "last_offset", "last_verdict", "count"
    ) == {
        "one": ("COMPLETE", 0, "SHORT", 1),
        "lost": ("FAILED", 2, "NO_RESPONSE", 1 + 2),
        "late start": ("FAILED", 0, "NO_RESPONSE", 1),
        "long": ("COMPLETE", 8, "SHORT", 1 + 2 + 4),
        "stuck": ("UNFINISHED", 4, "FULL", 1 + 2),
    }


def test_empty_service_list_fetches_no_pages(empty_dir):
    assert run_query("fetch_live_pages", empty_dir).isEmpty()


def test_client_handles_success_http_error_and_timeout_without_raising():
    ok_response = urllib.response.addinfourl(
        io.BytesIO("é".encode("utf-8-sig")), {}, URL, 200
    )
    http_error = urllib.error.HTTPError(URL, 503, "busy", {}, io.BytesIO(b"later"))
    assert make_stub_client(ok_response)(URL, 1) == (200, "é")
    assert make_stub_client(http_error)(URL, 1) == (503, "later")
    assert make_stub_client(TimeoutError())(URL, 1) == (None, None)


def test_client_does_not_read_local_files(tmp_path):
    local_file = tmp_path / "page.json"
    local_file.write_text("{}")
    assert HttpClient()(local_file.as_uri(), 1) == (None, None)


@pytest.mark.parametrize(
    "statuses", [[200], [404], [None, 200], [429, 500, 200], [None, None, 503]]
)
def test_retries_only_transient_errors(statuses):
    mock_get = Mock(side_effect=[(status, "body") for status in statuses])
    assert RetryingClient(mock_get, attempts=3, first_pause_seconds=0)(URL, 1) == (
        statuses[-1],
        "body",
    )
    assert mock_get.call_count == len(statuses)

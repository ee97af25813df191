"""Concurrent HTTP requests that run on the executors during a live fetch.

This module imports nothing from the library and is pickled by value, so the library does not need
to be installed on the executors.
"""

from __future__ import annotations

import functools
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa

# Takes a URL and a timeout in seconds. Returns (status, body), both None if there is no response.
HttpGet = Callable[[str, float], tuple[int | None, str | None]]

# Responses per thread in each output batch. This bounds a task's memory usage.
_PAGES_PER_THREAD = 8
_RESPONSE_SCHEMA = pa.schema(
    {
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class HttpClient:
    """Sends one request per call. HTTP error statuses are returned rather than raised."""

    def __call__(self, url: str, timeout: float) -> tuple[int | None, str | None]:
        try:
            if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
                return None, None
            try:
                response = self.opener.open(url, timeout=timeout)
            except urllib.error.HTTPError as error_response:
                response = error_response
            with response:
                return response.status, response.read().decode("utf-8-sig", "replace")
        except (OSError, HTTPException, ValueError):
            return None, None

    @functools.cached_property
    def opener(self) -> urllib.request.OpenerDirector:
        """The URL opener, built once per task because loading CA certificates is slow."""
        https_handler = urllib.request.HTTPSHandler(
            context=ssl.create_default_context()
        )
        return urllib.request.build_opener(https_handler)


@dataclass(frozen=True)
class RetryingClient:
    """Retries with exponential backoff on a missing response, HTTP 429 or HTTP 5xx."""

    get: HttpGet
    attempts: int
    first_pause_seconds: float = 1.0

    def __call__(self, url: str, timeout: float) -> tuple[int | None, str | None]:
        status, body = self.get(url, timeout)
        for retry in range(self.attempts - 1):
            if (
                status is not None
                and status < 500
                and status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            status, body = self.get(url, timeout)
        return status, body


def build_page_url(
    source_url: str, parameters: Mapping[str, str], offset: int, page_size: int
) -> str:
    """Build the request URL for one page of a service."""
    query = {**parameters, "resultOffset": offset, "resultRecordCount": page_size}
    return f"{source_url}{'&' if '?' in source_url else '?'}{urllib.parse.urlencode(query)}"


def answer_requests(
    batches: Iterable[pa.RecordBatch],
    get: HttpGet,
    parameters: Mapping[str, str],
    timeout: float,
    threads: int,
) -> Iterator[pa.RecordBatch]:
    """Fetch each page and append ``requested_at``, ``elapsed_ms``, ``http_status`` and ``body``."""

    def fetch_page(request: dict) -> dict:
        url = build_page_url(
            request["source_url"],
            parameters,
            request["result_offset"],
            request["page_size"],
        )
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        status, body = get(url, timeout)
        elapsed_ms = (
            None if status is None else int((time.monotonic() - start_time) * 1000)
        )
        return dict(
            zip(_RESPONSE_SCHEMA.names, (requested_at, elapsed_ms, status, body))
        )

    chunk_size = threads * _PAGES_PER_THREAD
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                responses = list(pool.map(fetch_page, chunk.to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        *chunk.columns,
                        *pa.RecordBatch.from_pylist(
                            responses, _RESPONSE_SCHEMA
                        ).columns,
                    ],
                    [*chunk.schema.names, *_RESPONSE_SCHEMA.names],
                )

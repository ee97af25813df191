"""Read paginated feature services, either live over HTTP or from recorded responses."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.joins import lookup_join
from refinery.operators.shape import filter_scope, flatten_json
from refinery.scratch import MaterializedFrame, release, materialize, store_as_table
from refinery.sources import http
from refinery.sources.datasets import SCHEMAS
from refinery.sources.pages import (
    FULL,
    PAGE_KEY,
    SHORT,
    check_pages,
    validate_runs,
    explode_features,
    select_pages_to_ingest,
)
from refinery.spec import Load

cloudpickle.register_pickle_by_value(http)

PAGE_SIZE = 1000
TIMEOUT_SECONDS = 60
# Maximum number of concurrent page requests per service.
MAX_CONCURRENT_PAGES = 256

# Query parameters that request all fields and the point geometry as JSON.
_BASE_QUERY_PARAMS = {"f": "json", "outFields": "*", "returnGeometry": "true"}

_REQUEST_COLUMNS = ("run_id", "result_offset", "page_size", "source_url", "run_at")


@dataclass(frozen=True)
class Scope:
    """A source filter that selects features whose ``field`` attribute is in ``values``."""

    field: str
    values: Sequence[str]

    def where_clause(self) -> str:
        """Build the SQL predicate for the service's ``where`` parameter."""
        literals = ("'" + value.replace("'", "''") + "'" for value in self.values)
        return f"{self.field} IN ({','.join(literals)})"


def read_paged(
    runs_df: DataFrame,
    fetch_pages: Callable[[DataFrame], DataFrame],
    max_concurrent_pages: int = MAX_CONCURRENT_PAGES,
) -> DataFrame:
    """Paginate through each run's service and return the fetched pages.

    Services do not report a page count, so pages of unfinished runs are requested in batches that
    double in size. A small service needs one request, a large one is distributed across all
    readers, and fewer pages are requested past the end of a run than before it. Each batch is
    written to storage, so downstream steps and executor loss never trigger a refetch.

    A service may return fewer records than requested while reporting that more are available. The
    truncated page is recorded with its actual size, and the run resumes after it with that size.

    Args:
        runs_df: One row per fetch, with ``run_id``, ``page_size``, ``source_url`` and ``run_at``.
        fetch_pages: Fetches pages for requests, which have the same columns plus ``result_offset``.
        max_concurrent_pages: Maximum number of pages per run in one batch.
    """
    runs_df = runs_df.withColumn("next_offset", F.lit(0).cast("bigint"))
    batch_size = 1
    batch_paths = []
    while True:
        page_no = F.explode(F.sequence(F.lit(0), F.lit(batch_size - 1).cast("bigint")))
        requests_df = runs_df.withColumn("_page", page_no).withColumn(
            "result_offset", F.expr("next_offset + _page * page_size")
        )
        batch = store_as_table(fetch_pages(requests_df.select(*_REQUEST_COLUMNS)))
        unfinished_runs = materialize(_get_unfinished_runs(batch.rows))
        if (
            unfinished_runs.row_count
            and not unfinished_runs.rows.where("cut_short").isEmpty()
        ):
            batch = _adjust_truncated_pages(
                batch, unfinished_runs.where(F.col("cut_short"))
            )
        batch_paths.append(batch.folder)
        if not unfinished_runs.row_count:
            return runs_df.sparkSession.read.schema(SCHEMAS["api_pages"]).parquet(
                *batch_paths
            )
        runs_df = unfinished_runs.rows
        batch_size = min(2 * batch_size, max_concurrent_pages)


def _get_unfinished_runs(batch_df: DataFrame) -> DataFrame:
    """Return the runs that need another batch, with their ``next_offset`` and ``page_size``.

    A run continues if all its pages were full, or if its first non-full page was only truncated
    (``cut_short``). A service that ignores the offset returns the same page indefinitely, so its
    run is abandoned and later reported as unfinished.
    """
    content_hash = F.xxhash64("features")
    feature_count = F.col("feature_count")
    is_truncated = (
        (F.col("verdict") == SHORT) & F.col("more_available") & (feature_count > 0)
    )
    page_size = F.when(is_truncated, feature_count).otherwise(F.col("page_size"))
    page = F.struct(
        "result_offset", page_size.alias("page_size"), is_truncated.alias("cut_short")
    )
    runs_df = (
        check_pages(batch_df)
        .groupBy("run_id", "source_url", "run_at")
        .agg(
            F.min(F.when(F.col("verdict") != FULL, page)).alias("stop"),
            F.max(page).alias("last"),
            ((F.count("*") == 1) | (F.min(content_hash) != F.max(content_hash))).alias(
                "advances"
            ),
        )
        .where(F.coalesce("stop.cut_short", "advances"))
        .withColumn("last", F.coalesce("stop", "last"))
        .select("run_id", "source_url", "run_at", "last.*")
    )
    return runs_df.withColumn("next_offset", F.expr("result_offset + page_size"))


def _adjust_truncated_pages(
    batch: MaterializedFrame, truncated_pages: MaterializedFrame
) -> MaterializedFrame:
    """Set each truncated page's size to its actual record count and drop the run's later pages.

    The later pages start at the wrong offsets, so their records are requested again.
    """
    truncated_pages = truncated_pages.select(
        "run_id", F.struct("result_offset", "page_size").alias("cut")
    )
    page_size = F.expr(
        "if(result_offset = cut.result_offset, cut.page_size, page_size)"
    )
    pages_df = lookup_join(batch.rows, truncated_pages, ["run_id"], "left").withColumn(
        "page_size", page_size
    )
    aligned_df = pages_df.where("cut IS NULL OR result_offset <= cut.result_offset")
    adjusted_batch = store_as_table(aligned_df.drop("cut"))
    release(batch)
    return adjusted_batch


@dataclass(frozen=True)
class LiveServices:
    """Fetches feature services over HTTP.

    Attributes:
        scope: Filter that the services apply server-side.
        readers: Number of tasks that send requests. Defaults to one per core.
        threads: Concurrent requests per reader.
        pages_at_once: Maximum number of concurrent requests per service.
        attempts: Maximum attempts per page on a missing response, HTTP 429 or HTTP 5xx.
        parameters: Additional query parameters, such as a sort order for stable pagination.
        get: Sends a single request. Override it to add authentication.
    """

    scope: Scope | None = None
    page_size: int = PAGE_SIZE
    timeout: float = TIMEOUT_SECONDS
    readers: int | None = None
    threads: int = 4
    pages_at_once: int = MAX_CONCURRENT_PAGES
    attempts: int = 1
    parameters: Mapping[str, str] = field(default_factory=dict)
    get: http.HttpGet = field(default_factory=http.HttpClient)

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError("A page must hold at least one record")
        if self.pages_at_once < 2:
            raise ValueError(
                "It takes two pages at once to notice a service that ignores offsets"
            )

    def pages(self, services_df: DataFrame, load: Load) -> DataFrame:
        """Fetch each ``source_url`` once and return every request with its response.

        Each service's run ID is derived from the load's, so rerunning a load never ingests a run
        twice. The optional ``page_limit`` column caps the page size for each service.
        """
        limit = (
            F.col("page_limit")
            if "page_limit" in services_df.columns
            else F.lit(self.page_size)
        )
        page_size = F.least(
            F.min(F.when(limit > 0, limit)), F.lit(self.page_size)
        ).cast("int")
        runs_df = services_df.groupBy("source_url").agg(
            F.concat_ws("-", F.lit(load.run_id), F.md5("source_url")).alias("run_id"),
            page_size.alias("page_size"),
            F.lit(load.at).alias("run_at"),
        )
        return read_paged(runs_df, self.answer, self.pages_at_once)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the requested pages, distributing the requests evenly across reader tasks."""
        where = self.scope.where_clause() if self.scope else "1=1"
        fetch = functools.partial(
            http.answer_requests,
            get=http.RetryingClient(self.get, self.attempts),
            parameters={"where": where, **_BASE_QUERY_PARAMS, **self.parameters},
            timeout=self.timeout,
            threads=self.threads,
        )
        num_partitions = (
            self.readers or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        return requests_df.repartition(num_partitions, *PAGE_KEY).mapInArrow(
            fetch, SCHEMAS["api_pages"]
        )


@dataclass(frozen=True)
class RecordedServices:
    """Reads feature services from recorded responses.

    Attributes:
        location: Path to Parquet data with the ``api_pages`` schema.
        scope: Filter that the source applies before returning features.
        readers: Number of tasks that explode pages. By default, Spark chooses based on data size.
    """

    spark: SparkSession
    location: str
    scope: Scope | None = None
    readers: int | None = None

    def pages(self) -> DataFrame:
        """Read all recorded pages."""
        return self.spark.read.schema(SCHEMAS["api_pages"]).parquet(self.location)

    def features(self, fields: Mapping[str, str] | None = None) -> DataFrame:
        """Return one row per in-scope feature of each complete run, with its page's columns.

        Some services ignore the filter, so it is applied here, after each page has been validated
        on its unfiltered features. The same JSON parse also extracts ``fields``, as in
        ``flatten_json``.
        """
        pages_df = self.pages()
        json_paths = dict(fields or {})
        runs = materialize(validate_runs(check_pages(pages_df)))
        features_df = explode_features(
            select_pages_to_ingest(pages_df, runs, self.readers)
        )
        if self.scope is None:
            return (
                flatten_json(features_df, "raw_payload", json_paths)
                if json_paths
                else features_df
            )
        json_paths["_scope"] = f"attributes.{self.scope.field}"
        flattened_df = flatten_json(features_df, "raw_payload", json_paths)
        return filter_scope(flattened_df, "_scope", self.scope.values).drop("_scope")

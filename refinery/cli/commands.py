"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, STATE_ATTRIBUTE
from refinery.operators.reports import count_layer_rows
from refinery.operators.small import create_small_dataframe
from refinery.plans.backfill import backfill
from refinery.plans.compaction import compact
from refinery.plans.gold import get_retired_chapters
from refinery.plans.layout import declare_bronze, register_product, set_up
from refinery.plans.ledger import exclude_withdrawn_runs
from refinery.plans.migration import add_points
from refinery.plans.objects import refresh_objects
from refinery.plans.refresh import refresh
from refinery.plans.settings import with_rule_table, with_state_settings
from refinery.plans.withdrawal import withdraw
from refinery.queries import get_registered_queries
from refinery.session import build_session
from refinery.sources.datasets import stream_dataset
from refinery.sources.feature_files import write_feature_files
from refinery.sources.lakehouse import Lakehouse, Product
from refinery.sources.paged import LiveServices, RecordedServices, Scope
from refinery.sources.tables import restore_snapshot
from refinery.spec import Load, ProductSpec
from refinery.streaming import landing, layers, monitors
from refinery.streaming.runner import StreamJob

STREAM_JOBS = ("bronze", "silver", "gold", "rejects", "quality", "fixes")


def run_setup(options: Namespace) -> None:
    """Create the silver and gold tables."""
    product = _get_product(options)
    set_up(product, options.reset)
    print(f"Declared {product.silver.name} and {product.gold.name}")


def run_refresh(options: Namespace) -> None:
    """Load API pages into bronze, then refresh silver and gold."""
    product = _get_product(options)
    spec = _build_spec(options)
    load = _build_load(options)
    report = refresh(
        product.lakehouse,
        product.name,
        _fetch_pages(options, product, spec, load),
        load,
        spec,
        stop_after=options.stop_after,
        all_or_nothing=options.all_or_nothing,
        incremental=options.incremental,
        retired=(
            get_retired_chapters(_read_parquet(options.registry))
            if options.registry
            else None
        ),
    )
    failed_runs = report.ingested.failed_runs
    print(
        f"Landed {report.ingested.landed_rows} rows; {failed_runs.row_count} runs failed"
    )
    if failed_runs.row_count:
        failed_runs.rows.show(truncate=False)
    if report.view_rows is not None:
        print(f"{product.view.name} has {report.view_rows} rows")


def run_refresh_all(options: Namespace) -> None:
    """Refine and publish each object in a shared log separately."""
    log_df = _read_parquet(options.log)
    services_df = _read_parquet(options.services)
    for product in refresh_objects(
        _build_lakehouse(options),
        log_df,
        services_df,
        _build_load(options),
        _build_spec(options),
    ):
        print(f"Published {product.view.name}")


def run_stream(options: Namespace) -> None:
    """Run a streaming job that updates a layer or monitoring table."""
    job = _build_stream_job(options, _get_product(options), _build_spec(options))
    job.start(options.interval).awaitTermination()


def run_backfill(options: Namespace) -> None:
    """Backfill gold to the state that weekly refreshes would have produced."""
    product = register_product(_get_product(options))
    print(f"{product.view.name} has {backfill(product, _build_spec(options))} rows")


def run_compact(options: Namespace) -> None:
    """Archive the old bronze rows that silver no longer needs."""
    retained_count, archived_count = compact(
        register_product(_get_product(options)), options.before, _build_spec(options)
    )
    print(f"Archived {archived_count} rows; {retained_count} stay live")


def run_restore(options: Namespace) -> None:
    """Roll back gold to an earlier snapshot."""
    gold_table = register_product(_get_product(options)).gold
    print(
        f"{gold_table.name} has {restore_snapshot(gold_table, options.snapshot)} rows"
    )


def run_withdraw(options: Namespace) -> None:
    """Remove published runs from silver and gold, and exclude them from future loads."""
    product = register_product(_get_product(options))
    runs_df = _read_parquet(options.runs)
    baseline_df = _read_parquet(options.baseline)
    print(
        f"Withdrew {withdraw(product, runs_df, baseline_df, _build_load(options), _build_spec(options))} runs"
    )


def run_add_points(options: Namespace) -> None:
    """Backfill longitude and latitude in gold alongside the coordinate ratio."""
    product = register_product(_get_product(options))
    was_migrated = add_points(product, _read_parquet(options.registry))
    print(f"{product.gold.name} {'now' if was_migrated else 'already'} has coordinates")


def run_export(options: Namespace) -> None:
    """Export silver as newline-delimited GeoJSON, partitioned by state."""
    print(
        write_feature_files(
            register_product(_get_product(options)).silver.read(), options.to
        )
    )


def run_status(options: Namespace) -> None:
    """Count each table's rows, and list the superseded snapshots that are safe to expire."""
    tables = register_product(_get_product(options)).tables()
    count_layer_rows({name: table.read() for name, table in tables.items()}).show()
    for table in tables.values():
        for snapshot in table.snapshots()[:-1]:
            print(f"Superseded: {snapshot}")


def run_query(options: Namespace) -> None:
    """Run a query against a directory of input tables."""
    result_df = get_registered_queries()[options.name](
        _get_spark_session(), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def list_queries(_: Namespace) -> None:
    """List the registered queries."""
    for name, query in get_registered_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_parquet(path: str) -> DataFrame:
    return _get_spark_session().read.parquet(path)


def _build_lakehouse(options: Namespace) -> Lakehouse:
    return Lakehouse(
        _get_spark_session(), options.root, options.prefix, options.user_owned
    )


def _get_product(options: Namespace) -> Product:
    return _build_lakehouse(options).product(options.object)


def _build_load(options: Namespace) -> Load:
    default_load = Load()
    return Load(
        options.run_id or default_load.run_id, options.load_time or default_load.at
    )


def _build_spec(options: Namespace) -> ProductSpec:
    spec = (
        with_state_settings(_read_parquet(options.states))
        if options.states
        else CHAPTERS
    )
    return (
        with_rule_table(_read_parquet(options.rules), spec) if options.rules else spec
    )


def _fetch_pages(
    options: Namespace, product: Product, spec: ProductSpec, load: Load
) -> DataFrame:
    if options.pages:
        return RecordedServices(product.spark, options.pages).pages()
    if options.url:
        services_df = create_small_dataframe(
            product.spark, zip(options.url), "source_url string"
        )
    else:
        services_df = _read_parquet(options.services).where(
            F.lower("object_name") == product.name
        )
    source = LiveServices(Scope(STATE_ATTRIBUTE, spec.scope), attempts=options.attempts)
    return source.pages(services_df, load)


def _build_stream_job(
    options: Namespace, product: Product, spec: ProductSpec
) -> StreamJob:
    def read_input_stream(table_name: str) -> DataFrame:
        if not options.data:
            raise SystemExit(
                f"The {options.job} stream reads {table_name}, so it needs --data"
            )
        return stream_dataset(product.spark, options.data, table_name)

    if options.job == "bronze":
        return landing.stream_to_bronze(read_input_stream("api_pages"), product)
    declare_bronze(product)
    bronze_df = exclude_withdrawn_runs(product.bronze.stream(), product)
    match options.job:
        case "silver":
            return layers.stream_to_silver(
                bronze_df, product, _build_load(options), spec
            )
        case "gold":
            return layers.stream_to_gold(bronze_df, product, spec)
        case "rejects":
            return monitors.stream_reject_feed(bronze_df, product, spec)
        case "quality":
            return monitors.stream_weekly_quality(bronze_df, product, spec)
    return monitors.stream_answered_rejects(
        bronze_df, read_input_stream("chapter_corrections"), product, spec
    )

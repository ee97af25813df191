"""Input tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.folders import create_file_stream_reader, escape_glob

# Explicit schemas avoid schema inference from file footers and are required for streaming reads.
SCHEMAS = {
    "api_pages": """
        run_id string, result_offset bigint, page_size int, source_url string, run_at timestamp,
        requested_at timestamp, elapsed_ms int, http_status int, body string""",
    "chapter_bronze": """
        raw_payload string, source_url string, run_id string, ingest_date timestamp""",
    "chapter_corrections": """
        correction_id bigint, chapter_id string, chapter_name string, city string,
        longitude double, latitude double, made_at timestamp""",
    "chapter_gold": """
        chapter_id string, chapter_name string, city string, state string,
        longitude_latitude double, lastloaddate timestamp, state_code string, dq_warnings string,
        dq_status string""",
    "chapter_registry": """
        object_id bigint, source_url string,
        attrs struct<chapter_id: string, chapter_name: string, city: string, state: string,
                     status: string, merged_into: string, members: int>,
        geom struct<x: double, y: double>, edited_at timestamp""",
    "duplicate_reviews": """
        review_id bigint, chapter_id_a string, chapter_id_b string, same_chapter boolean,
        queued_at timestamp""",
    "feature_services": """
        source_url string, source_name string, object_name string, poll_days int""",
    "quality_rules": """
        rule_no bigint, severity string, field_name string, test_kind string, low double,
        high double, banned array<string>, reason string""",
    "state_settings": """
        state_code string, aliases array<string>, must_have_rows boolean,
        outline array<struct<x: double, y: double>>""",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as a file stream that picks up both existing and new files."""
    # The file stream source rejects a plain path to a single file but accepts a matching glob.
    pattern = dataset_path(escape_glob(str(data_dir)), f"{{{name}}}")
    return create_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(pattern)

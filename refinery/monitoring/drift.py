"""Schema drift monitoring: discover payload fields without a predefined schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import map_lookup
from refinery.operators.shape import parse_object

# Maps Spark type names to JSON types. Any type not listed is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def profile_payload_fields(
    bronze: DataFrame, parents: Sequence[str] = ("attributes", "geometry")
) -> DataFrame:
    """Profile each field name and JSON type found directly under ``parents``.

    Reports row and service counts and first and last seen times. A service's rows mostly share one
    schema, so rows are aggregated by schema first and only the few distinct schemas are exploded.
    """
    schema = (
        f"struct<{', '.join(f'{parent}: map<string, variant>' for parent in parents)}>"
    )
    schema_counts = (
        parse_object(bronze, "raw_payload", schema, "document")
        .withColumn("shape", F.array(*map(_infer_json_schema, parents)))
        .groupBy("source_url", "shape")
        .agg(
            F.count("*").alias("rows"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )
    name = F.col("member_name")
    position = F.col("member_no") + 1
    json_type = F.coalesce(
        map_lookup(F.element_at("types", position), _JSON_TYPES), F.lit("number")
    )
    fields = (
        schema_counts.select("*", F.inline("shape"))
        .select("*", F.posexplode("names").alias("member_no", "member_name"))
        # For duplicate keys, keep the first occurrence.
        .where(F.array_position("names", name) == position)
        .withColumn("json_type", json_type)
    )
    return fields.groupBy("parent_name", "member_name", "json_type").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("source_url").alias("service_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _infer_json_schema(parent: str) -> Column:
    """Return the ``names`` and top-level ``types`` of the fields directly under ``parent``."""

    def top_level_type(value: Column) -> Column:
        return F.substring_index(F.schema_of_variant(value), "<", 1)

    fields = F.col("document")[parent]
    needs_fallback = fields.isNull() & F.col("document").isNotNull()
    string_fields = F.from_json("raw_payload", f"{parent} map<string, string>")[parent]
    values = F.when(needs_fallback, _typed_placeholder_values(parent)).otherwise(
        F.map_values(fields)
    )
    return F.struct(
        F.lit(parent).alias("parent_name"),
        F.when(needs_fallback, F.map_keys(string_fields))
        .otherwise(F.map_keys(fields))
        .alias("names"),
        F.transform(values, top_level_type).alias("types"),
    )


def _typed_placeholder_values(parent: str) -> Column:
    """Return same-typed placeholders for a parent's values, for when variant parsing fails.

    Spark rejects any variant containing an object with duplicate keys. As a workaround, all strings
    are emptied and each object is rewritten as a single array field of alternating keys and values.
    """
    json_text = F.get_json_object("raw_payload", f"$.{parent}")
    json_text = F.regexp_replace(json_text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', '""')
    for old, new in ((":", ","), ("{", '{"all":['), ("}", "]}")):
        json_text = F.replace(json_text, F.lit(old), F.lit(new))
    return F.filter(
        F.from_json(json_text, "all array<variant>")["all"], lambda _, i: i % 2 == 1
    )

"""Apply manual corrections to chapters and extract optional attributes from the raw payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import CHAPTERS, KEY
from refinery.functions.text import is_missing, parse_epoch_millis, to_unsigned_integer
from refinery.operators.shape import parse_object
from refinery.plans.refine import add_quality_tags
from refinery.spec import ProductSpec

CORRECTABLE_COLUMNS = ("chapter_name", "city", "longitude", "latitude")

# Optional attributes, using the source field names. Numbers are read as strings, quoted or not.
_EXTRA_ATTRIBUTES_SCHEMA = """struct<attributes: struct<
    Members: string, EditDate: string, Tags: array<string>, Mailing: struct<City: string>,
    Notes: string>>"""


def overlay_corrections(
    tagged_df: DataFrame, corrections_df: DataFrame, spec: ProductSpec = CHAPTERS
) -> DataFrame:
    """Apply the latest correction per chapter and field, then rerun the data quality checks.

    Corrections apply regardless of age, and an invalid one can quarantine a chapter. The result
    also includes ``status_before`` and ``correction_count``.
    """
    ordering_key = F.struct("made_at", "correction_id")
    latest_corrections_df = (
        corrections_df.where(~is_missing(KEY))
        .groupBy(KEY)
        .agg(
            F.count_distinct("correction_id").alias("correction_count"),
            *(
                F.max_by(column, F.when(F.col(column).isNotNull(), ordering_key)).alias(
                    f"fixed_{column}"
                )
                for column in CORRECTABLE_COLUMNS
            ),
        )
    )
    corrected_df = (
        tagged_df.join(latest_corrections_df, KEY, "left")
        .withColumns(
            {
                column: F.coalesce(f"fixed_{column}", column)
                for column in CORRECTABLE_COLUMNS
            }
        )
        .withColumn("status_before", F.col("dq_status"))
        .fillna(0, ["correction_count"])
        .drop(*(f"fixed_{column}" for column in CORRECTABLE_COLUMNS))
    )
    return add_quality_tags(corrected_df, spec)


def with_extra_attributes(chapters_df: DataFrame) -> DataFrame:
    """Add ``members``, ``edited_at``, ``tags``, ``mailing_city`` and ``notes_length``.

    A missing or malformed attribute becomes null without affecting the others.
    """
    attributes = F.col("_payload.attributes")
    extra_columns = {
        "members": to_unsigned_integer(attributes["Members"], 9).cast("int"),
        "edited_at": parse_epoch_millis(attributes["EditDate"]),
        "tags": attributes["Tags"],
        "mailing_city": attributes["Mailing"]["City"],
        "notes_length": F.length(attributes["Notes"]),
    }
    parsed_df = parse_object(
        chapters_df, "raw_payload", _EXTRA_ATTRIBUTES_SCHEMA, "_payload"
    )
    return parsed_df.withColumns(extra_columns).drop("_payload")

"""Field mappings, scope, data quality rules and table schemas for the campus chapter product."""

from __future__ import annotations

from refinery.operators.quality import (
    Rule,
    rule_coordinates,
    rule_not_empty,
    rule_not_null,
    rule_not_placeholder,
    rule_required_key,
)
from refinery.spec import ProductSpec

KEY = "chapter_id"
# Source attribute used to filter service requests to in-scope states.
STATE_ATTRIBUTE = "State"

# Reason strings written to dq_fail and dq_warnings.
MISSING_ID = "FAIL: chapter_id missing"
INVALID_COORDINATES = "FAIL: INVALID_COORDINATES"
MISSING_NAME = "MISSING_OR_UNKNOWN_CHAPTER_NAME"
MISSING_STATE = "MISSING_OR_UNKNOWN_STATE"
MISSING_CITY = "MISSING_OR_UNKNOWN_CITY"

# Placeholder that services send for an unknown city, in upper case.
UNKNOWN_CITY = "UNKNOWN"


def built_in_rules() -> list[Rule]:
    """Return rules that require an id and valid coordinates and warn on missing name, state or city."""
    return [
        rule_required_key(KEY, MISSING_ID),
        rule_coordinates("longitude", "latitude", INVALID_COORDINATES),
        rule_not_empty("chapter_name", MISSING_NAME),
        rule_not_null("state", MISSING_STATE),
        rule_not_placeholder("city", ["", UNKNOWN_CITY], MISSING_CITY),
    ]


CHAPTERS = ProductSpec(
    # JSON path of each column in the source feature payload.
    fields={
        "chapter_id": "attributes.ChapterID",
        "chapter_name": "attributes.University_Chapter",
        "city": "attributes.City",
        "state": "attributes.State",
        "source_object_id": "attributes.OBJECTID",
        "longitude": "geometry.x",
        "latitude": "geometry.y",
    },
    types={"longitude": "double", "latitude": "double"},
    # The accepted spellings of the three West Coast states.
    aliases={
        "CA": "CA",
        "CALIFORNIA": "CA",
        "OR": "OR",
        "OREGON": "OR",
        "WA": "WA",
        "WASHINGTON": "WA",
    },
    scope=("CA", "OR", "WA"),
    required_states=("CA",),
    rules=built_in_rules,
)

# Gold stores the longitude-to-latitude ratio in this column instead of the coordinates.
COORDINATE_RATIO_COLUMN = "longitude/latitude"
# Alias used outside the lakehouse layers, where a slash would need quoting.
SANITIZED_COORDINATE_RATIO_COLUMN = "longitude_latitude"

# The columns of each layer, in schema order.
BRONZE_COLUMNS = ("raw_payload", "source_url", "run_id", "ingest_date")
SILVER_COLUMNS = (
    "raw_payload",
    "source_url",
    "run_id",
    "ingest_date",
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    "source_object_id",
    "longitude",
    "latitude",
    "lastloaddate",
    "ingest_run_id",
    "state_code",
    "dq_fail",
    "dq_warnings",
    "dq_status",
)
DECLARED_SILVER_COLUMNS = (
    "raw_payload",
    "source_url",
    "run_id",
    "lastloaddate",
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    "source_object_id",
    "longitude",
    "latitude",
    "ingest_run_id",
    "state_code",
    "dq_fail",
    "dq_warnings",
    "dq_status",
)
QUARANTINE_COLUMNS = (
    "ingest_run_id",
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    "state_code",
    "source_object_id",
    "longitude",
    "latitude",
    "dq_fail",
    "dq_warnings",
    "dq_status",
    "lastloaddate",
    "raw_payload",
)
VIEW_COLUMNS = (
    "chapter_id",
    "chapter_name",
    "city",
    "state",
    COORDINATE_RATIO_COLUMN,
    "lastloaddate",
    "state_code",
)
GOLD_COLUMNS = (*VIEW_COLUMNS, "dq_warnings", "dq_status")
# Columns added to gold by the coordinate backfill.
POINT_COLUMNS = ("longitude", "latitude", "point_source")
# Audit columns that only identify the load that wrote a silver row.
LOAD_METADATA_COLUMNS = ("lastloaddate", "ingest_run_id")
# Composite key that identifies a run.
RUN_KEY = ("source_url", "run_id")

# A change to any of these columns creates a new version of a chapter.
TRACKED_COLUMNS = ("chapter_name", "city", "state_code", "longitude", "latitude")

# The data type and catalog comment of every stored column.
COLUMN_CATALOG = {
    "raw_payload": ("string", "The feature as the service delivered it, in JSON"),
    "source_url": ("string", "The service that delivered the feature"),
    "run_id": ("string", "The fetch that landed the feature"),
    "ingest_date": ("timestamp", "When that fetch landed"),
    "chapter_id": ("string", "Business key; case and spaces count"),
    "chapter_name": ("string", "The chapter's name, untrimmed"),
    "city": ("string", "The chapter's city, untrimmed"),
    "state": ("string", "The state as the service spelled it"),
    "source_object_id": ("string", "The service's own row id"),
    "longitude": ("double", "Degrees east"),
    "latitude": ("double", "Degrees north"),
    "point_source": (
        "string",
        "Where the point was found: SILVER, BRONZE, REGISTRY or NONE",
    ),
    COORDINATE_RATIO_COLUMN: (
        "double",
        "Longitude divided by latitude; null where latitude is 0",
    ),
    "lastloaddate": ("timestamp", "When a load last wrote this row"),
    "ingest_run_id": ("string", "The refinement that wrote this row"),
    "state_code": ("string", "Two-letter postal code of the state"),
    "dq_fail": ("string", "Reasons for rejecting the row, joined by semicolons"),
    "dq_warnings": ("string", "Reasons for doubting the row, joined by semicolons"),
    "dq_status": ("string", "OK, WARNING or QUARANTINED"),
}

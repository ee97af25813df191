"""Small adversarial input tables with dirty data that still conforms to their schemas.

All data is synthetic, including the deliberately corrupted JSON. Values are drawn from
low-cardinality lists so that ties, duplicates and shared keys are common.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refinery.chapters import CHAPTERS
from refinery.sources.datasets import SCHEMAS, dataset_path

ABSENT = object()

EDGE_CASE_IDS = [
    " ",
    "ca-1",
    "CA-1 ",
    "TBD",
    "007",
    "É-1",
    "É-1",
    "Ａ",
    "\U0001f393",
    'Q"\n',
]
IDS = [*(f"CA-{n}" for n in range(90)), *EDGE_CASE_IDS]
NAMES = [
    "Alder College",
    "alder college ",
    "Alder Colege",
    "Aldèr Collage",
    "Birch State",
    "Birch",
    "\U0001f393 Birch",
    "x",
    " ",
    "",
    None,
    "UNKNOWN",
    'The "North"\tCampus\\',
    "ÖSTER",
    "öster",
]
CITIES = [
    "Fresno",
    " fresno",
    "FRESNO ",
    "Bend",
    "Río",
    "Río",
    " ",
    "",
    None,
    "unKnown",
]
EDGE_CASE_STATES = ["ca", "California", "oregon", " CA", "NV", "Nev.", "NW", "", None]
STATES = [*["CA", "OR", "WA"] * 4, *EDGE_CASE_STATES]
POINTS = [
    (180, -90),
    (-180, 90),
    (0, 0),
    (-120.0, 0),
    (-120.0, -0.0),
    (179.9999, 10),
    (-179.9999, 10),
    (10, 89.9999),
    (-170, 89.9999),
    (-180.0001, 40),
    (38.5, -121.5),
    (-13358338.9, 4865942.3),
    (1000, -20037508),
    (999, 5000),
    (" -120.5 ", "38"),
    ("-1.2e2", "4E1"),
    ("NaN", 40),
    (-120, "Infinity"),
    ("west", 40),
    ("-120,5", 40),
    ("", 40),
    (None, 40),
    (ABSENT, ABSENT),
]
SERVICE_URLS = [f"made-up://service/{n}" for n in range(7)]
# Day, week and month boundaries, plus the start of daylight saving time.
EDGES = [(2, 1, 0), (3, 1, 0), (3, 8, 10), (3, 16, 0), (3, 30, 0), (4, 1, 0)]
TIMESTAMPS = [
    *(
        datetime(2026, 1, 5, 2, tzinfo=UTC) + timedelta(days=days)
        for days in (0, 1, 7, 35, 49, 92)
    ),
    *(
        datetime(2026, *boundary, tzinfo=UTC) - timedelta(microseconds=offset_us)
        for boundary in EDGES
        for offset_us in (0, 1)
    ),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "upstream reset",
    "{'attributes': {}}",
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> Path:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_path(data_dir, name)
        )
    return data_dir


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    generators = {
        "api_pages": _generate_page_rows,
        "chapter_bronze": _generate_bronze_rows,
        "chapter_corrections": _generate_correction_rows,
        "chapter_gold": _generate_gold_rows,
        "chapter_registry": _generate_registry_rows,
        "duplicate_reviews": _generate_review_rows,
        "feature_services": _generate_service_rows,
        "quality_rules": _generate_rule_rows,
        "state_settings": _generate_state_rows,
    }
    tables = {name: generate(random) for name, generate in generators.items()}
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _add_duplicates(rows: list[tuple], random: Random) -> list[tuple]:
    return rows + random.choices(rows, k=len(rows) // 5)


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _generate_point(random: Random) -> tuple[float, float]:
    longitude, latitude = random.choice(
        [(-120, 38), (-122, 44), (-120, 47.5), (-116, 39)]
    )
    jitter = random.choice([0, 0.001, 0.05])
    return tuple(
        round(axis + random.uniform(-jitter, jitter), 6)
        for axis in (longitude, latitude)
    )


def _generate_feature(random: Random) -> dict:
    choice = random.choice
    x, y = choice(POINTS) if random.random() < 0.3 else _generate_point(random)
    edge_case_oids = [None, ABSENT, "n/a", "0042", -3, 10**18, 2**40, 9, 10]
    attributes = {
        "OBJECTID": (
            choice(edge_case_oids) if random.random() < 0.02 else random.randrange(5000)
        ),
        "ChapterID": choice(
            [choice(IDS)] * 5 + ["CA-0", "CA-0", choice([None, "", ABSENT, 7])]
        ),
        "University_Chapter": choice(NAMES),
        "City": choice(CITIES),
        "State": choice(STATES),
        "Members": choice(
            [12, "12", "012", -1, 1.5, 10**9, "many", " 3", True, None, ABSENT]
        ),
        "EditDate": choice(
            [1767225600123, "1767225600000", 0, -5, 10**13, "today", [1], ABSENT]
        ),
        "Tags": choice([["b", "a"], [], "a,b", {"a": 1}, 3, None, ABSENT, ABSENT]),
        "Mailing": choice(
            [{"City": "Salem", "State": "OR"}, {}, "PO Box", [], None, ABSENT]
        ),
        "Notes": choice(["an error \U0001f393\n", "", None, ABSENT, ABSENT]),
    }
    attributes = _drop_absent_fields(attributes)
    if random.random() < 0.02:
        attributes = {name.lower(): value for name, value in attributes.items()}
    feature = {
        "attributes": attributes,
        "geometry": _drop_absent_fields({"x": x, "y": y}),
    }
    if random.random() < 0.06:
        feature[choice(list(feature))] = choice(
            [None, ABSENT, "none", "", 5, [], [{"x": 1, "y": 2}]]
        )
    return _drop_absent_fields(dict(random.sample(list(feature.items()), 2)))


def _payload(random: Random) -> str | None:
    text = json.dumps(_generate_feature(random), ensure_ascii=random.random() < 0.5)
    if random.random() > 0.08:
        return text
    truncated = [text[:-1], text[: len(text) // 2]]
    corrupted = [*truncated, text + "}", text + text, f"[{text}]", f" {text}\n"]
    return random.choice([*MALFORMED_PAYLOADS, *corrupted])


def _generate_bronze_rows(random: Random) -> list[tuple]:
    rows = []
    for service in SERVICE_URLS[:-1]:
        payloads = [_payload(random) for _ in range(25)]
        for run_at in random.choices(TIMESTAMPS, k=12):
            run_id = f"run-{random.randrange(200)}"
            payloads = [
                _payload(random) if random.random() < 0.3 else text for text in payloads
            ]
            for text in random.sample(payloads, random.choice([1, 8, 24, 25, 25])):
                ingested_at = (
                    random.choice(TIMESTAMPS) if random.random() < 0.01 else run_at
                )
                rows.append((text, service, run_id, ingested_at))
    return _add_duplicates(rows, random)


def _generate_response(
    random: Random, feature_count: int
) -> tuple[int | None, str | None]:
    malformed_features = [None, 5, "text", "{}", [1], {}]
    features = [
        (
            random.choice(malformed_features)
            if random.random() < 0.03
            else _generate_feature(random)
        )
        for _ in range(feature_count)
    ]
    has_more = random.choice([True, False, "true", 1, None, ABSENT, ABSENT])
    body = json.dumps(
        _drop_absent_fields({"features": features, "exceededTransferLimit": has_more})
    )
    if random.random() > 0.15:
        return random.choice([200, 200, 200, 304, 399]), body
    errors = [
        None,
        "down",
        [],
        {"code": 500},
        {"code": "500"},
        {"code": 5.5},
        {"code": -(2**40)},
    ]
    bodies = [
        *MALFORMED_PAYLOADS,
        "<html></html>",
        "{}",
        '{"Error": 1}',
        '{"features": null}',
        body[:-1],
        '{"features": {}}',
        '{"features": "[]"}',
        '{"features": ""}',
        body + "x",
        f"[{body}]",
        *(json.dumps({"features": features, "error": error}) for error in errors),
    ]
    return random.choice(
        [(None, None), (400, body), *[(200, random.choice(bodies))] * 6]
    )


def _generate_page_rows(random: Random) -> list[tuple]:
    pages = {}
    for run_no in range(170, 370):
        run_id = f"run-{run_no}"
        service = random.choice(SERVICE_URLS)
        run_at = TIMESTAMPS[5] + timedelta(days=random.randrange(-1, 3))
        offset, last_page = 0, random.randrange(4)
        for page_no in range(last_page + random.choice([0, 1, 1, 1, 1, 3])):
            size = random.choice([1, 2, 3])
            is_full = page_no < last_page
            feature_count = (
                size + (random.random() < 0.1) if is_full else random.randrange(size)
            )
            status, body = _generate_response(random, feature_count)
            elapsed_ms = random.choice([None, 5, 2**31 - 1])
            pages[run_id, offset] = (
                run_id,
                offset,
                size,
                service,
                run_at,
                run_at,
                elapsed_ms,
                status,
                body,
            )
            offset += size + random.choice([0] * 20 + [-1, 1])
    return _add_duplicates(list(pages.values()), random)


def _generate_correction_rows(random: Random) -> list[tuple]:
    choice = random.choice
    rows = [
        (
            correction_id,
            choice([*IDS, *["CA-0"] * 20, None, "", "never-seen"]),
            choice([None, None, "Fixed", ""]),
            choice([None, None, "Salem", "Unknown"]),
            choice([None, None, -121.0, 500.0, math.nan]),
            choice([None, None, 41.0, -91.0]),
            choice(TIMESTAMPS) + timedelta(days=choice([0, 3, 14])),
        )
        for correction_id in range(200)
    ]
    return _add_duplicates(rows, random)


def _generate_gold_rows(random: Random) -> list[tuple]:
    choice = random.choice
    timestamps = [datetime(2025, 6, 1, tzinfo=UTC), datetime(2026, 5, 1, tzinfo=UTC)]
    return [
        (
            chapter_id,
            choice(NAMES),
            choice(CITIES),
            choice(["CA", "oregon"]),
            choice([None, math.nan, -120 / 38]),
            choice(timestamps),
            choice(["CA", "OR", "NV", "ALL"]),
            choice(["", "MISSING_OR_UNKNOWN_CITY"]),
            choice(["OK", "WARNING"]),
        )
        for chapter_id in [*random.sample(IDS, 70), "", "closed-long-ago"]
    ]


def _generate_registry_rows(random: Random) -> list[tuple]:
    choice = random.choice
    rows = []
    for object_id in range(170):
        attrs = (
            choice([*IDS, None, ""]),
            choice(NAMES),
            choice(CITIES),
            choice(STATES),
            choice(["ACTIVE", "ACTIVE", "active", "CLOSED", None]),
            choice([None, "", "never-seen", *[choice(IDS)] * 12]),
            choice([None, 3]),
        )
        geom = choice(
            [None, (None, 38.0), (math.nan, math.nan), *[_generate_point(random)] * 5]
        )
        service = choice(SERVICE_URLS)
        attrs = choice([None, *[attrs] * 20])
        rows.append((object_id, service, attrs, geom, choice(TIMESTAMPS[:3])))
    return rows


def _generate_review_rows(random: Random) -> list[tuple]:
    choice = random.choice
    return [
        (
            review_id,
            choice(IDS),
            choice([*IDS, ""]),
            choice([True, False, None]),
            choice(TIMESTAMPS),
        )
        for review_id in range(200)
    ]


def _generate_service_rows(random: Random) -> list[tuple]:
    names = [
        "Chapters",
        "chapters",
        "chapters_quarantine",
        "7",
        "no spaces",
        "chapters\n",
    ]
    poll_intervals = random.sample([None, 0, -1, 1, 7, 2**31 - 1], len(names))
    return [
        (service, random.choice([None, "publisher"]), name, poll_days)
        for service, name, poll_days in zip(
            SERVICE_URLS[1:], names, poll_intervals, strict=True
        )
    ]


def _generate_rule_rows(random: Random) -> list[tuple]:
    choice = random.choice
    return [
        (
            rule_id,
            choice(["FAIL", "WARN", "WARN", "WARN", "OFF", "fail"]),
            choice([*CHAPTERS.fields, "CITY", "state_code", "postcode"]),
            choice(["required", "bounds", "length", "banned", "unique"]),
            choice([None, math.nan, -121.0, 1.5]),
            choice([None, math.nan, math.inf, 6.0, 45.0]),
            choice([None, [], [None, "fresno"], ["ca", "", "tbd", "Öster"]]),
            choice(["", "SHARED", f"REASON_{rule_id}", f"REASON_{rule_id}"]),
        )
        for rule_id in random.sample(range(-50, 500), 60)
    ]


def _generate_state_rows(_: Random) -> list[tuple]:
    def bbox(west: float, south: float, east: float, north: float) -> list[tuple]:
        return [(west, south), (east, south), (east, north), (west, north)]

    self_intersecting_polygon = [
        (-124.1, 42.1),
        (-117.1, 46.1),
        (-117.1, 42.1),
        (-124.1, 46.1),
    ]
    return [
        (
            "CA",
            ["California", "CALIFORNIA", None],
            True,
            bbox(-124.1, 32.1, -115.1, 42.1),
        ),
        ("OR", ["Oregon", "NW"], False, self_intersecting_polygon),
        ("WA", ["nw", "or"], True, bbox(-124.1, 46.1, -117.1, 49.1)),
        ("NV", ["Nev.", ""], True, bbox(-120.01, 35.1, -114.1, 42.1)),
        ("AA", None, True, bbox(-180, -90, 180, math.nan)),
        ("AB", [], False, [*bbox(-180, -90, 180, 90), None]),
        ("AC", [], False, [(-180, -90), (180, 90)]),
        ("ad", None, False, None),
    ]

"""An in-process fake feature service that replaces HTTP requests in tests."""

from __future__ import annotations

import json
import sys
from urllib.parse import parse_qsl, urlencode, urlsplit

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_service_url(record_count: int, **options: int) -> str:
    """Build the URL of a fake service with ``record_count`` records.

    Supported options: ``cap`` limits the page size, ``capped_from`` applies the cap only from that
    offset on, ``fails_at`` returns HTTP 503 at that offset, and ``stuck`` repeats the first page.
    """
    return f"made-up://service?{urlencode({'records': record_count, **options})}"


def answer(url: str, timeout: float) -> tuple[int, str]:
    """Return the status and body for one page, echoing the request parameters under ``asked``."""
    params = dict(parse_qsl(urlsplit(url).query))
    if params.get("fails_at") == params["resultOffset"]:
        return 503, "busy"
    start = 0 if "stuck" in params else int(params["resultOffset"])
    size = int(params["resultRecordCount"])
    if start >= int(params.get("capped_from", 0)):
        size = min(size, int(params.get("cap", size)))
    features = [
        {
            "attributes": {
                "OBJECTID": object_id,
                "ChapterID": f"CA-{object_id}",
                "State": "CA",
            },
            "geometry": {"x": -120.0, "y": 40.0},
        }
        for object_id in range(int(params["records"]))[start : start + size]
    ]
    body = {
        "features": features,
        "exceededTransferLimit": start + size < int(params["records"]),
    }
    return 200, json.dumps(body | {"asked": params | {"timeout": timeout}})

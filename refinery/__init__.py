"""Build and publish a validated data product from paginated map services with Spark.

Raw features are ingested into an append-only **bronze** log, validated and deduplicated by chapter
in **silver**, and merged into the consumer-facing **gold** table. ``refresh`` runs all three steps.
"""

from refinery.chapters import CHAPTERS
from refinery.plans.layout import set_up
from refinery.plans.refresh import refresh
from refinery.session import build_session
from refinery.sources.lakehouse import Lakehouse
from refinery.sources.paged import LiveServices, RecordedServices, Scope
from refinery.spec import Load, ProductSpec

__all__ = [
    "CHAPTERS",
    "Lakehouse",
    "LiveServices",
    "Load",
    "ProductSpec",
    "RecordedServices",
    "Scope",
    "build_session",
    "refresh",
    "set_up",
]

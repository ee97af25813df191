"""Data product specification and load metadata."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from refinery.operators.quality import Rule


@dataclass(frozen=True)
class ProductSpec:
    """Settings to parse and validate raw features. Derive variants with ``dataclasses.replace``.

    Attributes:
        fields: Maps each column name to its dotted, case-sensitive path in the payload.
        types: The Spark type of each non-string field.
        aliases: Maps each uppercase spelling of a state to its code.
        scope: The state codes to keep.
        required_states: The state codes that must have passing rows for a load to succeed.
        rules: Builds the quality rules. A callable, because columns require an active session.
    """

    fields: Mapping[str, str]
    types: Mapping[str, str]
    aliases: Mapping[str, str]
    scope: Sequence[str]
    required_states: Sequence[str]
    rules: Callable[[], Sequence[Rule]]


@dataclass(frozen=True)
class Load:
    """The run ID and timestamp added to a load's rows. Set both to make the load reproducible."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.at.tzinfo is None:
            raise ValueError("The load time needs a time zone")

"""Command-line interface to set up, refresh and maintain a data product, or run a query."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from refinery.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, printing its result and logging the stage reports."""
    options = build_parser(__doc__).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("refinery").setLevel(logging.INFO)
    options.run(options)

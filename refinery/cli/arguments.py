"""Argument definitions for the CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from refinery.cli import commands
from refinery.queries import get_registered_queries
from refinery.sources.lakehouse import GOLD, LAYERS

_AddArguments = Callable[[ArgumentParser], None]


def build_parser(description: str) -> ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = ArgumentParser(prog="refinery", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *argument_groups: _AddArguments
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)

    add_command(
        "setup", commands.run_setup, _add_product_arguments, _add_setup_arguments
    )
    add_command(
        "refresh",
        commands.run_refresh,
        _add_product_arguments,
        _add_spec_arguments,
        _add_load_arguments,
        _add_refresh_arguments,
    )
    add_command(
        "refresh-all",
        commands.run_refresh_all,
        _add_lakehouse_arguments,
        _add_spec_arguments,
        _add_load_arguments,
        _add_shared_log_arguments,
    )
    add_command(
        "stream",
        commands.run_stream,
        _add_product_arguments,
        _add_spec_arguments,
        _add_load_arguments,
        _add_stream_arguments,
    )
    add_command(
        "backfill", commands.run_backfill, _add_product_arguments, _add_spec_arguments
    )
    add_command(
        "compact",
        commands.run_compact,
        _add_product_arguments,
        _add_spec_arguments,
        _add_compact_arguments,
    )
    add_command(
        "restore", commands.run_restore, _add_product_arguments, _add_restore_arguments
    )
    add_command(
        "withdraw",
        commands.run_withdraw,
        _add_product_arguments,
        _add_spec_arguments,
        _add_load_arguments,
        _add_withdraw_arguments,
    )
    add_command(
        "add-points",
        commands.run_add_points,
        _add_product_arguments,
        _add_point_backfill_arguments,
    )
    add_command(
        "export", commands.run_export, _add_product_arguments, _add_export_arguments
    )
    add_command("status", commands.run_status, _add_product_arguments)
    add_command("query", commands.run_query, _add_query_arguments)
    add_command("queries", commands.list_queries)
    return parser


def _add_lakehouse_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder that holds the layers"
    )
    parser.add_argument(
        "--prefix", default="", help="put before each layer's schema name"
    )
    parser.add_argument(
        "--user-owned",
        action="store_true",
        help="write into the tables that the catalog has",
    )


def _add_product_arguments(parser: ArgumentParser) -> None:
    _add_lakehouse_arguments(parser)
    parser.add_argument("--object", default="chapters", help="the name of the product")


def _add_spec_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--states", metavar="PATH", help="a table of the states in scope"
    )
    parser.add_argument("--rules", metavar="PATH", help="a table of quality rules")


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--run-id", help="give the same id again to restart a load")
    parser.add_argument(
        "--load-time", type=_parse_timestamp, help="stamped on the rows; now by default"
    )


def _add_setup_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--reset", action="store_true", help="empty both tables")


def _add_refresh_arguments(parser: ArgumentParser) -> None:
    add_source_argument = parser.add_mutually_exclusive_group(
        required=True
    ).add_argument
    add_source_argument(
        "--url", action="append", help="fetch this service; may be repeated"
    )
    add_source_argument(
        "--services", metavar="PATH", help="fetch the object's services listed here"
    )
    add_source_argument(
        "--pages", metavar="PATH", help="read recorded pages instead of fetching"
    )
    add_argument = parser.add_argument
    add_argument(
        "--attempts", type=int, default=1, help="how often to ask for a page that fails"
    )
    add_argument(
        "--stop-after",
        choices=LAYERS,
        default=GOLD,
        help="the last layer to bring up to date",
    )
    add_argument(
        "--all-or-nothing", action="store_true", help="fail if any run cannot land"
    )
    add_argument("--incremental", action="store_true", help="refine only the new runs")
    add_argument(
        "--registry",
        metavar="PATH",
        help="delete the chapters that this table has as retired",
    )


def _add_shared_log_arguments(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument(
        "--log", required=True, metavar="PATH", help="the raw rows of all objects"
    )
    add_argument(
        "--services",
        required=True,
        metavar="PATH",
        help="the object that each service feeds",
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument(
        "job", choices=commands.STREAM_JOBS, help="the layer or monitor to keep current"
    )
    add_argument(
        "--data",
        metavar="PATH",
        help="the folder of input tables; bronze and fixes need it",
    )
    add_argument(
        "--interval",
        help="such as '5 minutes'; without it, work off what is there and stop",
    )


def _add_compact_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--before", required=True, type=_parse_timestamp, help="later rows all stay"
    )


def _add_restore_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--snapshot", required=True, metavar="PATH", help="as status lists it"
    )


def _add_withdraw_arguments(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument(
        "--runs", required=True, metavar="PATH", help="a table of source_url and run_id"
    )
    add_argument(
        "--baseline",
        required=True,
        metavar="PATH",
        help="a snapshot of gold from before them",
    )


def _add_point_backfill_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--registry", required=True, metavar="PATH", help="the source's own export"
    )


def _add_export_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to", required=True, metavar="PATH", help="the folder for the exports"
    )


def _add_query_arguments(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument("name", choices=get_registered_queries(), metavar="name")
    add_argument(
        "--data", required=True, metavar="PATH", help="the folder of input tables"
    )
    add_argument("--output", metavar="PATH", help="write all rows here, in Parquet")


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if no time zone is given."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

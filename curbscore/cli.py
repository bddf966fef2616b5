"""Command-line interface with one subcommand per job, plus ``query`` for the named queries.

Each command's options are generated from its function signature. Options omitted on the command
line default to the ``[arguments]`` section of the configuration file.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType

from pyspark.sql import SparkSession

from curbscore.config import Config
from curbscore.jobs import (
    full_run,
    incidents,
    locations,
    publish,
    raw_files,
    tables,
    trips,
)
from curbscore.queries import catalog
from curbscore.sources.table import Table
from curbscore.streaming import arrests, exposure, spells, trip_intake, trip_scores
from curbscore.streaming.runner import Pace


def unused_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the data directories a table no longer references, without deleting them."""
    return Table(spark, table_path).unused_folders()


def export_table(spark: SparkSession, table_path: str, folder: str) -> str:
    """Export a table's current snapshot to a new directory as plain Parquet for external tools."""
    tables.read_published_table(spark, table_path).write.parquet(folder)
    return folder


COMMANDS = (
    full_run.run_all,
    locations.load_locations,
    locations.upsert_zones,
    locations.extend_locations,
    locations.retire_duplicate_locations,
    locations.export_unmapped_cells,
    locations.map_locations_to_zones,
    trips.load_trip_scores,
    trips.merge_deliveries,
    trips.withdraw_delivery,
    trips.append_deliveries,
    trips.build_zone_days,
    incidents.load_arrest_scores,
    incidents.backfill_arrest_scores,
    incidents.refresh_arrest_scores,
    incidents.merge_arrest_updates,
    incidents.load_accidents,
    incidents.load_accident_scores,
    raw_files.ingest_trip_files,
    raw_files.ingest_trip_files_by_position,
    raw_files.ingest_arrest_files,
    raw_files.score_trip_files,
    raw_files.score_arrest_files,
    raw_files.restore_files,
    raw_files.list_trip_files,
    raw_files.report_csv_schemas,
    publish.publish_locations,
    publish.publish_arrest_scores,
    publish.publish_trip_scores,
    publish.publish_accidents,
    publish.publish_stored_table,
    trip_intake.route_trips,
    trip_intake.deduplicate_trips,
    trip_scores.stream_trip_scores,
    trip_scores.stream_closed_hours,
    trip_scores.close_hours,
    trip_scores.stream_leaderboard,
    spells.stream_spells,
    arrests.stream_arrest_scores,
    arrests.watch_unmapped_cells,
    exposure.stream_accident_exposure,
    export_table,
    unused_folders,
)

_ARG_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    config_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    config_parser.add_argument(
        "--config", help="TOML file with [arguments], [spark] and [database]"
    )
    config_args, remaining_argv = config_parser.parse_known_args(argv)
    config = Config.load(config_args.config) if config_args.config else Config()
    parser = _build_parser(config_parser, config)
    args = parser.parse_args(remaining_argv)
    if "database" in _get_cli_parameters(args.function) and config.database is None:
        parser.error("this command needs a --config file with a [database] section")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("curbscore").setLevel(logging.INFO)
    spark = config.session(f"curbscore {args.function.__name__}")
    result = args.function(spark, **_resolve_arguments(args.function, args, config))
    if args.command != "query":
        print(json.dumps(result))
    elif args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.show, truncate=False)


def _build_parser(
    parent_parser: argparse.ArgumentParser, config: Config
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbscore", description=__doc__, parents=[parent_parser]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for function in COMMANDS:
        _add_command(subparsers, function.__name__.replace("_", "-"), function, config)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in catalog().items():
        subparser = _add_command(query_subparsers, name, function, config)
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or print this many rows"
        )
    return parser


def _add_command(
    subparsers, name: str, function: Callable, config: Config
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    _add_options(parser, function, config)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, config: Config
) -> None:
    for name, parameter in _get_cli_parameters(function).items():
        if name == "pace":
            _add_options(parser, Pace, config)
        elif name != "database":
            default = config.arguments.get(name, parameter.default)
            kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_get_argparse_kwargs(parameter),
            )


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a parameter's type annotation."""
    type_hint = parameter.annotation
    if type_hint is bool:
        return {"action": "store_true"}
    value_type = next(
        (arg for arg in typing.get_args(type_hint) if arg is not NoneType), type_hint
    )
    nargs_kwargs = {"nargs": "+"} if typing.get_origin(type_hint) is Sequence else {}
    return {"type": _ARG_TYPE_PARSERS.get(value_type, value_type), **nargs_kwargs}


def _resolve_arguments(
    function: Callable, args: argparse.Namespace, config: Config
) -> dict:
    def resolve_value(name: str):
        if name == "pace":
            return Pace(**_resolve_arguments(Pace, args, config))
        return config.database if name == "database" else getattr(args, name)

    return {name: resolve_value(name) for name in _get_cli_parameters(function)}


def _get_cli_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    return {
        n: p for n, p in inspect.signature(function).parameters.items() if n != "spark"
    }

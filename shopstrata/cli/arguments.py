"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from shopstrata.cli import commands
from shopstrata.jobs import JOBS
from shopstrata.plans.publishing import BRONZE_SCHEMA, SILVER_SCHEMA
from shopstrata.schema import TABLES, Table
from shopstrata.streaming.jobs import PER_TABLE_STREAMS, SINGLE_STREAMS


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shopstrata", description="Incremental ELT for an online shop."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Callable,
        *positionals: str,
        options: Sequence[Callable[[ArgumentParser], None]] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        for add_option in options:
            add_option(subparser)
        return subparser

    seed = add_command("seed", commands.seed_tables, "export", "store")
    seed.add_argument(
        "--quarantine",
        action="store_true",
        help="load what is valid and set the rest aside",
    )
    seed.add_argument(
        "--stamp",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="updated_at; by default now",
    )
    add_command("inspect", commands.inspect_export, "export", "store")
    add_command(
        "diff", commands.compare_exports, "old", "new", options=[_add_output_arg]
    )
    verify = add_command(
        "verify", commands.verify_counts, options=[_add_source_args, _add_tables_arg]
    )
    verify.add_argument(
        "--expect",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=ROWS",
    )
    add_command("apply", commands.apply_requests, "requests", "store")
    add_command(
        "drift", commands.show_drift, options=[_add_source_args, _add_tables_arg]
    )

    load = add_command(
        "load",
        commands.load_bronze,
        "store",
        options=[
            _add_source_args,
            _add_tables_arg,
            _add_extra_tables_arg,
            _add_lookback_arg,
        ],
    )
    load.add_argument(
        "--cursor", help="the time column to follow, in place of each table's own"
    )
    load.add_argument(
        "--count-behind",
        action="store_true",
        help="read everything, to count what the cursor misses",
    )
    load.add_argument(
        "--after-reseed",
        action="store_true",
        help="the source was rebuilt: list the keys that vanished",
    )
    backfill = add_command(
        "backfill",
        commands.backfill_bronze,
        "store",
        options=[_add_source_args, _add_tables_arg],
    )
    backfill.add_argument("--slices", type=int, default=4)
    backfill.add_argument("--stop-after", type=int, metavar="SLICES")
    add_command(
        "reconcile",
        commands.reconcile_bronze,
        "store",
        options=[_add_source_args, _add_tables_arg],
    )

    add_command(
        "build",
        commands.build_warehouse,
        "bronze",
        "warehouse",
        options=[_add_models_arg],
    )
    elt = add_command(
        "elt",
        commands.run_flow,
        "root",
        options=[
            _add_source_args,
            _add_extra_tables_arg,
            _add_lookback_arg,
            _add_models_arg,
        ],
    )
    elt.add_argument(
        "--track-deletes",
        action="store_true",
        help="mark the silver rows whose key has left the source",
    )
    add_command(
        "fill",
        commands.fill_new_columns,
        "root",
        options=[_add_source_args, _add_tables_arg],
    )
    publish = add_command("publish", commands.publish_tables, "root")
    publish.add_argument(
        "--bronze-schema",
        default=BRONZE_SCHEMA,
        metavar="NAME",
        help="default: %(default)s",
    )
    publish.add_argument(
        "--silver-schema",
        default=SILVER_SCHEMA,
        metavar="NAME",
        help="default: %(default)s",
    )

    stream = add_command("stream", commands.run_stream, options=[_add_tables_arg])
    stream.add_argument("job", choices=[*PER_TABLE_STREAMS, *SINGLE_STREAMS])
    stream.add_argument("landing")
    stream.add_argument("store")
    stream.add_argument(
        "--continuous", action="store_true", help="keep looking for new files"
    )
    stream.add_argument(
        "--interval",
        type=int,
        default=30,
        metavar="SECONDS",
        help="default: %(default)s",
    )

    add_command("compact", commands.compact_store, "store")
    add_command(
        "sql", commands.query_store, "store", "query", options=[_add_output_arg]
    )

    run = add_command("run", commands.run_job, options=[_add_output_arg])
    run.add_argument("job", choices=list(JOBS), metavar="job")
    run.add_argument("archive")
    run.add_argument("--store", help="where a job that keeps tables keeps them")
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__}" for name, job in JOBS.items()
    )
    return parser


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    env_var_names = " and ".join(commands.CREDENTIAL_ENV_VARS.values())
    source_group.add_argument(
        "--jdbc",
        metavar="URL",
        help=f"a database; credentials come from {env_var_names}",
    )
    source_group.add_argument(
        "--archive", metavar="FOLDER", help="Parquet tables with all row versions"
    )
    source_group.add_argument(
        "--snapshot", metavar="FOLDER", help="Parquet tables with one row per key"
    )
    source_group.add_argument(
        "--seeded", metavar="STORE", help="a store written by seed and apply"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="read the archive as it was then",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=16,
        help="most database connections per table",
    )
    parser.add_argument(
        "--relation",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="a table's name in the database",
    )


def _add_tables_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=list(TABLES),
        metavar="TABLE",
        help="only these tables",
    )


def _add_extra_tables_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--also",
        type=_parse_table_spec,
        action="append",
        default=[],
        metavar="NAME:KEY[,KEY]:CURSOR",
        help="load a further table into bronze, with the columns that the source has",
    )


def _add_lookback_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookback",
        type=float,
        default=0,
        metavar="MINUTES",
        help="also read this far back",
    )


def _add_models_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--revenue-only",
        action="store_true",
        help="only what the monthly revenue report needs",
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in TABLES or not value:
        raise ArgumentTypeError(
            f"expected TABLE=VALUE with one of: {', '.join(TABLES)}"
        )
    return name, value


def _parse_table_spec(text: str) -> Table:
    parts = text.split(":")
    if len(parts) != 3 or not all(parts) or parts[0] in TABLES:
        raise ArgumentTypeError(
            "expected NAME:KEY:CURSOR, with a name that no declared table has"
        )
    name, key, cursor = parts
    return Table(name, tuple(key.split(",")), cursor=cursor)

"""Command-line interface for the four basic jobs: ``python -m lakelevel JOB --help``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakelevel.jobs.sync import (
    initial_load,
    sync_day_sliced,
    sync_full_table,
    sync_window,
)
from lakelevel.plans.reads import Source
from lakelevel.plans.sizing import MAX_SPLITS
from lakelevel.sources.jdbc import FETCH_SIZE, JdbcSource, with_compatible_types

PASSWORD_ENV_VAR = "LAKELEVEL_PASSWORD"


def _show_preview(rows: DataFrame) -> None:
    rows.show(truncate=40)


_ARGUMENTS = {
    "lake": {"help": "the catalog table to compare with"},
    "staging": {"help": "the existing catalog table to append to"},
    "target": {"help": "the catalog table to create"},
    "keys": {"help": "the business key, as comma-separated column names"},
    "date_column": {"help": "the date or timestamp column that the window applies to"},
    "start": {
        "help": "the start of the window, as 2018-10-01 or '2018-10-01 06:30:00'"
    },
    "end": {"help": "the end of the window"},
    "days_per_slice": {"help": "how many days one task reads", "type": int},
    "split_column": {
        "help": "the column on which a database read is divided; a,b also divides heavy values"
    },
    "splits": {
        "help": "parts to read, by default from a count; 1 is a snapshot",
        "type": int,
        "default": None,
    },
    "preview": {
        "help": "show five rows first",
        "action": "store_const",
        "const": _show_preview,
        "default": None,
    },
    "max_splits": {
        "help": "the most ranges to read",
        "type": int,
        "default": MAX_SPLITS,
    },
}
_WINDOW_ARGUMENTS = ["lake", "staging", "keys", "date_column", "start", "end"]
_JOBS = {
    "window": (sync_window, [*_WINDOW_ARGUMENTS, "splits", "preview"]),
    "sliced": (sync_day_sliced, [*_WINDOW_ARGUMENTS, "days_per_slice"]),
    "full": (sync_full_table, ["lake", "staging", "split_column", "max_splits"]),
    "initial": (initial_load, ["target", "split_column", "max_splits"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a Hive-enabled Spark session and print the number of rows written."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lakelevel").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"lakelevel {args.job}")
        .enableHiveSupport()
        .getOrCreate()
    )
    try:
        print(f"{run(spark, args)} rows written")
    except ValueError as exc:
        parser.error(str(exc))


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the job specified by the parsed ``args`` and return the number of rows written."""
    job, arg_names = _JOBS[args.job]
    source = _build_source(args)
    if getattr(args, "types_from_lake", False) and isinstance(source, JdbcSource):
        source = with_compatible_types(source, spark.table(args.lake))
    return job(spark, source, **{name: getattr(args, name) for name in arg_names})


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each taking job-specific and source arguments."""
    parser = argparse.ArgumentParser(
        prog="lakelevel", description="Sync a lake with its source."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for command, (job, arg_names) in _JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        _add_source_arguments(subparser)
        for name in arg_names:
            arg_spec = _ARGUMENTS[name]
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(flag, required="default" not in arg_spec, **arg_spec)
        if "lake" in arg_names:
            subparser.add_argument(
                "--types-from-lake",
                action="store_true",
                help="let the database convert columns that the lake's types could not store",
            )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_argument_group(
        "source",
        f"A password is taken from ${PASSWORD_ENV_VAR}, never from the command line.",
    )
    source_group.add_argument(
        "--source", required=True, help="a database table, or else a catalog table"
    )
    source_group.add_argument("--url", help="the JDBC URL of the database")
    source_group.add_argument("--user", help="the database user")
    source_group.add_argument(
        "--fetch-size", type=int, default=FETCH_SIZE, help="rows per network trip"
    )
    source_group.add_argument(
        "--max-connections", type=int, help="the most tasks that read at once"
    )
    source_group.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further option of Spark's JDBC reader; may be repeated",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_source(args: argparse.Namespace) -> Source:
    if args.url is None:
        return args.source
    return JdbcSource(
        args.url,
        args.source,
        user=args.user,
        password=os.environ.get(PASSWORD_ENV_VAR),
        fetch_size=args.fetch_size,
        max_connections=args.max_connections,
        options=dict(args.option),
    )

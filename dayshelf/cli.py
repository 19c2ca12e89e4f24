"""Command-line interface for full, resumed and incremental refreshes, streaming ingestion and queries."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig, load_config
from dayshelf.plans.incremental import refresh_incrementally
from dayshelf.plans.progress import LAYERS
from dayshelf.plans.refresh import refresh, resume
from dayshelf.queries import start_run
from dayshelf.queries.catalog import all_queries
from dayshelf.session import build_session
from dayshelf.sources.raw import CSV_TABLES, JSON_TABLES
from dayshelf.streaming.ingest import ingest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dayshelf").setLevel(logging.INFO)
    config = load_config(args.config) if args.config else DEFAULT_CONFIG
    spark = build_session()
    if args.command == "query":
        _run_query(spark, config, args)
        return
    run, mart = start_run(spark, args.raw, config, args.warehouse)
    if args.command == "refresh":
        refresh(run, mart.source, args.layer, args.tenant)
    elif args.command == "resume":
        resume(run, mart.source)
    elif args.command == "ingest":
        ingest(run, mart.source, args.table)
    else:
        refresh_incrementally(run, mart.source)


def _run_query(
    spark: SparkSession, config: MartConfig, args: argparse.Namespace
) -> None:
    query = all_queries()[args.name]
    accepted_params = inspect.signature(query).parameters
    query_kwargs = dict(args.set)
    if unknown_params := sorted(set(query_kwargs) - set(list(accepted_params)[3:])):
        raise SystemExit(f"{args.name} has no parameter {unknown_params[0]!r}")
    if "out_dir" in accepted_params:
        query_kwargs.setdefault("out_dir", args.warehouse)
    result_df = query(spark, args.raw, config, **query_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` pair with a TOML value, such as ``products=[7, 8]`` or ``cutoff=2025-02-01``."""
    try:
        ((name, value),) = tomllib.loads(text).items()
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not one NAME=VALUE with a TOML value"
        ) from error
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dayshelf", description="Build and query the daily store and product mart."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--raw", required=True, help="folder of the raw input")
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="folder that tables and logs are written to",
        )
        subparser.add_argument(
            "--config", help="TOML file that overrides the default settings"
        )
        return subparser

    refresh_parser = add_command("refresh", "rebuild the mart from all exports")
    refresh_parser.add_argument(
        "--layer",
        choices=LAYERS,
        help="build only this layer, from the stored ones below it",
    )
    refresh_parser.add_argument("--tenant", help="read and replace only this tenant")
    add_command("resume", "finish a refresh that was stopped")
    add_command("update", "take only the exports that are new")
    ingest_parser = add_command(
        "ingest",
        "stream the new exports of one kind into bronze, for the next update to publish",
    )
    ingest_parser.add_argument("table", choices=[*CSV_TABLES, *JSON_TABLES])
    query_parser = add_command(
        "query", "run one query and show or save its result", needs_warehouse=False
    )
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument(
        "--save", help="new folder that the result is written to as Parquet"
    )
    query_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    subparsers.add_parser("list", help="print the names and purposes of the queries")
    return parser

"""Command-line interface with one subcommand per job. Failed jobs exit non-zero so a scheduler can retry them."""

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.identity.master import build_master
from forecourt.operators.mapping import STANDARD_MAPPING, ValueRule
from forecourt.plans import landing, mapping_upload, marts, transformation
from forecourt.plans.daily import DailyRun, Drop
from forecourt.plans.rebuild import rebuild_from_raw
from forecourt.plans.retention import purge_expired_customers
from forecourt.session import build_session
from forecourt.sources.database import Database, DatabaseWarehouse
from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.inbox import STREAMS, Inbox

_PASSWORD_ENV_VAR = ("plans", "streaming", "quality", "reports", "identity", "models")
_PASSWORD = "FORECOURT_JDBC_PASSWORD"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"forecourt.{package}.queries")
        for package in _PASSWORD_ENV_VAR
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result as JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    print(json.dumps(options.job(options), indent=2))


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    if not options.jdbc_url:
        return Warehouse(build_session(), options.warehouse)
    credentials = {"password": os.environ[_PASSWORD]} if _PASSWORD in os.environ else {}
    database = Database(
        build_session(),
        options.jdbc_url,
        dict(options.jdbc_option) | credentials,
        options.connections,
    )
    return DatabaseWarehouse(database, options.warehouse)


def _validate_sources_not_empty(
    options: argparse.Namespace, sources: Sequence[landing.Source]
) -> None:
    if not options.allow_empty and (
        empty_dirs := landing.empty_folders(build_session(), sources)
    ):
        raise SystemExit(
            f"no files to land in {', '.join(empty_dirs)}; --allow-empty would empty their raw tables"
        )


def _daily(options: argparse.Namespace) -> dict:
    """Ingest the source files, load the mapping, build the clean tables and refresh both marts."""
    file_drop = Drop(options.workbooks, options.addresses, options.mapping)
    run = DailyRun(
        _create_warehouse(options),
        file_drop,
        options.run_id,
        dict(options.rule),
        options.lenient_dates,
    )
    if run.rows_written("land") is None:
        _validate_sources_not_empty(options, file_drop.sources)
    return run.run()


def _land(options: argparse.Namespace) -> dict:
    """Overwrite raw tables from source workbooks, address files or both."""
    sources = []
    if options.workbooks:
        sources += landing.workbook_sources(options.workbooks)
    if options.addresses:
        sources += landing.address_sources(options.addresses)
    if not sources:
        raise SystemExit("give --workbooks, --addresses or both")
    _validate_sources_not_empty(options, sources)
    return landing.land(_create_warehouse(options), sources)


def _upload_mapping(options: argparse.Namespace) -> dict:
    """Overwrite the stored mapping from a workbook."""
    return {
        "rules": mapping_upload.upload_mapping(
            _create_warehouse(options), options.mapping
        )
    }


def _transform(options: argparse.Namespace) -> list:
    """Build clean tables from raw tables using the stored mapping."""
    warehouse = _create_warehouse(options)
    mapping = mapping_upload.stored_mapping(warehouse).with_rules(dict(options.rule))
    selected_mapping = mapping.only(options.source, options.destination)
    reports = transformation.transform_all(
        warehouse,
        selected_mapping,
        options.load_type,
        strict=options.strict,
        lenient_dates=options.lenient_dates,
    )
    return [asdict(report) for report in reports.values()]


def _marts(options: argparse.Namespace) -> dict:
    """Overwrite both marts from the stored clean tables."""
    return marts.refresh_marts(_create_warehouse(options))


def _rebuild(options: argparse.Namespace) -> dict:
    """Rebuild all clean tables from the raw tables, then refresh both marts."""
    return rebuild_from_raw(
        _create_warehouse(options),
        options.load_type,
        dict(options.rule),
        options.lenient_dates,
    )


def _master(options: argparse.Namespace) -> dict:
    """Merge each person's customer ids into one master record, and link their addresses, sales and services to it."""
    warehouse = _create_warehouse(options)
    return build_master(
        warehouse,
        {name: warehouse.clean(name).read() for name in STANDARD_MAPPING.destinations},
    )


def _purge(options: argparse.Namespace) -> dict:
    """Permanently delete long-inactive customers from all layers, and unlink their sales and services."""
    warehouse = _create_warehouse(options)
    return {
        "customers": purge_expired_customers(
            warehouse, options.before, mapping_upload.stored_mapping(warehouse)
        )
    }


def _stream(options: argparse.Namespace) -> dict:
    """Process inbox files added since the stream last ran, either once or continuously."""
    warehouse = _create_warehouse(options)
    stream = STREAMS[options.name](
        warehouse, Inbox(Folder(warehouse.spark, options.inbox))
    )
    if options.every:
        stream.start(options.every).awaitTermination()
    else:
        stream.catch_up()
    return {options.name: "caught up"}


def _query(options: argparse.Namespace) -> dict:
    """Run a built-in query and save its result as Parquet."""
    discover_queries()[options.name](build_session(), options.data).write.parquet(
        options.output
    )
    return {options.name: options.output}


def _list(options: argparse.Namespace) -> dict:
    """List the built-in queries."""
    return {
        name: inspect.getdoc(function) for name, function in discover_queries().items()
    }


def _named_rule(text: str) -> tuple[str, ValueRule]:
    module, _, name = text.partition(":")
    try:
        return name, getattr(importlib.import_module(module), name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an importable MODULE:FUNCTION ({error})"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable, requires_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, jdbc_url=None)
        if requires_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="root folder of all stored tables"
            )
        return subparser

    daily = add_command("daily", _daily)
    land = add_command("land", _land)
    upload = add_command("upload-mapping", _upload_mapping)
    transform = add_command("transform", _transform)
    refresh = add_command("marts", _marts)
    rebuild = add_command("rebuild", _rebuild)
    master = add_command("master", _master)
    purge = add_command("purge", _purge)
    stream = add_command("stream", _stream)
    query = add_command("query", _query, requires_warehouse=False)
    add_command("list", _list, requires_warehouse=False)

    for subparser in (daily, land, upload, transform, refresh, rebuild, master):
        subparser.add_argument(
            "--jdbc-url",
            help="keep the raw, mapping, clean and mart tables in this database",
        )
        subparser.add_argument(
            "--jdbc-option",
            action="append",
            default=[],
            type=lambda text: text.partition("=")[::2],
            metavar="NAME=VALUE",
            help=f"a connection setting, such as user; the password is taken from ${_PASSWORD}",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=8,
            help="parallel connections per database table",
        )
    for subparser in (daily, land):
        subparser.add_argument(
            "--allow-empty",
            action="store_true",
            help="go on even if a folder holds no files",
        )
        subparser.add_argument(
            "--workbooks", required=subparser is daily, help="folder of .xlsx files"
        )
        subparser.add_argument(
            "--addresses",
            required=subparser is daily,
            help="folder of semicolon-separated address files",
        )
    for subparser in (daily, upload):
        subparser.add_argument(
            "--mapping",
            required=True,
            help="mapping workbook, or a folder whose newest file is one",
        )
    for subparser in (daily, transform, rebuild):
        subparser.add_argument(
            "--lenient-dates",
            action="store_true",
            help="guess the dates that no listed format reads",
        )
        subparser.add_argument(
            "--rule",
            action="append",
            default=[],
            type=_named_rule,
            metavar="MODULE:FUNCTION",
            help="register a value rule under its function's name",
        )
    for subparser in (transform, rebuild):
        subparser.add_argument(
            "--load-type", default="FULL", help="FULL replaces; anything else appends"
        )
    daily.add_argument(
        "--run-id",
        help="name of the run, such as its date; give it again to resume after a failure",
    )
    transform.add_argument("--source", help="only this raw table")
    transform.add_argument("--destination", help="only this clean table")
    transform.add_argument(
        "--strict",
        action="store_true",
        help="fail before any write if a row would be rejected",
    )
    purge.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="keep whoever has an entry since",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder per raw table, or address_files",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list job"
    )
    query.add_argument(
        "--data", required=True, help="a warehouse, or a folder of input tables"
    )
    query.add_argument("--output", required=True, help="new folder for the result")
    return parser

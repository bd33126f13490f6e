"""Load hourly weather data into a warehouse and build reports on it.

The API endpoint is read from WEATHER_URL, an optional token from WEATHER_TOKEN, additional variables
to request from WEATHER_VARIABLES, the API key for ad hoc URLs from API_KEY, and the database connection
settings from DB_USER, DB_PASSWORD, DB_NAME, DB_HOST and DB_PORT.
"""

import argparse
import datetime
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rainledger.documents.loading import DocumentLoad
from rainledger.functions.feeds import ADHOC_SOURCE
from rainledger.functions.urls import Endpoint
from rainledger.operators.frames import create_literal_df
from rainledger.plans.adhoc import AdhocIngestion, load_files
from rainledger.plans.backfill import run_backfill
from rainledger.plans.compaction import compact
from rainledger.plans.daily import run_daily
from rainledger.plans.incremental import MonthlyReport
from rainledger.plans.layers import MODELS, Layers
from rainledger.plans.rollback import Rollback, find_invalid_loads
from rainledger.schema import BRONZE_SCHEMA
from rainledger.session import build_session
from rainledger.sources.dataset import SCHEMAS, default_locations
from rainledger.sources.http import DEFAULT_CONNECTIONS, HttpService
from rainledger.sources.jdbc import Database
from rainledger.sources.service import ADHOC_POLICY, BACKFILL_POLICY, DAILY_POLICY
from rainledger.sources.stored import WRITE_MODES
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming.ingest import BronzeIngestion
from rainledger.streaming.live import read_file_stream

_QUERY_PACKAGES = (
    "plans",
    "documents",
    "quality",
    "history",
    "climate",
    "spatial",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"rainledger.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _read_locations(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    if args.locations is None:
        return default_locations(spark)
    return spark.read.schema(SCHEMAS["locations"]).parquet(args.locations)


def _daily(args: argparse.Namespace) -> int:
    """Fetch yesterday and today, append to bronze and rebuild the layers. Exits with 1 if a run added no rows."""
    service = HttpService.from_environment(DAILY_POLICY, args.connections)
    endpoint = Endpoint.from_environment()
    run_dates = args.date or [datetime.date.today()]
    options = {
        "retry_failed": True,
        "count_reloads": not args.count_once,
        "keep_new_variables": args.new_variables,
    }
    return int(
        run_daily(
            _open_warehouse(args),
            _read_locations(args),
            service,
            run_dates,
            endpoint,
            **options,
        ).failed
        > 0
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill a date range into bronze, skipping chunks that fail."""
    service = HttpService.from_environment(BACKFILL_POLICY, args.connections)
    endpoint = Endpoint.from_environment()
    options = {
        "backfill_id": args.resume,
        "endpoint": endpoint,
        "keep_new_variables": args.new_variables,
    }
    run_backfill(
        _open_warehouse(args),
        _read_locations(args),
        service,
        args.start,
        args.end,
        args.names,
        **options,
    )


def _adhoc(args: argparse.Namespace) -> int:
    """Load payloads from URLs, substituting the API key for {api_key}. Exits with 1 if a request failed."""
    ingestion = AdhocIngestion(
        _open_warehouse(args), os.environ.get("API_KEY"), args.new_variables
    )
    urls = create_literal_df(
        ingestion.warehouse.spark, [[url] for url in args.urls], "url string"
    )
    return int(
        ingestion.run(urls, HttpService(ADHOC_POLICY, args.connections)).failed > 0
    )


def _load(args: argparse.Namespace) -> None:
    """Load saved JSON payloads, one per file, into bronze."""
    load_files(_open_warehouse(args), args.path, args.source, args.mode)


def _watch(args: argparse.Namespace) -> None:
    """Stream daily responses that land as JSON Lines files into bronze."""
    warehouse = _open_warehouse(args)
    response_stream = read_file_stream(
        warehouse.spark, args.inbox, SCHEMAS["daily_responses"], "json"
    )
    BronzeIngestion(warehouse, _read_locations(args)).start(
        response_stream, args.every
    ).awaitTermination()


def _build(args: argparse.Namespace) -> None:
    """Rebuild and check all layers, or the given ones."""
    Layers(
        _open_warehouse(args), _read_locations(args), count_reloads=not args.count_once
    ).build(args.model or MODELS).show()


def _check(args: argparse.Namespace) -> int:
    """Run data quality checks on layers without rebuilding their tables. Exits with 1 if a check fails."""
    layers = Layers(_open_warehouse(args), _read_locations(args))
    models = args.model or MODELS
    if "silver" in models and not layers.silver.exists:
        layers.publish("silver")
    checks = [check for model in models for check in layers.check(model)]
    return int(not all(check.passed for check in checks))


def _refresh(args: argparse.Namespace) -> None:
    """Incrementally update the live daily and monthly tables with new loads."""
    warehouse = _open_warehouse(args)
    restated_rows = MonthlyReport(warehouse, _read_locations(args)).refresh(
        warehouse.bronze
    )
    print(f"Restated {restated_rows.count()} monthly rows.")


def _compact(args: argparse.Namespace) -> None:
    """Compact new bronze rows into monthly partitions and list the directories that are no longer in use."""
    bronze = _open_warehouse(args).bronze
    compact(bronze)
    print(*bronze.unused_folders(), sep="\n")


def _withdraw(args: argparse.Namespace) -> None:
    """Roll back loads from bronze, archive them in audit.withdrawn_rows, and repair the gold tables."""
    layers = Layers(
        _open_warehouse(args), _read_locations(args), count_reloads=not args.count_once
    )
    loads = (
        find_invalid_loads(layers.read("bronze"))
        if args.faulty
        else layers.warehouse.spark.read.parquet(args.loads)
    )
    Rollback(layers).withdraw(loads)


def _documents(args: argparse.Namespace) -> None:
    """Append a Parquet table of saved JSON documents with arbitrary schemas to bronze.documents."""
    warehouse = _open_warehouse(args)
    documents = warehouse.spark.read.schema(SCHEMAS["weather_documents"]).parquet(
        args.path
    )
    DocumentLoad(warehouse).append(documents, args.source)


def _import(args: argparse.Namespace) -> None:
    """Append raw hourly rows from a PostgreSQL table to bronze."""
    bronze = _open_warehouse(args).bronze
    source_df = Database.from_environment(bronze.spark).read(
        args.schema, args.table, args.split_by, instants=True
    )
    bronze.create_if_absent(BRONZE_SCHEMA)
    bronze.append(source_df)
    print(f"Bronze holds {bronze.read().count()} rows.")


def _export(args: argparse.Namespace) -> None:
    """Export a warehouse table to PostgreSQL."""
    warehouse = _open_warehouse(args)
    database = Database.from_environment(warehouse.spark)
    row_count = database.write(
        warehouse.table(args.layer, args.table).read(),
        args.layer,
        args.table,
        args.mode,
    )
    print(f"The database holds {row_count} rows in {args.layer}.{args.table}.")


def _query(args: argparse.Namespace) -> None:
    """Run a named query over a directory of input tables."""
    result = named_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in named_queries().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse_opts, location_opts, fetch_opts, build_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    location_opts.add_argument(
        "--locations", help="Parquet table of locations, instead of the built-in four"
    )
    fetch_opts.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="calls under way at once",
    )
    fetch_opts.add_argument(
        "--new-variables",
        action="store_true",
        help="give unknown hourly variables a bronze column",
    )
    build_opts.add_argument(
        "--count-once",
        action="store_true",
        help="let gold count only each hour's last load",
    )
    parse_date = datetime.date.fromisoformat

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_parser = add_command(
        "daily", _daily, warehouse_opts, location_opts, fetch_opts, build_opts
    )
    daily_parser.add_argument(
        "--date",
        type=parse_date,
        action="append",
        help="run date, by default today; may be repeated",
    )

    backfill_parser = add_command(
        "backfill", _backfill, warehouse_opts, location_opts, fetch_opts
    )
    backfill_parser.add_argument(
        "start",
        type=parse_date,
        nargs="?",
        help="first day, by default two years before yesterday",
    )
    backfill_parser.add_argument(
        "end", type=parse_date, nargs="?", help="last day, by default yesterday"
    )
    backfill_parser.add_argument(
        "--names", help="comma-separated short names, by default all locations"
    )
    backfill_parser.add_argument(
        "--resume",
        type=int,
        metavar="ID",
        help="fetch only what this backfill is still owed",
    )

    add_command("adhoc", _adhoc, warehouse_opts, fetch_opts).add_argument(
        "urls", nargs="+"
    )

    load_parser = add_command("load", _load, warehouse_opts)
    load_parser.add_argument("path", help="file, folder or pattern")
    load_parser.add_argument(
        "--source", default=ADHOC_SOURCE, help="tag for the _source column"
    )
    load_parser.add_argument("--mode", choices=WRITE_MODES, default="append")

    watch_parser = add_command("watch", _watch, warehouse_opts, location_opts)
    watch_parser.add_argument("inbox")
    watch_parser.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute', instead of once",
    )

    add_command(
        "build", _build, warehouse_opts, location_opts, build_opts
    ).add_argument("--model", choices=MODELS, action="append")
    add_command("check", _check, warehouse_opts, location_opts).add_argument(
        "--model", choices=MODELS, action="append"
    )
    add_command("refresh", _refresh, warehouse_opts, location_opts)
    add_command("compact", _compact, warehouse_opts)

    withdraw_group = add_command(
        "withdraw", _withdraw, warehouse_opts, location_opts, build_opts
    ).add_mutually_exclusive_group(required=True)
    withdraw_group.add_argument(
        "--loads", help="Parquet table with the _source and _loaded_at of each load"
    )
    withdraw_group.add_argument(
        "--faulty",
        action="store_true",
        help="every load that holds an impossible measure",
    )

    documents_parser = add_command("documents", _documents, warehouse_opts)
    documents_parser.add_argument("path")
    documents_parser.add_argument(
        "--source", default=ADHOC_SOURCE, help="tag for the _source column"
    )

    import_parser = add_command("import", _import, warehouse_opts)
    import_parser.add_argument("schema")
    import_parser.add_argument("table")
    import_parser.add_argument(
        "--split-by",
        default="_loaded_at",
        help="column whose ranges are read in parallel",
    )

    export_parser = add_command("export", _export, warehouse_opts)
    export_parser.add_argument("layer")
    export_parser.add_argument("table")
    export_parser.add_argument("--mode", choices=WRITE_MODES, default="fail")

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    add_command("queries", _queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)
    return args.run(args) or 0

"""Command-line interface with a subcommand per job and one to run any query on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.audits.landing import report_empty_snapshots
from farewatch.operators.frames import PREVIEW_ROWS, preview
from farewatch.operators.offers import SUMMARY_FIELDS, SUMMARY_SEGMENT_FIELDS
from farewatch.plans import catalog_load, daily, extract, load, merge
from farewatch.plans.archive import PriceArchive, archive_departed
from farewatch.plans.summarize import export_offers
from farewatch.schemas import (
    API_REPLIES,
    FARE_SEARCHES,
    STAGED_OFFERS,
    snapshot_history,
)
from farewatch.session import build_session
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.client import SearchClient
from farewatch.sources.database import DEFAULT_TABLE, Database
from farewatch.sources.history import read_history
from farewatch.sources.landing import LandingArea, landing_source, read_landing
from farewatch.sources.landing_folder import LandingFolder
from farewatch.sources.nested_history import NestedHistory
from farewatch.sources.offer_csv import read_export_lines
from farewatch.sources.price_table import PriceTable
from farewatch.sources.service import LiveService, RecordedService, SearchService
from farewatch.sources.snapshot_store import SnapshotStore
from farewatch.sources.typed_history import TypedHistory
from farewatch.streaming.fares import LatestFares, PriceDropAlerts
from farewatch.streaming.reports import DAILY_REPORTS, DailyReport

QUERY_PACKAGES = (
    "plans sources operators audits reports network models streaming".split()
)
DEFAULT_SHOW_ROWS = 20
LOAD_MODES = {
    "append": load.append_offers,
    "missing": load.append_missing_offers,
    "new-dates": load.append_new_fetch_dates,
    "reload": load.reload_fetch_dates,
    "upsert": load.upsert_offers,
}
FARE_VIEWS = {"latest_fares": LatestFares, "price_drop_alerts": PriceDropAlerts}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("farewatch").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions by name. Each takes a session and a data folder."""
    modules = [
        import_module(f"farewatch.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the searches and write the responses to the landing area."""
    job = extract.resume_extract if args.resume else extract.extract_snapshots
    searches = spark.read.schema(FARE_SEARCHES).parquet(args.searches)
    landing = LandingArea(spark, args.landing)
    chunks = extract.Chunks(args.chunk) if args.url else None
    outcomes = job(
        searches,
        _build_search_service(spark, args),
        landing,
        args.failures,
        chunks=chunks,
    )
    outcomes.groupBy("outcome").count().show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge all landed snapshots into a JSON Lines history."""
    merge.merge_snapshots(
        read_landing(spark, args.landing), args.history, args.skipped, args.files
    )


def _merge_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge new and replaced snapshots into a store, tolerating unreadable files."""
    source = landing_source(spark, args.landing)
    store = SnapshotStore(spark, args.store)
    if isinstance(source, LandingFolder):
        statuses = merge.merge_landing_folder(
            source, store, f"{args.store}/read_errors"
        )
        statuses.groupBy("status").count().show()
    else:
        merge.merge_new_snapshots(source, store)


def _manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a manifest of a landing folder's file sizes and timestamps without opening any file."""
    LandingFolder(spark, args.landing).manifest().write.parquet(args.output)


def _evolve_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the landed snapshots, evolving the schema so that every field has a typed column."""
    objects = read_landing(spark, args.landing)
    history = TypedHistory(spark, args.history)
    merge.evolve_typed_history(objects, history, args.skipped).printSchema()


def _build_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the landed snapshots into the nested Parquet history that audits and reports read."""
    merge.build_snapshot_history(read_landing(spark, args.landing), args.history)


def _refresh_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the nested history from the landing area, preserving existing IDs."""
    history = NestedHistory(spark, args.history)
    merge.refresh_snapshot_history(
        read_landing(spark, args.landing), history, args.skipped
    )


def _check_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count empty and unreadable snapshots per fetch date, and list them in a report."""
    counts = report_empty_snapshots(read_landing(spark, args.landing), args.report)
    _show(counts.orderBy(F.desc("fetch_date")), PREVIEW_ROWS)


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate a history into offers and export them as CSV."""
    if _is_parquet(args.history):
        history = spark.read.schema(snapshot_history(*SUMMARY_SEGMENT_FIELDS)).parquet(
            args.history
        )
        offers = export_offers(history, args.export)
    else:
        history = read_history(spark, args.history, SUMMARY_FIELDS)
        offers = export_offers(history, args.export, order_by="object_key")
    if args.preview:
        _show(offers, args.preview)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate exported or staged offers and load the valid ones into the price table."""
    LOAD_MODES[args.mode](
        _staged(spark, args.offers), PriceTable(spark, args.table), args.rejects
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the valid offers into a Spark catalog table that can be queried with SQL."""
    staged = _staged(spark, args.offers)
    result = catalog_load.load_to_catalog(
        staged, args.rejects, args.name, args.mode, args.only, args.location
    )
    print("Fetch dates written:", len(result.fetch_dates))


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move prices of flights that departed before the cutoff from the price table to an archive."""
    table = PriceTable(spark, args.table)
    archive = PriceArchive(spark, args.archive)
    print("Fetch dates rewritten:", len(archive_departed(table, archive, args.cutoff)))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the valid offers into a SQL database in a single transaction."""
    database = Database(args.url, dict(args.property), args.table, args.connections)
    load.publish_offers(
        _staged(spark, args.offers), database, args.rejects, args.skip_loaded
    )


def _dedupe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate rows left by repeated loads from the price table."""
    load.deduplicate_table(PriceTable(spark, args.table))


def _dedupe_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate rows left by repeated loads from a Spark catalog table."""
    table = CatalogTable(spark, args.name, args.location)
    result = catalog_load.deduplicate_catalog_table(table, args.only)
    print("Fetch dates rewritten:", len(result.fetch_dates))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the fetch date partitions fragmented by many small loads."""
    print(
        "Fetch dates rewritten:",
        len(PriceTable(spark, args.table).compact(args.most_loads)),
    )


def _compact_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by repeated appends to a Spark catalog table."""
    table = CatalogTable(spark, args.name, args.location)
    print(
        "Fetch dates rewritten:",
        len(catalog_load.compact_catalog(table, args.most_files)),
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a price view with the fetch dates loaded or corrected since its last refresh."""
    if args.catalog:
        prices = CatalogTable(spark, args.catalog, args.location)
    else:
        prices = PriceTable(spark, args.table)
    if args.view in FARE_VIEWS:
        view = FARE_VIEWS[args.view](spark, args.root)
    else:
        view = DailyReport(
            spark, args.root, DAILY_REPORTS[args.view], args.name or args.view
        )
    _show(view.follow(prices), args.rows)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, merge, summarize and load, or resume an interrupted run."""
    searches = spark.read.schema(FARE_SEARCHES).parquet(args.searches)
    if args.catalog:
        target = CatalogTable(spark, args.catalog, args.location)
    else:
        target = args.table or Database(args.database, dict(args.property))
    chunk_size = args.chunk if args.url else None
    service = _build_search_service(spark, args)
    pipeline = daily.DailyRun(
        searches,
        service,
        args.landing,
        target,
        args.run_folder,
        chunk_size,
        args.keep_others,
    )
    print("Stages run:", ", ".join(pipeline.run(args.only)) or "none")


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the price table from the landing area."""
    objects = read_landing(spark, args.landing)
    daily.rebuild_price_table(objects, PriceTable(spark, args.table), args.reports)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a data folder, and show the result or write it as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args.rows)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files added to a data folder since its last run."""
    _show(discover_queries()[args.name](spark, args.data, args.root), args.rows)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the price table no longer references."""
    for folder in PriceTable(spark, args.table).unused_folders():
        print(folder)


def _build_search_service(
    spark: SparkSession, args: argparse.Namespace
) -> SearchService:
    if args.replies:
        return RecordedService(spark.read.schema(API_REPLIES).parquet(args.replies))
    client = SearchClient(
        args.url,
        dict(args.header),
        args.timeout,
        args.attempts,
        longest_wait_seconds=args.wait,
    )
    return LiveService(client, args.rate, args.connections, args.log)


def _staged(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet(path):
        return spark.read.schema(STAGED_OFFERS).parquet(path)
    return load.stage_export_lines(read_export_lines(spark, path))


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _show(df: DataFrame, num_rows: int) -> None:
    preview(df, num_rows).show(num_rows, truncate=False)


def _from_environment(setting: str) -> tuple[str, str]:
    """Resolve ``NAME=VARIABLE`` from the environment, keeping secrets off the command line."""
    name, _, env_var = setting.partition("=")
    if env_var not in os.environ:
        raise argparse.ArgumentTypeError(
            "expected NAME=VARIABLE, with the variable set"
        )
    return name, os.environ[env_var]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    secret_kwargs = {
        "type": _from_environment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VAR",
    }

    def add_command(
        name: str, handler: Callable, **paths: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option, help_text in paths.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return sub

    def add_service_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--url", help="the live search service")
        source.add_argument("--replies", help="Parquet table of recorded replies")
        sub.add_argument(
            "--header", help="a request header from the environment", **secret_kwargs
        )
        sub.add_argument("--rate", type=float, default=LiveService.requests_per_second)
        sub.add_argument("--connections", type=int, default=LiveService.connections)
        sub.add_argument("--timeout", type=float, default=SearchClient.timeout_seconds)
        sub.add_argument("--attempts", type=int, default=SearchClient.attempts)
        wait_kwargs = {
            "default": SearchClient.longest_wait_seconds,
            "help": "longest Retry-After",
        }
        sub.add_argument("--wait", type=float, **wait_kwargs)
        sub.add_argument(
            "--chunk", type=int, default=extract.Chunks.searches, help="per landing"
        )
        sub.add_argument("--log", help="Parquet table that collects the live replies")
        return sub

    searches_help = "Parquet table of searches"
    table_help = "folder of the price table"
    landing_area_help = "folder of the landing area"
    landing_help = "a landing area, a .parquet table of objects, or a folder of files"
    offers_help = "a CSV export, or a .parquet table of staged offers"
    rejects_help = "table that collects the rejected offers"
    location_help = "the catalog table's folder, if not that of its database"

    sub = add_command(
        "extract",
        _extract,
        searches=searches_help,
        landing=landing_area_help,
        failures="report",
    )
    add_service_options(sub).add_argument(
        "--resume", action="store_true", help="keep usable answers"
    )

    sub = add_command(
        "merge", _merge, landing=landing_help, history="output folder", skipped="report"
    )
    sub.add_argument("--files", type=int, help="number of files to write")
    add_command(
        "merge-new", _merge_new, landing=landing_help, store="folder of the store"
    )
    add_command(
        "build-history", _build_history, landing=landing_help, history="new table"
    )
    paths = {
        "landing": landing_help,
        "history": "folder of the nested history",
        "skipped": "report",
    }
    add_command("refresh-history", _refresh_history, **paths)
    add_command(
        "evolve-history",
        _evolve_history,
        **paths | {"history": "folder of the typed history"},
    )
    add_command("manifest", _manifest, landing="a folder of files", output="new table")
    add_command(
        "check-landing",
        _check_landing,
        landing=landing_help,
        report="table of bad snapshots",
    )

    history_help = "a merged history, or a .parquet table of documents"
    sub = add_command(
        "summarize", _summarize, history=history_help, export="output folder"
    )
    sub.add_argument(
        "--preview", type=int, nargs="?", const=PREVIEW_ROWS, help="rows to show"
    )

    sub = add_command(
        "load", _load, offers=offers_help, table=table_help, rejects=rejects_help
    )
    sub.add_argument("--mode", choices=LOAD_MODES, default="append")
    sub = add_command(
        "load-catalog", _load_catalog, offers=offers_help, rejects=rejects_help
    )
    sub.add_argument("--name", default=DEFAULT_TABLE, help="the table's name")
    sub.add_argument(
        "--location", help="folder of a new table, if not that of its database"
    )
    sub.add_argument("--mode", choices=catalog_load.MODES, default="new-dates")
    sub.add_argument(
        "--only", nargs="+", metavar="DATE", help="write no other fetch dates"
    )
    sub = add_command(
        "archive", _archive, table=table_help, archive="folder of the archive"
    )
    sub.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="first day to keep"
    )
    add_command("dedupe", _dedupe, table=table_help)
    sub = add_command("dedupe-catalog", _dedupe_catalog)
    sub.add_argument("--name", default=DEFAULT_TABLE, help="the table's name")
    sub.add_argument("--location", help=location_help)
    sub.add_argument(
        "--only", nargs="+", metavar="DATE", help="read no other fetch dates"
    )
    sub = add_command("compact", _compact, table=table_help)
    sub.add_argument(
        "--most-loads", type=int, default=1, help="loads that a date may consist of"
    )
    sub = add_command("compact-catalog", _compact_catalog)
    sub.add_argument("--name", default=DEFAULT_TABLE, help="the table's name")
    sub.add_argument("--location", help=location_help)
    sub.add_argument(
        "--most-files", type=int, default=1, help="small files that a date may have"
    )
    add_command("unused", _unused, table=table_help)

    sub = add_command("follow", _follow, root="the view's own folder")
    sub.add_argument("view", choices=[*FARE_VIEWS, *DAILY_REPORTS])
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help=table_help)
    source.add_argument(
        "--catalog", metavar="NAME", help="a catalog table to follow instead"
    )
    sub.add_argument("--location", help=location_help)
    sub.add_argument(
        "--name", help="a daily report's name in the catalog, if not its own"
    )
    sub.add_argument("--rows", type=int, default=DEFAULT_SHOW_ROWS, help="rows to show")

    sub = add_command(
        "publish", _publish, offers=offers_help, url="JDBC URL", rejects=rejects_help
    )
    sub.add_argument("--table", default=DEFAULT_TABLE)
    sub.add_argument(
        "--property", help="a connection property from the environment", **secret_kwargs
    )
    sub.add_argument("--connections", type=int, default=Database.connections)
    sub.add_argument(
        "--skip-loaded", action="store_true", help="leave out fetch dates that it has"
    )

    paths = {
        "searches": searches_help,
        "landing": landing_area_help,
        "run_folder": "this run's own folder",
    }
    sub = add_command("daily", _daily, **paths)
    target = sub.add_mutually_exclusive_group(required=True)
    target.add_argument("--table", help=table_help)
    target.add_argument(
        "--catalog", metavar="NAME", help="a catalog table to load instead"
    )
    target.add_argument("--database", help="JDBC URL of a database to load instead")
    sub.add_argument("--location", help=location_help)
    sub.add_argument(
        "--keep-others", action="store_true", help="leave the rows of other loads"
    )
    sub.add_argument(
        "--property", help="a connection property from the environment", **secret_kwargs
    )
    add_service_options(sub).add_argument(
        "--only", choices=daily.STAGES, help="run just this stage"
    )
    add_command(
        "rebuild",
        _rebuild,
        landing=landing_help,
        table=table_help,
        reports="folder for reports",
    )

    data_help = "folder of the input tables"
    queries = discover_queries()
    sub = add_command("query", _query, data=data_help)
    sub.add_argument("name", choices=queries, metavar="name")
    sub.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    sub.add_argument("--rows", type=int, default=DEFAULT_SHOW_ROWS, help="rows to show")

    sub = add_command("stream", _stream, data=data_help, root="the job's own folder")
    sub.add_argument(
        "name", choices=[name for name in queries if name.startswith("stream_")]
    )
    sub.add_argument("--rows", type=int, default=DEFAULT_SHOW_ROWS, help="rows to show")
    return parser

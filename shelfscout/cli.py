"""Refresh a listing warehouse, publish from it, query it, or keep tables current from a landing folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from shelfscout.functions.text import MATCH_ALL
from shelfscout.jobs import landing, publish, refresh
from shelfscout.jobs.ingest import (
    DamagedExportsError,
    UnknownExportError,
    resolve_export_names,
    withdraw_exports,
)
from shelfscout.jobs.relations import (
    LANDED_FILES,
    LINEAGE,
    MODELS,
    RAW,
    REJECTED,
    REPORT,
)
from shelfscout.plans.blame import compute_export_impact
from shelfscout.plans.dashboard import filter_products
from shelfscout.plans.drift import CRITICAL_VALUE
from shelfscout.plans.overlap import compute_file_overlap
from shelfscout.plans.queue import PAGE_SIZE, format_queue, get_search_page
from shelfscout.queries.index import QUERIES
from shelfscout.session import build_session
from shelfscout.sources.csv_exports import SEPARATORS
from shelfscout.sources.housekeeping import IDLE_HOURS
from shelfscout.sources.warehouse import KEEP_VERSIONS, Warehouse
from shelfscout.streaming.current_state import BestListings, FlagCounts, SnipeAlerts
from shelfscout.streaming.daily import DailyCategoryPrices, QualityMonitor
from shelfscout.streaming.exports import DashboardFeed, ExportIngestion
from shelfscout.streaming.price_drops import PriceDrops

logger = logging.getLogger(__name__)

# Distinct from a crash (1) or a usage error (2): rerunning the command will not fix this failure.
EXIT_GATE_FAILED = 3

FEED_JOBS = {
    "best-listings": BestListings,
    "flag-counts": FlagCounts,
    "daily-prices": DailyCategoryPrices,
    "quality": QualityMonitor,
    "price-drops": PriceDrops,
    "snipe-alerts": SnipeAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return ``EXIT_GATE_FAILED`` if the data fails a quality gate, is corrupt or has drifted."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfscout").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (
        refresh.QualityGateError,
        DamagedExportsError,
        landing.StaleReportError,
    ) as error:
        logger.error("%s", error)
        return EXIT_GATE_FAILED
    except UnknownExportError as error:
        parser.error(str(error))


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(args.master), args.warehouse, args.env, args.keep_versions
    )


def _separators(args: argparse.Namespace) -> dict[str, str]:
    """Map file patterns to separators, with command-line overrides taking precedence over the defaults."""
    overrides = {
        pattern: separator.replace(r"\t", "\t") for pattern, separator in args.separator
    }
    return overrides | {
        pattern: separator
        for pattern, separator in SEPARATORS.items()
        if pattern not in overrides
    }


def _refresh(args: argparse.Namespace) -> None:
    """Load CSV exports and rebuild every model, with quality gates between the layers."""
    options = {
        "separators": _separators(args),
        "skip_damaged": args.skip_damaged,
        "nested": args.nested,
    }
    options |= {"gated": not args.no_gates, "resume": args.resume}
    refresh.require_passed(
        refresh.refresh_warehouse(_open_warehouse(args), *args.sources, **options)
    )


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild one model and its downstream models from the stored tables."""
    refresh.require_passed(
        refresh.rebuild_model(
            _open_warehouse(args), args.model, gated=not args.no_gates
        )
    )


def _quarantine(args: argparse.Namespace) -> None:
    """Quarantine products that violate a quality rule, and build the marts from the rest."""
    refresh.require_passed(refresh.build_with_quarantine(_open_warehouse(args)))


def _export_queue(args: argparse.Namespace) -> None:
    """Refresh from CSV exports and write the sourcing queue."""
    options = {
        "category": args.category,
        "flag": args.flag,
        "separators": _separators(args),
    }
    queue_df = publish.refresh_and_export_queue(
        _open_warehouse(args), args.source, args.output, **options
    )
    queue_df.orderBy("queue_position").show(args.show)


def _dashboard(args: argparse.Namespace) -> None:
    """Write an extract of the stored report and the seven dashboard results."""
    results = publish.publish_dashboard(
        _open_warehouse(args).table(REPORT), args.output, args.category, args.flag
    )
    results["total_metrics"].show()


def _browse(args: argparse.Namespace) -> None:
    """Show one page of the stored report's sourcing queue, after applying the filters and search term."""
    filtered_df = filter_products(
        _open_warehouse(args).table(REPORT), args.category, args.flag
    )
    page_df = get_search_page(filtered_df, args.search, args.page, args.page_size)
    format_queue(page_df).orderBy("queue_position").show(args.page_size, truncate=False)


def _files(args: argparse.Namespace) -> None:
    """Show the ingestion status of each landed file, listing those that need attention first."""
    audit_df = landing.audit_files_with_snipe_counts(_open_warehouse(args)).drop(
        "source_file"
    )
    audit_df.orderBy("status", "landed_name").show(args.show, truncate=False)


def _overlap(args: argparse.Namespace) -> None:
    """Show how much new data each loaded export added to earlier ones, smallest contribution first."""
    compute_file_overlap(_open_warehouse(args).table(RAW)).orderBy(
        "new_count", "source_file"
    ).show(args.show, truncate=False)


def _attribute_failures(args: argparse.Namespace) -> None:
    """Show which exports contributed rows that fail the quality gate, worst first, and the impact of withdrawing each."""
    impact_df = compute_export_impact(_open_warehouse(args).table(RAW)).drop("file_id")
    impact_df.orderBy(F.desc("broken_count"), "source_file").show(
        args.show, truncate=False
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Delete the records of selected exports, and rebuild the models from the rest with quality gates."""
    warehouse = _open_warehouse(args)
    if args.file:
        withdraw_exports(warehouse, resolve_export_names(warehouse, args.file))
    else:
        landing.withdraw_high_error_exports(warehouse, args.max_error_percent)
    refresh.require_passed(landing.refresh_if_stale(warehouse, args.extract))


def _trace_lineage(args: argparse.Namespace) -> None:
    """Store the source file and record of each product in the report, and show the lineage of selected products."""
    lineage_df = landing.trace_lineage(_open_warehouse(args))
    selected_df = (
        lineage_df.filter(F.col("product_id").isin(args.products))
        if args.products
        else lineage_df
    )
    selected_df.show(args.show, truncate=False)


def _drift(args: argparse.Namespace) -> int:
    """Compare new exports with earlier ones before loading them, and show the categories that drifted or disappeared."""
    spark = build_session(args.master)
    folders = [args.earlier, args.later]
    drift_df = landing.compare_loads(
        spark, folders, _separators(args), args.critical_value, args.nested
    )
    alerts_df = drift_df.filter(
        "drifted OR value_count = 0 AND previous_count > 0"
    ).drop("load")
    alerts_df.orderBy(
        F.desc_nulls_first("distance"), "primary_category", "measure"
    ).show(args.show, truncate=False)
    return 0 if alerts_df.isEmpty() else EXIT_GATE_FAILED


def _expired(args: argparse.Namespace) -> None:
    """List folders from earlier runs that are no longer needed. Nothing is deleted."""
    expired_folders = _open_warehouse(args).expired(
        *args.output, idle_hours=args.idle_hours
    )
    for folder in expired_folders:
        print(*(folder if args.long else [folder.uri]), sep="\t")
    logger.info(
        "%d folders with %d bytes are no longer needed",
        len(expired_folders),
        sum(f.size for f in expired_folders),
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement in which placeholders such as {product_quadrants} refer to the environment's tables."""
    all_relations = (RAW, REJECTED, LANDED_FILES, *MODELS, LINEAGE)
    relations = {
        relation.name: relation
        for relation in all_relations
        if f"{{{relation.name}}}" in args.statement
    }
    _open_warehouse(args).sql(args.statement, dict(args.bind), **relations).show(
        args.show, truncate=False
    )


def _watch_exports(args: argparse.Namespace) -> None:
    """Append CSV exports to the raw table exactly once as they land, and optionally keep an extract up to date."""
    warehouse = _open_warehouse(args)
    read_options = (_separators(args), args.settle, args.nested, args.reload_changed)
    job = (
        DashboardFeed(warehouse, args.extract, *read_options)
        if args.extract
        else ExportIngestion(warehouse, *read_options)
    )
    job.start(args.landing, args.every).awaitTermination()
    job.result().drop("source_file").orderBy("status", "landed_name").show(
        args.show, truncate=False
    )


def _watch_feed(args: argparse.Namespace) -> None:
    """Update a streaming job's tables from Parquet snapshot files as they land."""
    warehouse = _open_warehouse(args)
    folder = warehouse.stream_folder(args.job)
    if FEED_JOBS[args.job] is SnipeAlerts:
        job = SnipeAlerts(warehouse.spark, folder, warehouse.table(REPORT))
    else:
        job = FEED_JOBS[args.job](warehouse.spark, folder)
    job.start(args.landing, args.every).awaitTermination()
    job.result().show(args.show)


def _run(args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    result_df = QUERIES[args.query](build_session(args.master), args.data_dir)
    if args.output:
        result_df = publish.export_extract(result_df, args.output)
    result_df.show(args.show)


def _list_queries(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscout", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default, what spark-submit or the configuration says",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    warehouse, gates, output, filters, stream, dialect = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the warehouse's root folder",
    )
    warehouse.add_argument(
        "--env", default="dev", help="the environment whose tables to use"
    )
    warehouse.add_argument(
        "--keep-versions",
        type=int,
        default=KEEP_VERSIONS,
        metavar="N",
        help="of each table",
    )
    gates.add_argument(
        "--no-gates", action="store_true", help="publish without checking any rule"
    )
    output.add_argument("--output", required=True, metavar="FOLDER")
    filters.add_argument(
        "--category",
        default=MATCH_ALL,
        metavar="PATTERN",
        help="category filter, as in LIKE",
    )
    filters.add_argument(
        "--flag",
        default=MATCH_ALL,
        metavar="PATTERN",
        help="action flag filter, as in LIKE",
    )
    stream.add_argument("--landing", required=True, metavar="FOLDER")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, catch up and stop",
    )
    dialect.add_argument(
        "--separator",
        nargs=2,
        action="append",
        default=[],
        metavar=("PATTERN", "CHARACTER"),
        help=r"as '*.tsv' '\t'",
    )
    nested = argparse.ArgumentParser(add_help=False)
    nested.add_argument(
        "--nested",
        action="store_true",
        help="also take the exports in subfolders, at any depth",
    )

    subparser = add_command("refresh", _refresh, warehouse, gates, dialect, nested)
    subparser.add_argument(
        "sources", nargs="+", metavar="FOLDER", help="folders of CSV exports"
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run on these files finished",
    )
    subparser.add_argument(
        "--skip-damaged",
        action="store_true",
        help="load the intact files rather than none",
    )
    add_command("rebuild", _rebuild, warehouse, gates).add_argument(
        "model", choices=[model.name for model in MODELS]
    )
    add_command("quarantine", _quarantine, warehouse)
    subparser = add_command("queue", _export_queue, warehouse, output, filters, dialect)
    subparser.add_argument("source", metavar="FOLDER", help="of CSV exports")
    add_command("dashboard", _dashboard, warehouse, output, filters)
    subparser = add_command("browse", _browse, warehouse, filters)
    subparser.add_argument(
        "--search", metavar="TERM", help="text to find in id, name, category or flag"
    )
    subparser.add_argument("--page", type=int, default=1)
    subparser.add_argument("--page-size", type=int, default=PAGE_SIZE, metavar="ROWS")
    add_command("files", _files, warehouse)
    add_command("overlap", _overlap, warehouse)
    add_command("blame", _attribute_failures, warehouse)
    subparser = add_command("withdraw", _withdraw, warehouse)
    selection_group = subparser.add_mutually_exclusive_group(required=True)
    selection_group.add_argument(
        "--file",
        action="append",
        metavar="NAME",
        help="the end of its path, such as acme/7.csv",
    )
    selection_group.add_argument(
        "--max-error-percent",
        type=float,
        metavar="N",
        help="withdraw every export with more errors",
    )
    subparser.add_argument(
        "--extract", metavar="FOLDER", help="export the report here if it passes"
    )
    add_command("trace", _trace_lineage, warehouse).add_argument(
        "products", nargs="*", metavar="PRODUCT_ID"
    )
    subparser = add_command("drift", _drift, dialect, nested)
    subparser.add_argument("earlier", metavar="EARLIER_FOLDER")
    subparser.add_argument("later", metavar="LATER_FOLDER")
    subparser.add_argument(
        "--critical-value",
        type=float,
        default=CRITICAL_VALUE,
        help="higher gives fewer warnings",
    )
    subparser = add_command("expired", _expired, warehouse)
    subparser.add_argument(
        "--output",
        action="append",
        default=[],
        metavar="FOLDER",
        help="also search this output",
    )
    subparser.add_argument(
        "--idle-hours",
        type=float,
        default=IDLE_HOURS,
        help="after which a draft is abandoned",
    )
    subparser.add_argument(
        "--long", action="store_true", help="add each folder's reason and bytes"
    )
    subparser = add_command("sql", _sql, warehouse)
    subparser.add_argument("statement")
    subparser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set :NAME",
    )
    subparser = add_command(
        "watch-exports", _watch_exports, warehouse, stream, dialect, nested
    )
    subparser.add_argument(
        "--extract",
        metavar="FOLDER",
        help="refresh after each batch, and export the report here",
    )
    subparser.add_argument(
        "--settle",
        type=float,
        default=0,
        metavar="SECONDS",
        help="to wait after a last write",
    )
    subparser.add_argument(
        "--reload-changed",
        action="store_true",
        help="let a changed file replace its old records",
    )
    add_command("watch-feed", _watch_feed, warehouse, stream).add_argument(
        "job", choices=FEED_JOBS
    )
    subparser = add_command("run", _run)
    subparser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from 'shelfscout list'"
    )
    subparser.add_argument(
        "data_dir",
        metavar="FOLDER",
        help="the folder that holds raw_listings.parquet and the rest",
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result here as Parquet"
    )
    add_command("list", _list_queries)
    return parser

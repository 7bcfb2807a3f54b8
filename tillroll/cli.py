"""The `tillroll` CLI, with one subcommand per job.

The exit status is 0 on success and 1 if validation fails. All other errors propagate, so the caller never
mistakes a failed run for a successful one.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.models import queries as model_queries
from tillroll.plans import queries as job_queries
from tillroll.plans.history import catalog_history_table, update_catalog_history
from tillroll.plans.kpi_job import run_kpi_job
from tillroll.plans.loading import LoadedTables
from tillroll.plans.merges import current_state_table, merge_catalog, merge_items
from tillroll.plans.refresh import backfill, refresh_from_folders
from tillroll.plans.workflow import ValidationError, Workflow
from tillroll.quality import headers
from tillroll.quality import queries as quality_queries
from tillroll.quality.quarantine import quarantine_bad_records
from tillroll.reports import queries as report_queries
from tillroll.reports.preview import kpi_preview
from tillroll.schemas import TABLE_SPECS, ORDER_ITEMS, PRODUCTS, Shop
from tillroll.session import settings
from tillroll.sinks.export import FORMAT_OPTIONS, export_table
from tillroll.sinks.key_value import DynamoDbStore
from tillroll.sinks.kpi_store import KpiStore, KpiTable
from tillroll.sinks.records import CATEGORY_RECORDS, ORDER_RECORDS
from tillroll.sources import queries as source_queries
from tillroll.sources.inference import read_inferred
from tillroll.sources.landing import LandingArea
from tillroll.sources.records import scan
from tillroll.sources.tables import NOTIFICATION_SCHEMA
from tillroll.storage import exists
from tillroll.streaming import queries as stream_queries
from tillroll.streaming.arrivals import start_refresh_on_arrival
from tillroll.streaming.notices import start_notified_loads
from tillroll.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]
Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    report_queries,
    source_queries,
    quality_queries,
    job_queries,
    stream_queries,
    model_queries,
)
_KPI_LAYOUTS = {"category": CATEGORY_RECORDS, "order": ORDER_RECORDS}
_EXPORTS = {table_spec.name: table_spec for table_spec in TABLE_SPECS}
_MERGE_TARGETS = {
    ORDER_ITEMS.name: (ORDER_ITEMS, merge_items),
    PRODUCTS.name: (PRODUCTS, merge_catalog),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules by name. Each builds a DataFrame from a data folder."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_kpi_store(spark: SparkSession, args: Arguments) -> KpiStore:
    if args.dynamodb:
        return KpiStore.in_key_value_store(
            spark, DynamoDbStore(), args.category_table, args.order_table, args.rejects
        )
    return KpiStore.at(spark, args.category_table, args.order_table)


def _get_loaded_tables(spark: SparkSession, args: Arguments) -> LoadedTables:
    tables = LoadedTables(spark, args.tables)
    if not tables.loads():
        raise FileNotFoundError(f"nothing has been loaded into {args.tables}")
    return tables


def _validate(spark: SparkSession, args: Arguments) -> int:
    """Check the column names of every file, and fail if a table lacks a column or cannot be read."""
    landing_area = LandingArea.at(spark, args.base)
    if args.report:
        headers.validate_files(landing_area).write.parquet(args.report)
    results = sorted(headers.validate_tables(landing_area).collect())
    for result in results:
        column_details = "".join(
            f"; {kind}: {result[kind]}"
            for kind in ("missing", "unexpected")
            if result[kind]
        )
        print(
            f"{result.table_name}: {result.status} ({result.failing_files} of {result.files} files fail{column_details})"
        )
    return int(any(result.status not in headers.PASSING_STATUSES for result in results))


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of both KPI results without writing them."""
    landing_area = LandingArea.at(spark, args.base)
    shop_tables = Shop(*(scan(landing_area, table_spec) for table_spec in TABLE_SPECS))
    kpi_preview(shop_tables, args.rows).show(2 * args.rows, truncate=False)


def _kpis(spark: SparkSession, args: Arguments) -> None:
    """Compute and store both KPI tables from all files, without validating them."""
    run_kpi_job(
        LandingArea.at(spark, args.base),
        _open_kpi_store(spark, args),
        preview=args.rows,
    )


def _run(spark: SparkSession, args: Arguments) -> int:
    """Validate all files, and store both KPI tables only if they pass."""
    try:
        Workflow(
            LandingArea.at(spark, args.base),
            _open_kpi_store(spark, args),
            args.audit,
            args.rows,
        ).run(args.set_aside)
    except ValidationError as error:
        log.error("nothing was stored: %s", error)
        return 1
    return 0


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write valid records to typed tables and invalid records to a quarantine table."""
    invalid_df = quarantine_bad_records(LandingArea.at(spark, args.base), args.output)
    invalid_df.groupBy("table_name").agg(count("*").alias("quarantined")).show()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load each new file into the typed tables exactly once."""
    LoadedTables(spark, args.tables).load_new(LandingArea.at(spark, args.base))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of the typed tables into fewer, sorted files."""
    _get_loaded_tables(spark, args).compact()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a stored KPI table as plain files, overwriting any previous export."""
    if not exists(spark, args.table):
        raise FileNotFoundError(f"no such table: {args.table}")
    export_table(
        KpiTable.at(spark, args.table, _KPI_LAYOUTS[args.kpis]).records,
        args.format,
        args.target,
    )


def _infer(spark: SparkSession, args: Arguments) -> None:
    """Convert one table's files to Parquet with an inferred schema, keeping all columns."""
    with settings(spark, {"spark.sql.caseSensitive": True}):
        read_inferred(
            LandingArea.at(spark, args.base), _EXPORTS[args.export]
        ).write.parquet(args.output)


def _history(spark: SparkSession, args: Arguments) -> None:
    """Update the product version history with newly landed records."""
    product_updates = spark.read.schema(PRODUCTS.landed_schema).parquet(args.deliveries)
    update_catalog_history(catalog_history_table(spark, args.table), product_updates)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the item or product files into a current-state table with one row per ID."""
    table_spec, merge_fn = _MERGE_TARGETS[args.export]
    landing_area = LandingArea.at(spark, args.base)
    merge_fn(current_state_table(spark, args.table, table_spec), landing_area).groupBy(
        "merge_action"
    ).count().show()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Recompute only the dates affected by new, overwritten or deleted files."""
    refresh_from_folders(
        LandingArea.at(spark, args.base),
        LoadedTables(spark, args.tables),
        _open_kpi_store(spark, args),
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute a date range from the typed tables."""
    backfill(
        _get_loaded_tables(spark, args).rows(),
        _open_kpi_store(spark, args),
        args.first,
        args.last,
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Watch the three landing folders, and refresh both KPI tables as files arrive."""
    landing_area = LandingArea.at(spark, args.base)
    tables = LoadedTables(spark, args.tables)
    start_refresh_on_arrival(
        landing_area,
        tables,
        _open_kpi_store(spark, args),
        args.checkpoint,
        args.interval,
    ).awaitTermination()


def _listen(spark: SparkSession, args: Arguments) -> None:
    """Load files in response to object store notifications, and refresh both KPI tables."""
    landing_area = LandingArea.at(spark, args.base)
    tables = LoadedTables(spark, args.tables)
    notifications = read_parquet_stream(spark, args.notices, NOTIFICATION_SCHEMA)
    query = start_notified_loads(
        notifications,
        args.bucket,
        landing_area,
        tables,
        args.outcomes,
        args.checkpoint,
        args.interval,
        _open_kpi_store(spark, args),
    )
    query.awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a report, check, model or replay on a data folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    base_opts, store_opts, table_opts, stream_opts, display_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    base_opts.add_argument(
        "base", help="folder that holds orders/, order_items/ and products/"
    )
    store_opts.add_argument(
        "category_table",
        help="path of the category KPI table, or its name with --dynamodb",
    )
    store_opts.add_argument(
        "order_table", help="path of the order KPI table, or its name with --dynamodb"
    )
    store_opts.add_argument(
        "--dynamodb", action="store_true", help="put the records into DynamoDB"
    )
    store_opts.add_argument(
        "--rejects", help="with --dynamodb: folder for the rows that lack a key"
    )
    table_opts.add_argument(
        "--tables", required=True, help="folder of the typed tables and their ledger"
    )
    stream_opts.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream_opts.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up once and stop"
    )
    display_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )

    parser = argparse.ArgumentParser(
        "tillroll", description="Daily shop KPIs from CSV exports."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("validate", _validate, base_opts).add_argument(
        "--report", help="new table for the verdict on each file"
    )
    add_command("preview", _preview, base_opts, display_opts)
    add_command("kpis", _kpis, base_opts, store_opts, display_opts)
    run_parser = add_command("run", _run, base_opts, store_opts, display_opts)
    run_parser.add_argument(
        "--audit",
        required=True,
        help="folder for reports, outcomes and quarantined files",
    )
    run_parser.add_argument(
        "--set-aside",
        action="store_true",
        help="quarantine failing files and go on without them",
    )
    add_command("quarantine", _quarantine, base_opts).add_argument(
        "output", help="new folder for the four tables"
    )
    add_command("load", _load, base_opts, table_opts)
    add_command("compact", _compact, table_opts)
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "kpis", choices=_KPI_LAYOUTS, help="which KPIs the table holds"
    )
    export_parser.add_argument("table", help="path of the stored table")
    export_parser.add_argument("target", help="folder for the files")
    export_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    infer_parser = add_command("infer", _infer, base_opts)
    infer_parser.add_argument("export", choices=_EXPORTS)
    infer_parser.add_argument("output", help="new Parquet table")
    history_parser = add_command("history", _history)
    history_parser.add_argument(
        "deliveries", help="Parquet table of product rows with their landed_at"
    )
    history_parser.add_argument("table", help="path of the history table")
    merge_parser = add_command("merge", _merge, base_opts)
    merge_parser.add_argument("export", choices=_MERGE_TARGETS)
    merge_parser.add_argument("table", help="path of the table to merge into")
    add_command("refresh", _refresh, base_opts, store_opts, table_opts)
    backfill_parser = add_command("backfill", _backfill, store_opts, table_opts)
    for flag in ("--first", "--last"):
        backfill_parser.add_argument(
            flag, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    add_command("watch", _watch, base_opts, store_opts, table_opts, stream_opts)
    listen_parser = add_command(
        "listen", _listen, base_opts, store_opts, table_opts, stream_opts
    )
    listen_parser.add_argument(
        "--notices",
        required=True,
        help="folder in which notices appear as Parquet files",
    )
    listen_parser.add_argument(
        "--bucket",
        required=True,
        help="name of the bucket that has the base folder at its top",
    )
    listen_parser.add_argument(
        "--outcomes",
        required=True,
        help="table that tells what became of each announced key",
    )
    query_parser = add_command("query", _query, display_opts)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", help="folder with the shop's history as Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet table for the whole result; without it, print the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "dynamodb", False) != bool(getattr(args, "rejects", None)):
        parser.error("--dynamodb and --rejects go together")
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes NAME=VALUE")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark_conf = {
        "spark.ui.enabled": "false",
        **dict(setting.split("=", 1) for setting in args.conf),
    }
    spark = (
        SparkSession.builder.appName("tillroll").config(map=spark_conf).getOrCreate()
    )
    return args.command(spark, args) or 0

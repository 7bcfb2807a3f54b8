"""Entry points that replay each batch job over the historical data in a folder and return what the job stored.

Tables are written under `output`, which should be empty and defaults to a scratch folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.dates import is_before_date, build_time_range_filters
from tillroll.functions.measures import STORED_DECIMAL, as_double
from tillroll.operators.rows import union_by_name
from tillroll.plans.history import catalog_history_table, update_catalog_history
from tillroll.plans.kpi_job import run_kpi_job, store_kpis
from tillroll.plans.loading import LoadedTables
from tillroll.plans.merges import (
    current_state_table,
    merge_catalog,
    merge_items,
    store_latest_records,
)
from tillroll.plans.refresh import backfill, incremental_refresh
from tillroll.plans.workflow import ValidationError, Workflow
from tillroll.reports import queries as reports
from tillroll.reports.category import category_kpis
from tillroll.reports.orders import order_kpis
from tillroll.schemas import ORDER_ITEMS, PRODUCTS, TableSpec
from tillroll.session import run_concurrently
from tillroll.sinks import records
from tillroll.sinks.export import FORMAT_OPTIONS, export_table, read_exported_table
from tillroll.sinks.key_value import FolderStore
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.sinks.kpi_store import KpiStore, KpiTable
from tillroll.sinks.records import CATEGORY_RECORDS, ORDER_RECORDS, RecordLayout
from tillroll.sources.archive import restore_archive, restore_landing_area
from tillroll.sources.tables import read_archive, read_source_table, read_shop_tables
from tillroll.storage import create_scratch_folder

FIRST_RUN_UNTIL = date(2024, 7, 16)
SECOND_RUN_FROM = date(2024, 3, 16)
MONTHLY_LOADS = (date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1))


def kpi_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compute and store both KPI tables from the CSV files."""
    store = KpiStore.under(spark, output or create_scratch_folder(spark))
    run_kpi_job(restore_landing_area(spark, data_dir), store)
    return store.read()


def validated_kpi_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the CSV files, quarantine the invalid ones and store the KPIs of the rest.

    If a table is left without a valid file, nothing is stored and the result is empty.
    """
    output_dir = output or create_scratch_folder(spark)
    store = KpiStore.under(spark, output_dir)
    try:
        Workflow(
            restore_landing_area(spark, data_dir), store, f"{output_dir}/audit"
        ).run(set_aside_failing=True)
    except ValidationError as error:
        if not error.unreadable_tables:
            raise
    return store.read()


def load_landing_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_until: date = date(2025, 3, 1),
) -> DataFrame:
    """Load the CSV files that landed before `first_load_until`, then the rest, and return the ledger."""
    archive_df = read_archive(spark, data_dir)
    landing_dir = create_scratch_folder(spark)
    tables = LoadedTables(spark, output or create_scratch_folder(spark))
    is_before_cutoff = is_before_date("landed_at", first_load_until)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        tables.load_new(restore_archive(archive_df.where(batch_filter), landing_dir))
    return tables.ledger().select(
        "object_key", "table_name", "load_no", "rows_loaded", "keyless_rows"
    )


def compact_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Load the CSV files in batches up to each date in `stops`, compact, load the rest, compact again, and summarize."""
    archive_df = read_archive(spark, data_dir)
    landing_dir = create_scratch_folder(spark)
    tables = LoadedTables(spark, output or create_scratch_folder(spark))
    for load_count, batch_filter in enumerate(
        build_time_range_filters("landed_at", stops), 1
    ):
        tables.load_new(restore_archive(archive_df.where(batch_filter), landing_dir))
        if load_count >= len(stops):
            tables.compact()
    return tables.summary()


def export_kpi_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_until: date = date(2025, 3, 1),
) -> DataFrame:
    """Run the KPI job twice with a preview, export both tables after each run, and read the exports back."""
    archive_df = read_archive(spark, data_dir)
    landing_dir = create_scratch_folder(spark)
    output_dir = output or create_scratch_folder(spark)
    store = KpiStore.under(spark, output_dir)

    def export_and_read_back(job: tuple[KpiTable, str]) -> DataFrame:
        table, file_format = job
        export_path = f"{output_dir}/exports/{file_format}/{table.layout.name}"
        export_table(table.records, file_format, export_path)
        label_columns = lit(file_format).alias("file_format"), lit(
            table.layout.name
        ).alias("table_name")
        return read_exported_table(
            spark, file_format, export_path, table.layout.schema
        ).select(*label_columns, "*")

    for batch_filter in build_time_range_filters("landed_at", [first_run_until]):
        run_kpi_job(
            restore_archive(archive_df.where(batch_filter), landing_dir),
            store,
            preview=20,
        )
        exported_dfs = run_concurrently(
            spark,
            export_and_read_back,
            [(table, file_format) for table in store for file_format in FORMAT_OPTIONS],
        )
    return records.with_double_measures(union_by_name(exported_dfs))


def catalog_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_until: date = date(2024, 1, 1),
) -> DataFrame:
    """Build the catalog history from product rows that landed before `first_run_until`, then update it with the rest."""
    products_df = read_source_table(spark, data_dir, PRODUCTS)
    table = catalog_history_table(spark, output or create_scratch_folder(spark))
    for batch_filter in build_time_range_filters("landed_at", [first_run_until]):
        update_catalog_history(table, products_df.where(batch_filter))
    return table.read()


def upsert_category_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_until: date = FIRST_RUN_UNTIL,
    second_run_from: date = SECOND_RUN_FROM,
) -> DataFrame:
    """Upsert the category KPIs for two overlapping `landed_at` ranges, and return the table."""
    shop = read_shop_tables(spark, data_dir)
    table = KpiStore.under(spark, output or create_scratch_folder(spark)).category
    for batch_filter in (
        is_before_date("landed_at", first_run_until),
        ~is_before_date("landed_at", second_run_from),
    ):
        table.put(category_kpis(shop.items.where(batch_filter), shop.products))
    return table.read()


def upsert_order_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_until: date = FIRST_RUN_UNTIL,
    second_run_from: date = SECOND_RUN_FROM,
) -> DataFrame:
    """Upsert the order KPIs for two overlapping `landed_at` ranges, and return the table."""
    shop = read_shop_tables(spark, data_dir)
    table = KpiStore.under(spark, output or create_scratch_folder(spark)).order
    for batch_filter in (
        is_before_date("landed_at", first_run_until),
        ~is_before_date("landed_at", second_run_from),
    ):
        table.put(
            order_kpis(shop.orders.where(batch_filter), shop.items.where(batch_filter))
        )
    return table.read()


def put_kpi_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both KPI results to a file-backed key-value store, and return one row per stored measure."""
    output_dir = output or create_scratch_folder(spark)
    kv_store = FolderStore.at(spark, f"{output_dir}/store")
    store_kpis(
        read_shop_tables(spark, data_dir),
        KpiStore.in_key_value_store(
            spark,
            kv_store,
            CATEGORY_RECORDS.name,
            ORDER_RECORDS.name,
            f"{output_dir}/rejects",
        ),
    )

    def read_stored_measures(layout: RecordLayout) -> DataFrame:
        measures = [
            col(name).cast(STORED_DECIMAL).alias(name) for name in layout.measures
        ]
        stored_df = kv_store.read(spark, layout.name, layout.schema, layout.keys)
        return stored_df.unpivot(list(layout.keys), measures, "measure", "stored_value")

    measures_df = records.union_kpi_tables(
        read_stored_measures(CATEGORY_RECORDS), read_stored_measures(ORDER_RECORDS)
    )
    measure_value = as_double("stored_value").alias("measure_value")
    return measures_df.select(
        "table_name", "category", "order_date", "measure", measure_value, "stored_value"
    )


def incremental_kpi_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored_until: date = date(2024, 12, 1),
) -> DataFrame:
    """Store the KPIs of rows that landed before `stored_until`, refresh them with the rest, and return the changes."""
    shop = read_shop_tables(spark, data_dir)
    store = KpiStore.under(spark, output or create_scratch_folder(spark))
    is_before_cutoff = is_before_date("landed_at", stored_until)
    store_kpis(shop.where(is_before_cutoff), store)
    return incremental_refresh(shop, shop.where(~is_before_cutoff), store)


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored_until: date = date(2024, 4, 1),
    first: date = date(2024, 3, 10),
    last: date = date(2024, 4, 20),
) -> DataFrame:
    """Store the KPIs of rows that landed before `stored_until`, then backfill a date range from all rows."""
    shop = read_shop_tables(spark, data_dir)
    store = KpiStore.under(spark, output or create_scratch_folder(spark))
    store_kpis(shop.where(is_before_date("landed_at", stored_until)), store)
    backfill(shop, store, first, last)
    return store.read()


def _init_current_state_table(
    spark: SparkSession, data_dir: str, output: str | None, export: TableSpec
) -> KeyedTable:
    table = current_state_table(
        spark, f"{output or create_scratch_folder(spark)}/{export.name}", export
    )
    store_latest_records(table, read_source_table(spark, data_dir, export))
    return table


def merge_landed_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a table with each item's latest row, then merge the item files into it."""
    area = restore_landing_area(spark, data_dir, ORDER_ITEMS)
    return merge_items(
        _init_current_state_table(spark, data_dir, output, ORDER_ITEMS),
        area,
        read_archive(spark, data_dir),
    )


def merge_catalog_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a table with each product's latest row, then merge the catalog files into it."""
    area = restore_landing_area(spark, data_dir, PRODUCTS)
    return merge_catalog(
        _init_current_state_table(spark, data_dir, output, PRODUCTS),
        area,
        read_archive(spark, data_dir),
    )


def category_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category KPIs in storage format, including rejected records, without writing them."""
    return records.to_records(reports.category_kpis(spark, data_dir))


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order KPIs in storage format, including rejected records, without writing them."""
    return records.to_records(reports.order_kpis(spark, data_dir))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order KPIs with the date formatted as the string key used in a store."""
    return records.with_string_dates(reports.order_kpis(spark, data_dir))


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category KPIs with null measures replaced by 0."""
    return records.fill_nulls_with_zero(reports.category_kpis(spark, data_dir))


def decimal_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order KPIs with doubles cast to decimals, for stores that have no floating-point type."""
    return records.with_decimal_measures(reports.order_kpis(spark, data_dir))

"""The main KPI job: read three CSV folders and write two keyed KPI tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillroll.reports.category import category_kpis
from tillroll.reports.orders import order_kpis
from tillroll.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec, Shop
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources.landing import LandingArea
from tillroll.sources.pieces import for_each_table
from tillroll.sources.records import scan
from tillroll.storage import short_lived_folder, write_and_read_back

log = logging.getLogger(__name__)

_KPI_COLUMNS = {
    ORDERS.name: ("order_id", "user_id", "created_at"),
    ORDER_ITEMS.name: (
        "id",
        "order_id",
        "product_id",
        "status",
        "created_at",
        "sale_price",
    ),
    PRODUCTS.name: ("id", "category"),
}


def store_kpis(shop: Shop, store: KpiStore, preview: int = 0) -> None:
    """Compute the category and order KPIs from all rows, print the first `preview` rows of each, and upsert them."""
    store.put(
        category_kpis(shop.items, shop.products),
        order_kpis(shop.orders, shop.items),
        preview=preview,
    )


def run_kpi_job(
    area: LandingArea,
    store: KpiStore,
    files_df: DataFrame | None = None,
    preview: int = 0,
) -> None:
    """Compute KPIs from all data files, or those listed in `files_df`, and upsert them into both tables of `store`.

    Each file is parsed once, with columns pruned to those the KPIs use. A missing folder, like any other read
    or write error, fails the run. The job is always safe to rerun.
    """
    area.require_folders()
    with short_lived_folder(area.spark) as temp_dir:

        def parse_table(spec: TableSpec) -> DataFrame:
            return write_and_read_back(
                scan(area, spec, files_df).selectExpr(*_KPI_COLUMNS[spec.name]),
                f"{temp_dir}/{spec.name}",
            )

        store_kpis(Shop(*for_each_table(area.spark, parse_table)), store, preview)
    log.info("stored the KPIs of %s", area.base)

"""Incrementally refresh the stored KPI tables by recomputing only the affected days.

Distinct counts cannot be updated from a delta, so each affected day is recomputed in full.
"""

from __future__ import annotations

import logging
from collections.abc import Set
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tillroll.functions.dates import is_before_date, parse_date
from tillroll.operators.joins import filter_by_batch_keys
from tillroll.operators.rows import union_by_name
from tillroll.plans.kpi_job import store_kpis
from tillroll.plans.loading import (
    LoadedTables,
    is_compaction,
    filter_loads_with_deletes,
)
from tillroll.reports.category import category_kpis
from tillroll.reports.orders import order_kpis
from tillroll.schemas import TIMESTAMP, Shop
from tillroll.sinks.commits import CommitFolder
from tillroll.sinks.kpi_store import KpiStore, KpiTable
from tillroll.sinks.records import union_kpi_tables, with_double_measures
from tillroll.sources.landing import LandingArea

log = logging.getLogger(__name__)

Days = Set[date | None]

_MAX_DATE_RANGES = 32


def _with_created_date(rows: DataFrame) -> DataFrame:
    """Derive `created_date` if it is missing. Loaded tables already store it, which allows predicate pushdown."""
    return (
        rows
        if "created_date" in rows.columns
        else rows.withColumn("created_date", parse_date("created_at"))
    )


def _is_in_days(column: str, days: Days) -> Column:
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days - {None})) or "NULL"
    matches_date = expr(f"CAST({column} AS DATE) IN ({date_literals})")
    return matches_date | col(column).isNull() if None in days else matches_date


def _build_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Group sorted days into inclusive date ranges, merging across the shortest gaps to stay within `_MAX_DATE_RANGES`."""
    gaps = sorted(
        (
            (next_day - prev_day, prev_day, next_day)
            for prev_day, next_day in pairwise(days)
        ),
        reverse=True,
    )
    breaks = sorted(
        (prev_day, next_day)
        for gap_size, prev_day, next_day in gaps[: _MAX_DATE_RANGES - 1]
        if gap_size.days > 1
    )
    bounds = [*days[:1], *(day for gap in breaks for day in gap), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def rows_of_days(rows: DataFrame, days: Days) -> DataFrame:
    """Return the rows created on `days`. If the date is derived, range filters on `created_at` are pushed down instead."""
    if (
        "created_date" not in rows.columns
        and rows.schema["created_at"].dataType == TIMESTAMP
    ):
        in_ranges = col("created_at").isNull() if None in days else lit(False)
        for start_date, end_date in _build_date_ranges(sorted(days - {None})):
            within_upper_bound = (
                is_before_date("created_at", end_date + timedelta(1))
                if end_date < date.max
                else lit(True)
            )
            in_ranges |= ~is_before_date("created_at", start_date) & within_upper_bound
        rows = rows.where(in_ranges)
    return _with_created_date(rows).where(_is_in_days("created_date", days))


def _compute_kpis(
    shop: Shop, items_df: DataFrame, orders_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute category KPIs for `items_df`, and order KPIs for `orders_df` using all their items regardless of date."""
    return category_kpis(items_df, shop.products), order_kpis(
        orders_df, filter_by_batch_keys(shop.items, orders_df, "order_id")
    )


def find_affected_days(
    changed: Shop, shop: Shop, product_days_df: DataFrame | None = None
) -> tuple[Days, Days]:
    """Return the category KPI dates and the order KPI dates affected by the `changed` rows.

    An item affects its own date and its order's date, an order affects its own date, and a product affects the
    dates of all its items. Product dates come from `product_days_df` if given, otherwise from the items. Only
    distinct dates are collected to the driver, so the result is bounded by the number of calendar days.
    """
    sales_df = shop.items if product_days_df is None else product_days_df
    affected_sales_df = filter_by_batch_keys(
        sales_df, changed.products.withColumnRenamed("id", "product_id"), "product_id"
    )
    affected_orders_df = filter_by_batch_keys(shop.orders, changed.items, "order_id")
    sources = {
        "category": (changed.items, affected_sales_df),
        "order": (changed.orders, affected_orders_df),
    }
    table_days_df = union_by_name(
        _with_created_date(df).select(lit(table).alias("table"), "created_date")
        for table in sources
        for df in sources[table]
    )
    affected_days = table_days_df.distinct().collect()
    return {day for table, day in affected_days if table == "category"}, {
        day for table, day in affected_days if table == "order"
    }


def refresh_days(
    shop: Shop, days: tuple[Days, Days], store: KpiStore, has_deletes: bool = False
) -> None:
    """Recompute the category and order KPIs for the given days from all of `shop`, and upsert them.

    If `has_deletes` is set, also delete records for those days that no longer have any source rows.
    """
    kpis = _compute_kpis(shop, *map(rows_of_days, (shop.items, shop.orders), days))
    store.put(
        *kpis,
        [
            _is_in_days("order_date", table_days) if has_deletes else None
            for table_days in days
        ],
    )
    log.info("refreshed %d category days and %d order days", *map(len, days))


def _find_changed_records(table: KpiTable, earlier: DataFrame) -> DataFrame:
    keys = list(table.layout.keys)
    measures = struct(*table.layout.measures)
    return with_double_measures(
        table.records.read()
        .join(earlier.select(*keys, measures.alias("before")), keys, "left")
        .where(~measures.eqNullSafe(col("before")))
        .withColumn("is_new", col("before").isNull())
        .drop("before")
    )


def incremental_refresh(shop: Shop, new_rows: Shop, store: KpiStore) -> DataFrame:
    """Refresh Parquet KPI tables for `new_rows`, which `shop` must include, and return the changed records."""
    previous_snapshots = [table.records.read() for table in store]
    refresh_days(shop, find_affected_days(new_rows, shop), store)
    changes_df = union_kpi_tables(
        *map(_find_changed_records, store, previous_snapshots)
    )
    return changes_df.withColumn(
        "change_type", when(col("is_new"), "inserted").otherwise("updated")
    ).drop("is_new")


def backfill(shop: Shop, store: KpiStore, start_date: date, end_date: date) -> None:
    """Recompute and upsert the KPIs from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(f"the range ends ({end_date}) before it starts ({start_date})")
    in_range = col("created_date").between(start_date, end_date)
    store.put(
        *_compute_kpis(
            shop,
            _with_created_date(shop.items).where(in_range),
            _with_created_date(shop.orders).where(in_range),
        )
    )


def publish_loads(tables: LoadedTables, store: KpiStore) -> None:
    """Update `store` with all unpublished loads. The tables must feed only this store.

    Loads are marked as published after both KPI writes, so the next run retries any that were interrupted.
    """
    checkpoints = CommitFolder(tables.spark, f"{tables.path}/_published")
    last_published = max(
        (int(marker.tag) for marker in checkpoints.commits()), default=0
    )
    pending_loads = [load for load in tables.loads() if load.number > last_published]
    if not pending_loads:
        return
    shop = tables.rows()
    if is_compaction(pending_loads[0]):
        # Compaction loses track of which rows its loads deleted, so any stored record may be stale. Do a full refresh.
        store.put(
            category_kpis(shop.items, shop.products),
            order_kpis(shop.orders, shop.items),
            [lit(True)] * 2,
        )
    elif len(pending_loads) == 1 and not last_published:
        store_kpis(shop, store)
    else:
        days = find_affected_days(
            tables.changed_by(pending_loads), shop, tables.product_days()
        )
        refresh_days(shop, days, store, bool(filter_loads_with_deletes(pending_loads)))
    checkpoints.mark(str(pending_loads[-1].number))
    checkpoints.keep_last_mark()


def refresh_from_folders(
    area: LandingArea, tables: LoadedTables, store: KpiStore
) -> None:
    """Sync `store` with the landing area, accounting for new, overwritten and deleted files.

    Only changed files are parsed, and only the affected days are recomputed.
    """
    tables.mirror(area)
    publish_loads(tables, store)

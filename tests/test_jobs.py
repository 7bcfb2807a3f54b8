"""End-to-end tests for the batch jobs: validation, interruptions, restarts and data corrections."""

from __future__ import annotations

import os
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    create_items_df,
    create_orders_df,
    create_products_df,
    query_duckdb,
    stopped_before_commit,
    write_files,
)
from tillroll.definitions import load_sql_definition
from tillroll.plans import loading
from tillroll.plans.kpi_job import run_kpi_job
from tillroll.plans.loading import LoadedTables
from tillroll.plans.merges import current_state_table, merge_items, store_latest_records
from tillroll.plans.refresh import (
    find_affected_days,
    backfill,
    incremental_refresh,
    publish_loads,
    refresh_from_folders,
    rows_of_days,
)
from tillroll.plans.workflow import STOPPED, SUCCEEDED, ValidationError, Workflow
from tillroll.schemas import TABLE_SPECS, ORDER_ITEMS, Shop
from tillroll.sinks import commits
from tillroll.sinks.key_value import FolderStore
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sinks.records import ORDER_RECORDS
from tillroll.sources.landing import LandingArea
from tillroll.sources.pieces import file_digests
from tillroll.sources.tables import read_shop_tables

FILES_MISSING_STATUS_COLUMN = {
    "order_items/bad.csv": "id,order_id,product_id,created_at,sale_price\n2,1,1,2025-01-01T12:00:00,5\n"
}


@pytest.fixture
def workflow(shop) -> Workflow:
    return Workflow(shop.area, shop.store, str(shop.folder / "audit"))


def test_rerun_completes_kpi_job_interrupted_between_writes(shop):
    with stopped_before_commit(lambda path: "/by_day/" in path):
        run_kpi_job(shop.area, shop.store)
    shop.assert_revenue({("Toys", 1): 10}, {})
    run_kpi_job(shop.area, shop.store)
    shop.assert_revenue({("Toys", 1): 10}, {1: 10})


def test_jobs_fail_on_missing_input_directory(spark, shop):
    missing_area = LandingArea.at(spark, str(shop.folder / "Mistyped"))
    with pytest.raises(FileNotFoundError, match="Mistyped/orders"):
        run_kpi_job(missing_area, shop.store)
    with pytest.raises(FileNotFoundError):
        refresh_from_folders(missing_area, shop.tables, shop.store)
    with pytest.raises(FileNotFoundError):
        shop.tables.load_new(missing_area)


def test_missing_column_fails_validation_before_kpis_are_written(shop, workflow):
    write_files(shop.base, FILES_MISSING_STATUS_COLUMN)
    with pytest.raises(ValidationError) as exc_info:
        workflow.run()
    assert (exc_info.value.failing_files, workflow.outcomes()) == (1, [STOPPED])
    shop.assert_revenue({}, {})


def test_invalid_file_is_quarantined_until_reuploaded(shop, workflow):
    write_files(shop.base, FILES_MISSING_STATUS_COLUMN)
    workflow.run(set_aside_failing=True)
    shop.assert_revenue({("Toys", 1): 10}, {1: 10})
    assert workflow.outcomes() == [STOPPED, SUCCEEDED]
    assert_rows_approx_equal(
        workflow.reports().groupBy("attempt").count(), [(1, 4), (2, 3)]
    )
    (quarantined_file,) = (shop.folder / "audit").rglob("bad.csv")
    assert (
        quarantined_file.read_bytes()
        == (shop.base / "order_items/bad.csv").read_bytes()
    )

    shop.land_item("bad", 2, order_id=1, product_id=1, day=1, price=5)
    workflow.run()
    shop.assert_revenue({("Toys", 1): 15}, {1: 15})


def test_success_is_recorded_only_after_both_writes(workflow):
    with stopped_before_commit(lambda path: "/by_day/" in path):
        workflow.run()
    assert workflow.outcomes() == []


def test_interrupted_load_does_not_lose_or_duplicate_rows(shop):
    shop.tables.load_new(shop.area)
    shop.land_order("second", 2, day=2)
    with stopped_before_commit(lambda path: True):
        shop.tables.load_new(shop.area)
    for _ in range(2):
        shop.tables.load_new(shop.area)
    assert_rows_approx_equal(
        shop.tables.rows().orders.select("object_key", "load_no", "order_id"),
        [("Data/orders/first.csv", 1, 1), ("Data/orders/second.csv", 2, 2)],
    )


@pytest.mark.parametrize("other_files", [1, 1100])
def test_file_deleted_before_read_fails_run_and_loads_once_when_restored(
    shop, workflow, other_files
):
    shop.land_header_only_items(other_files)
    for job in (workflow.run, lambda: shop.tables.load_new(shop.area)):
        shop.land_item("second", 2, order_id=1, product_id=1, day=1, price=500)
        with shop.withdrawing_before_reads("order_items/second.csv"), pytest.raises(
            Exception, match="second.csv"
        ):
            job()
    assert workflow.outcomes() == [] and shop.tables.loads() == []

    shop.land_item("second", 2, order_id=1, product_id=1, day=1, price=500)
    for _ in range(2):
        shop.tables.load_new(shop.area)
    assert_rows_approx_equal(
        shop.tables.rows().items.select("sale_price"), [(10,), (500,)]
    )


def test_refresh_handles_overwritten_and_deleted_files(shop):
    shop.land_order("second", 2, day=2)
    shop.land_item("second", 2, order_id=2, product_id=1, day=2, price=5)
    refresh_from_folders(shop.area, shop.tables, shop.store)
    shop.assert_revenue({("Toys", 1): 10, ("Toys", 2): 5}, {1: 10, 2: 5})

    shop.land_product("first", 1, "Puzzles")
    (shop.base / "orders/second.csv").unlink()
    with stopped_before_commit(lambda path: "/by_day/" in path):
        refresh_from_folders(shop.area, shop.tables, shop.store)
    refresh_from_folders(shop.area, shop.tables, shop.store)
    shop.assert_revenue({("Puzzles", 1): 10, ("Puzzles", 2): 5}, {1: 10})

    markers_before = shop.commit_markers()
    refresh_from_folders(shop.area, shop.tables, shop.store)
    assert shop.commit_markers() == markers_before


def test_refresh_detects_overwrite_with_same_size_and_mtime(shop, monkeypatch):
    refresh_from_folders(shop.area, shop.tables, shop.store)
    original_stat = (shop.base / "order_items/first.csv").stat()
    shop.land_item("first", 1, order_id=1, product_id=1, day=1, price=99)
    os.utime(
        shop.base / "order_items/first.csv",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    monkeypatch.setattr(loading, "SETTLING_NS", 0)
    refresh_from_folders(shop.area, shop.tables, shop.store)
    shop.assert_revenue({("Toys", 1): 99}, {1: 99})

    def mock_file_digests(area: LandingArea, listing):
        assert listing.isEmpty(), "settled files are not read again"
        return file_digests(area, listing)

    monkeypatch.setattr(loading, "file_digests", mock_file_digests)
    shop.tables.mirror(shop.area)


def test_refresh_of_messy_files_matches_full_recompute(spark, messy_dir, tmp_path):
    final_files = dict(
        as_tuples(
            query_duckdb(messy_dir, "SELECT object_key, content FROM landing_files")
        )
    )
    partial_files = {
        key: "\n".join(final_files[key].split("\n")[:6])
        for key in final_files
        if key.endswith(("1.csv", "3.csv"))
    }
    files_to_delete = {
        f"Data/{spec.name}/withdrawn.csv": final_files[f"Data/{spec.name}/again.csv"]
        for spec in TABLE_SPECS
    }
    area = LandingArea.at(
        spark,
        f"{write_files(tmp_path, final_files | partial_files | files_to_delete)}/Data",
    )
    tables = LoadedTables(spark, str(tmp_path / "loaded"))
    store = KpiStore.under(spark, str(tmp_path))
    refresh_from_folders(area, tables, store)

    write_files(tmp_path, {key: final_files[key] for key in partial_files})
    for key in files_to_delete:
        (tmp_path / key).unlink()
    refresh_from_folders(area, tables, store)
    assert_matches_sql(store.read(), messy_dir, load_sql_definition("plans/kpi_job"))


def test_compaction_preserves_rows_and_file_deletions(shop, monkeypatch):
    monkeypatch.setattr(commits, "FOLD_AFTER", 2)
    shop.land_order("gone", 9, day=9)
    refresh_from_folders(shop.area, shop.tables, shop.store)
    for order_id in (2, 3):
        shop.land_order(f"order-{order_id}", order_id, day=order_id)
        shop.tables.load_new(shop.area)
    with stopped_before_commit(lambda path: True):
        shop.tables.compact()
    shop.tables.compact()

    (shop.base / "orders/gone.csv").unlink()
    shop.tables.mirror(shop.area)
    for order_id in (5, 6):
        shop.land_order(f"order-{order_id}", order_id, day=order_id)
        shop.tables.load_new(shop.area)
    assert [load.number for load in shop.tables.loads()] == [3, 5, 6]
    assert_rows_approx_equal(
        shop.tables.rows().orders.select("order_id", "load_no"),
        [(n, n) for n in (1, 2, 3, 5, 6)],
    )
    publish_loads(shop.tables, shop.store)
    shop.assert_revenue({("Toys", 1): 10}, {1: 10, 2: 0, 3: 0, 5: 0, 6: 0})


def test_refresh_pushes_down_created_at_filters(spark, messy_dir, capsys):
    items = read_shop_tables(spark, messy_dir).items
    rows_of_days(items, {date(2024, 3, 1), date(2024, 3, 2), date(2024, 5, 9)}).explain(
        "formatted"
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert re.findall(r"created_at,2024-(\d\d-\d\d)", pushed_filters) == [
        "03-01",
        "03-03",
        "05-09",
        "05-10",
    ]

    sparse_dates = {
        None,
        date.max,
        *(date(2024, 1, 1) + timedelta(3 * step) for step in range(100)),
    }
    expected = [
        row
        for row in as_tuples(items.toArrow())
        if (row[5] and row[5].date()) in sparse_dates
    ]
    assert_rows_approx_equal(
        rows_of_days(items, sparse_dates).drop("created_date"), expected
    )


def test_finds_days_affected_by_product_change_without_scanning_items(shop):
    shop.tables.load_new(shop.area)
    tables = shop.tables.rows()
    unreadable_tables = tables._replace(
        items=tables.items.where("assert_true(id < 0) IS NULL")
    )
    changed_rows = tables.where(lit(False))._replace(products=tables.products)
    assert find_affected_days(
        changed_rows, unreadable_tables, shop.tables.product_days()
    ) == ({date(2025, 1, 1)}, set())


def test_refresh_updates_key_value_store_using_only_puts(spark, shop):
    kv_store = FolderStore.at(spark, str(shop.folder / "store"))
    kpi_store = KpiStore.in_key_value_store(
        spark, kv_store, "by_category", "by_day", str(shop.folder / "rejects")
    )
    refresh_from_folders(shop.area, shop.tables, kpi_store)
    shop.land_item("first", 1, order_id=1, product_id=1, day=1, price=125)
    refresh_from_folders(shop.area, shop.tables, kpi_store)
    stored_df = kv_store.read(spark, "by_day", ORDER_RECORDS.schema, ORDER_RECORDS.keys)
    assert_rows_approx_equal(
        stored_df.select("order_date", "total_revenue"), [("2025-01-01", 125)]
    )


def test_finds_only_days_affected_by_new_rows(spark):
    shop = Shop(
        create_orders_df(
            spark,
            "order_id created_at",
            (1, "2025-01-01"),
            (2, "2025-01-02"),
            (3, "2025-01-03"),
        ),
        create_items_df(
            spark,
            "order_id product_id created_at",
            (1, 1, "2025-01-11"),
            (2, 2, None),
            (2, 3, "2025-01-13"),
        ),
        create_products_df(spark, "id", (1,), (2,), (3,)),
    )
    new_rows = Shop(
        shop.orders.where("order_id = 3"),
        shop.items.where("order_id = 1"),
        shop.products.where("id = 2"),
    )
    assert find_affected_days(new_rows, shop) == (
        {date(2025, 1, 11), None},
        {date(2025, 1, 1), date(2025, 1, 3)},
    )


def test_incremental_refresh_is_idempotent(shop):
    shop.tables.load_new(shop.area)
    tables = shop.tables.rows()
    assert_rows_approx_equal(
        incremental_refresh(tables, tables, shop.store).select("change_type"),
        [("inserted",)] * 2,
    )
    assert_rows_approx_equal(incremental_refresh(tables, tables, shop.store), [])


def test_chunked_backfill_matches_full_range_backfill(spark, messy_dir, tmp_path):
    shop = read_shop_tables(spark, messy_dir)
    full_store, chunked_store = (
        KpiStore.under(spark, str(tmp_path / name)) for name in ("at_once", "in_parts")
    )
    backfill(shop, full_store, date(2024, 3, 1), date(2024, 4, 30))
    backfill(shop, chunked_store, date(2024, 3, 1), date(2024, 4, 2))
    backfill(shop, chunked_store, date(2024, 4, 1), date(2024, 4, 30))
    assert_rows_approx_equal(chunked_store.read(), full_store.read())
    with pytest.raises(ValueError, match="before it starts"):
        backfill(shop, full_store, date(2024, 3, 2), date(2024, 3, 1))


def test_interrupted_merge_can_be_retried(spark, shop):
    table = current_state_table(spark, str(shop.folder / "items"), ORDER_ITEMS)
    store_latest_records(
        table, create_items_df(spark, "id sale_price", (1, 99), (7, 70))
    )
    with stopped_before_commit(lambda path: True):
        merge_items(table, shop.area)
    for _ in range(2):
        merged_df = merge_items(table, shop.area)
        assert_rows_approx_equal(
            merged_df.select("id", "sale_price", "merge_action"),
            [(1, 10, "replaced"), (7, 70, "kept")],
        )

"""Entry points that run each data quality check on the tables and landing archive in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.rows import get_latest_per_key, union_by_name
from tillroll.quality import (
    catalog,
    deliveries,
    headers,
    keys,
    profile,
    quarantine,
    reconciliation,
    rules,
)
from tillroll.reports.category import category_kpis
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources.archive import restore_landing_area
from tillroll.sources.landing import DEFAULT_BASE, LandingArea
from tillroll.sources.tables import (
    LANDING_BUCKET,
    read_archive,
    read_items,
    read_notifications,
    read_orders,
    read_products,
    read_shop_tables,
)
from tillroll.storage import create_scratch_folder


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each data file's header against its table's expected columns."""
    return headers.validate_files(restore_landing_area(spark, data_dir))


def validate_tables(
    spark: SparkSession, data_dir: str, bases: Sequence[str] = (DEFAULT_BASE, "Archive")
) -> DataFrame:
    """Validate the headers of all three tables under each base folder (live and archive by default)."""
    root = restore_landing_area(spark, data_dir).root
    return union_by_name(
        headers.validate_tables(LandingArea(spark, root, base)).select(
            lit(base).alias("base_folder"), "*"
        )
        for base in bases
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid CSV records to typed tables and return the quarantined records."""
    return quarantine.quarantine_bad_records(
        restore_landing_area(spark, data_dir), output or create_scratch_folder(spark)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts that each table has used."""
    return deliveries.detect_header_drift(read_archive(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under a different name."""
    return deliveries.find_duplicate_files(read_archive(spark, data_dir))


def unannounced_files(
    spark: SparkSession, data_dir: str, bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Find data files with no object store notification."""
    return deliveries.find_files_without_notifications(
        read_archive(spark, data_dir), read_notifications(spark, data_dir), bucket
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days from creation to first landing for orders and items."""
    return deliveries.late_arrival_report(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def item_rule_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine item rows that fail a validation rule and count failures per landing date."""
    return rules.check_items(
        read_items(spark, data_dir),
        f"{output or create_scratch_folder(spark)}/item_quarantine",
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in all three tables."""
    return keys.duplicate_key_audit(read_shop_tables(spark, data_dir))


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown products, unknown orders and orders without items."""
    return keys.unmatched_key_audit(read_shop_tables(spark, data_dir))


def order_item_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose item count or customer is inconsistent with their items."""
    return keys.check_order_item_consistency(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def catalog_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that are duplicate listings of the same product, with their combined revenue."""
    return keys.find_catalog_duplicate_groups(
        read_products(spark, data_dir), read_items(spark, data_dir)
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's spelling variants and the revenue each one splits into a separate KPI row."""
    return catalog.audit_category_spellings(
        read_items(spark, data_dir), read_products(spark, data_dir)
    )


def respelled_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category KPIs after normalizing each category to its canonical spelling."""
    return category_kpis(
        read_items(spark, data_dir),
        catalog.with_canonical_categories(read_products(spark, data_dir)),
    )


def mispriced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item rows whose sale price is an outlier relative to the product's list price."""
    return catalog.find_mispriced_items(
        read_items(spark, data_dir), read_products(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column."""
    return profile.column_profile(read_shop_tables(spark, data_dir))


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue between the two KPI tables."""
    return reconciliation.reconcile_kpis(read_shop_tables(spark, data_dir))


def stored_kpi_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the category KPIs and compare them with KPIs recomputed from each product's latest catalog row."""
    items = read_items(spark, data_dir)
    products = read_products(spark, data_dir)
    table = KpiStore.under(spark, output or create_scratch_folder(spark)).category
    table.put(category_kpis(items, products))
    latest_products = get_latest_per_key(
        products.select("id", "category", "landed_at"), "id"
    )
    return reconciliation.detect_stored_kpi_drift(
        table.records.read(), category_kpis(items, latest_products)
    )

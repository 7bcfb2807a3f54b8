"""Storage for the category and order KPI tables and their rejected records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.session import run_concurrently
from tillroll.sinks.key_value import KeyValueStore, KeyValueTable
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.sinks.records import (
    CATEGORY_RECORDS,
    ORDER_RECORDS,
    RecordLayout,
    union_kpi_tables,
    to_records,
    with_double_measures,
)
from tillroll.storage import short_lived_folder, write_and_read_back

log = logging.getLogger(__name__)


def _keyed_table(spark: SparkSession, path: str, layout: RecordLayout) -> KeyedTable:
    return KeyedTable(spark, path, layout.schema, layout.keys)


@dataclass(frozen=True)
class KpiTable:
    """A KPI table. Records with a null key column cannot be looked up, so they are written to `rejects`."""

    layout: RecordLayout
    records: KeyedTable | KeyValueTable
    rejects: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str, layout: RecordLayout) -> KpiTable:
        """Return a Parquet-backed table at `path`, with rejected records in `<path>/_rejects`."""
        return cls(
            layout,
            _keyed_table(spark, path, layout),
            _keyed_table(spark, f"{path}/_rejects", layout),
        )

    def put(self, kpis: DataFrame) -> None:
        """Upsert KPI rows, fully replacing records with matching keys and leaving the rest unchanged."""
        with short_lived_folder(kpis.sparkSession) as staging_dir:
            self.put_records(
                write_and_read_back(to_records(kpis), f"{staging_dir}/records")
            )

    def put_records(
        self, records: DataFrame, replace_where: Column | None = None
    ) -> None:
        """Upsert records that are already materialized.

        If `replace_where` is given, `records` must be complete for that predicate: matching stored rows whose key
        is absent from `records` are deleted. Key-value stores only support puts, so stale records remain there.
        """
        has_complete_key = self.layout.has_whole_key()
        keys = self.layout.keys

        def upsert(destination: tuple[KeyedTable | KeyValueTable, Column]) -> None:
            table, row_filter = destination
            updates = records.where(row_filter)
            if replace_where is None:
                table.upsert(updates)
            elif isinstance(table, KeyedTable):
                table.upsert(
                    updates,
                    table.read()
                    .where(replace_where)
                    .select(*keys)
                    .subtract(updates.select(*keys)),
                )
            else:
                log.warning(
                    "%s keeps any record whose rows were all withdrawn", table.name
                )
                table.upsert(updates)

        run_concurrently(
            records.sparkSession,
            upsert,
            [(self.records, has_complete_key), (self.rejects, ~has_complete_key)],
        )

    def show(self, records: DataFrame, num_rows: int) -> None:
        """Print the table name, then the schema and first `num_rows` of `records`, sorted by key and untruncated."""
        print(self.layout.name)
        records.printSchema()
        with_double_measures(records).orderBy(*self.layout.keys).show(
            num_rows, truncate=False
        )

    def read(self) -> DataFrame:
        """Read a Parquet-backed table, with measures cast to double."""
        return with_double_measures(self.records.read())


class KpiStore(NamedTuple):
    category: KpiTable
    order: KpiTable

    @classmethod
    def at(cls, spark: SparkSession, category_path: str, order_path: str) -> KpiStore:
        """Return a store backed by Parquet tables at the given paths."""
        return cls(
            KpiTable.at(spark, category_path, CATEGORY_RECORDS),
            KpiTable.at(spark, order_path, ORDER_RECORDS),
        )

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> KpiStore:
        """Return a store backed by Parquet tables with their default names under `base_dir`."""
        return cls.at(
            spark,
            f"{base_dir}/{CATEGORY_RECORDS.name}",
            f"{base_dir}/{ORDER_RECORDS.name}",
        )

    @classmethod
    def in_key_value_store(
        cls,
        spark: SparkSession,
        store: KeyValueStore,
        category_table: str,
        order_table: str,
        rejects_dir: str,
    ) -> KpiStore:
        """Return a store backed by the named key-value tables. Rejects go to `<rejects_dir>/<table name>`."""
        return cls(
            *(
                KpiTable(
                    layout,
                    KeyValueTable(store, name),
                    _keyed_table(spark, f"{rejects_dir}/{name}", layout),
                )
                for layout, name in (
                    (CATEGORY_RECORDS, category_table),
                    (ORDER_RECORDS, order_table),
                )
            )
        )

    def put(
        self,
        category_kpis: DataFrame,
        order_kpis: DataFrame,
        replace_where: Sequence[Column | None] = (None, None),
        preview: int = 0,
    ) -> None:
        """Materialize both results, then upsert the category KPIs followed by the order KPIs.

        Nothing is stored if either computation fails. If a run stops between the two writes, rerunning completes
        it. `replace_where` holds one predicate per table; see `KpiTable.put_records`. If `preview` is nonzero,
        each result's schema and that many of its staged records are printed before writing.
        """
        spark = category_kpis.sparkSession
        with short_lived_folder(spark) as staging_dir:
            kpis_by_path = {
                f"{staging_dir}/category": category_kpis,
                f"{staging_dir}/order": order_kpis,
            }
            staged_records = run_concurrently(
                spark,
                lambda path: write_and_read_back(to_records(kpis_by_path[path]), path),
                kpis_by_path,
            )
            for table, records in zip(self, staged_records if preview else ()):
                table.show(records, preview)
            for table, records, predicate in zip(self, staged_records, replace_where):
                table.put_records(records, predicate)

    def read(self) -> DataFrame:
        """Return the union of both Parquet-backed KPI tables."""
        return union_kpi_tables(self.category.read(), self.order.read())

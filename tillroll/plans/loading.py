"""Load each CSV file exactly once into one of three typed tables, and track the loads in a ledger.

A load commits its rows and ledger entries atomically, so an interrupted load has no effect. The same applies
to compaction, which rewrites many small loads into a few sorted files.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)
from pyspark.sql.types import DateType, IntegerType, StructType

from tillroll.functions.dates import parse_date
from tillroll.operators.joins import filter_by_batch_keys, skew_join
from tillroll.operators.rows import cluster_by_keys, union_by_name
from tillroll.schemas import (
    TABLE_SPECS,
    MONEY_TOTAL,
    ORDER_ITEMS,
    STRING,
    BIGINT,
    TableSpec,
    Shop,
    build_schema,
)
from tillroll.session import run_concurrently
from tillroll.sinks.commits import Commit, CommitFolder
from tillroll.sources.landing import LISTING_SCHEMA, LandingArea
from tillroll.sources.pieces import file_digests, for_each_table
from tillroll.sources.records import scan
from tillroll.storage import short_lived_folder, write_and_read_back

log = logging.getLogger(__name__)

# A file version is identified by its object key and load. A revision is a load that also tombstones earlier versions.
_LINEAGE_SCHEMA = build_schema(object_key=STRING, load_no=IntegerType())
_LEDGER_ENTRY_SCHEMA = build_schema(
    load_no=IntegerType(), rows_loaded=BIGINT, keyless_rows=BIGINT, digest=BIGINT
)
_LEDGER_SCHEMA = StructType([*LISTING_SCHEMA, *_LEDGER_ENTRY_SCHEMA])
_PRODUCT_DAYS_SCHEMA = build_schema(product_id=BIGINT, created_date=DateType())
_ADDITION = "addition"
_REVISION = "revision"
_COMPACTED = "compacted-"

# Overwriting a file younger than this may not change its modification time, due to coarse timestamps and clock skew.
SETTLING_NS = 15 * 60 * 10**9


def _stored_schema(export: TableSpec) -> StructType:
    date_fields = (
        build_schema(created_date=DateType()) if "created_at" in export.columns else []
    )
    return StructType([*_LINEAGE_SCHEMA, *export.schema, *date_fields])


def _write_rows(
    commit: Commit, area: LandingArea, files: DataFrame, export: TableSpec
) -> DataFrame:
    """Write one table's new rows, and return each written row's source file and whether its key is null."""
    df = scan(area, export, files).withColumn("load_no", lit(commit.number))
    if "created_at" in export.columns:
        # Sort by date so that a refresh can use Parquet statistics to skip the days it does not need.
        df = df.withColumn(
            "created_date", parse_date("created_at")
        ).sortWithinPartitions("created_date")
    written_df = commit.write(export.name, df)
    if export is ORDER_ITEMS:
        commit.write(
            "product_days", written_df.select(_PRODUCT_DAYS_SCHEMA.names).distinct()
        )
    return written_df.select("object_key", col(export.key).isNull().alias("is_keyless"))


def _build_ledger_entries(
    commit: Commit, files: DataFrame, written_dfs: list[DataFrame]
) -> DataFrame:
    return (
        union_by_name([files, *written_dfs])
        .groupBy("object_key")
        .agg(
            *(F.max(name).alias(name) for name in ("size", "modified_ns", "digest")),
            count("is_keyless").alias("rows_loaded"),
            count_if("is_keyless").alias("keyless_rows"),
        )
        .withColumns(
            {
                "table_name": expr("split_part(object_key, '/', 2)"),
                "load_no": lit(commit.number),
            }
        )
    )


def filter_loads_with_deletes(loads: Sequence[Commit]) -> list[Commit]:
    """Return the loads that deleted rows."""
    return [load for load in loads if load.tag.endswith(_REVISION)]


def is_compaction(load: Commit) -> bool:
    return load.tag.startswith(_COMPACTED)


@dataclass(frozen=True)
class LoadedTables:
    """The typed tables and their ledger, stored in one folder. Each row has `object_key` and `load_no` for lineage."""

    spark: SparkSession
    path: str

    def load_new(self, area: LandingArea, offered: DataFrame | None = None) -> None:
        """Load the files in the landing area, or those listed in `offered`, whose key is not yet in the ledger."""
        if offered is None:
            area.require_folders()
            offered = area.listing()
        self._compact(self._folder.due_for_folding())
        with short_lived_folder(self.spark) as temp_dir:
            new_files_df = write_and_read_back(
                offered.withColumn("digest", lit(None).cast(BIGINT)),
                f"{temp_dir}/offered",
            )
            if self.loads():
                loaded_files_df = filter_by_batch_keys(
                    self.ledger(), new_files_df, "object_key", "table_name"
                )
                new_files_df = write_and_read_back(
                    new_files_df.join(loaded_files_df, "object_key", "anti"),
                    f"{temp_dir}/new",
                )
            if not new_files_df.isEmpty():
                self._load(area, new_files_df)

    def mirror(self, area: LandingArea) -> None:
        """Sync the tables to match the files currently in the landing area.

        A file whose size or modification time changed is reloaded, replacing its old rows, and the rows of a
        deleted file are tombstoned. A missing folder is an error, not a deletion of all its files. A file loaded
        within `SETTLING_NS` of its last modification is also compared by digest, until a run checks it past that age.
        """
        area.require_folders()
        self._compact(self._folder.due_for_folding())
        watermarks = CommitFolder(self.spark, f"{self.path}/_settled")
        settling_cutoff_ns = time.time_ns() - SETTLING_NS
        watermark_ns = max(
            (int(marker.tag) for marker in watermarks.commits()), default=0
        )
        is_new = col("load_no").isNull()
        is_deleted = col("is_there").isNull()
        modified_ns = col("modified_ns")
        needs_digest_check = (
            ~is_deleted
            & col("loaded_digest").isNotNull()
            & (modified_ns >= watermark_ns)
        )
        is_overwritten = needs_digest_check & (col("digest") != col("loaded_digest"))

        ledger_df = self.ledger().withColumnRenamed("digest", "loaded_digest")
        joined_df = (
            area.listing()
            .withColumn("is_there", lit(True))
            .join(ledger_df, LISTING_SCHEMA.names, "full")
        )
        with short_lived_folder(self.spark) as temp_dir:
            candidates_df = write_and_read_back(
                joined_df.where(is_new | is_deleted | needs_digest_check),
                f"{temp_dir}/suspects",
            )
            digests_df = file_digests(
                area,
                candidates_df.where(
                    needs_digest_check | is_new & (modified_ns >= settling_cutoff_ns)
                ),
            )
            changes_df = write_and_read_back(
                candidates_df.join(digests_df, "object_key", "left"),
                f"{temp_dir}/changes",
            )
            new_files_df = changes_df.where(is_new | is_overwritten).select(
                *LISTING_SCHEMA.names, "digest"
            )
            tombstones_df = changes_df.where(is_deleted | is_overwritten).select(
                _LINEAGE_SCHEMA.names
            )
            if not tombstones_df.isEmpty():
                self._load(area, new_files_df, tombstones_df)
            elif not new_files_df.isEmpty():
                self._load(area, new_files_df)
            if not changes_df.where(
                needs_digest_check & (modified_ns < settling_cutoff_ns)
            ).isEmpty():
                watermarks.mark(str(settling_cutoff_ns))
                watermarks.keep_last_mark()

    def compact(self) -> None:
        """Compact all loads into a few files, clustering orders and items by date, without reading any CSV file.

        No rows change and no files are reloaded. Loading also compacts the most recent loads automatically.
        """
        self._compact(self.loads())

    def loads(self) -> list[Commit]:
        """Return the loads, oldest first. A compaction replaces the loads it rewrote and takes the last one's number."""
        return self._folder.commits()

    def ledger(self) -> DataFrame:
        """Return one row per active file, with its load number and row counts."""
        loads = self.loads()
        return self._current(self._folder.read("ledger", _LEDGER_SCHEMA, loads), loads)

    def rows(self) -> Shop:
        """Return the rows of all active files."""
        loads = self.loads()
        return Shop(
            *(self._current(self._read(spec, loads), loads) for spec in TABLE_SPECS)
        )

    def summary(self) -> DataFrame:
        """Return row, file and key counts and price totals by table and date. Compaction must not change these."""
        combined_df = union_by_name(
            df.select(
                lit(spec.name).alias("table_name"),
                col(spec.key).alias("key"),
                *(
                    {"object_key", "created_date", "sale_price", "retail_price"}
                    & {*df.columns}
                ),
            )
            for spec, df in self.rows().by_export()
        )
        return combined_df.groupBy("table_name", "created_date").agg(
            count("*").alias("row_count"),
            count_distinct("object_key").alias("source_files"),
            count_distinct("key").alias("distinct_keys"),
            F.sum(coalesce("sale_price", "retail_price"))
            .cast(MONEY_TOTAL)
            .alias("price_total"),
        )

    def product_days(self) -> DataFrame:
        """Return each `product_id` with the dates on which it was sold, including deleted sales."""
        return self._folder.read("product_days", _PRODUCT_DAYS_SCHEMA)

    def changed_by(self, loads: Sequence[Commit]) -> Shop:
        """Return the rows that the given loads inserted or deleted."""
        inserted = Shop(*(self._read(spec, loads) for spec in TABLE_SPECS))
        if not filter_loads_with_deletes(loads):
            return inserted
        return Shop(
            *(
                df.unionByName(
                    skew_join(
                        self._read(spec),
                        self._retired(loads),
                        _LINEAGE_SCHEMA.names,
                        "semi",
                    )
                )
                for spec, df in inserted.by_export()
            )
        )

    @property
    def _folder(self) -> CommitFolder:
        return CommitFolder(self.spark, self.path)

    def _read(
        self, export: TableSpec, loads: Sequence[Commit] | None = None
    ) -> DataFrame:
        return self._folder.read(export.name, _stored_schema(export), loads)

    def _retired(self, loads: Sequence[Commit]) -> DataFrame:
        return self._folder.read(
            "retired", _LINEAGE_SCHEMA, filter_loads_with_deletes(loads)
        )

    def _current(self, rows: DataFrame, loads: Sequence[Commit]) -> DataFrame:
        return (
            skew_join(rows, self._retired(loads), _LINEAGE_SCHEMA.names, "anti")
            if filter_loads_with_deletes(loads)
            else rows
        )

    def _load(
        self,
        area: LandingArea,
        files: DataFrame,
        tombstones_df: DataFrame | None = None,
    ) -> None:
        with self._folder.commit(
            _ADDITION if tombstones_df is None else _REVISION
        ) as commit:
            written_dfs = for_each_table(
                self.spark, partial(_write_rows, commit, area, files)
            )
            commit.write("ledger", _build_ledger_entries(commit, files, written_dfs))
            if tombstones_df is not None:
                commit.write("retired", tombstones_df)
        log.info("finished load %d into %s", commit.number, self.path)

    def _compact(self, recent_loads: Sequence[Commit]) -> None:
        if not recent_loads:
            return
        datasets = {
            "ledger": (
                self._current(
                    self._folder.read("ledger", _LEDGER_SCHEMA, recent_loads),
                    recent_loads,
                ),
                ["object_key"],
            ),
            "product_days": (
                self._folder.read(
                    "product_days", _PRODUCT_DAYS_SCHEMA, recent_loads
                ).distinct(),
                ["product_id"],
            ),
        }
        for spec in TABLE_SPECS:
            date_columns = ["created_date"] if "created_at" in spec.columns else []
            datasets[spec.name] = self._current(
                self._read(spec, recent_loads), recent_loads
            ), [*date_columns, spec.key]
        # Keep the tombstones: rows that these loads deleted from earlier ones are still in the earlier files.
        if (
            filter_loads_with_deletes(recent_loads)
            and recent_loads[0] != self.loads()[0]
        ):
            datasets["retired"] = self._retired(recent_loads), ["object_key"]
        with self._folder.fold(
            recent_loads,
            _COMPACTED + (_REVISION if "retired" in datasets else _ADDITION),
        ) as commit:
            run_concurrently(
                self.spark,
                lambda name: commit.write(name, cluster_by_keys(*datasets[name])),
                datasets,
            )
        log.info("compacted %s through load %d", self.path, commit.number)

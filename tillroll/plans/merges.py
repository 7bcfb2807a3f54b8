"""Merge landed files into current-state tables with one row per id. Rows are never deleted.

A merge is one atomic upsert. Each written row records the merge id and action, so the outcome can be read
from the table without a second comparison.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, struct, when
from pyspark.sql.types import StructType

from tillroll.operators.joins import skew_join
from tillroll.operators.rows import get_max_row_per_key, get_latest_per_key
from tillroll.schemas import ORDER_ITEMS, PRODUCTS, STRING, TableSpec, build_schema
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.sources.landing import LandingArea
from tillroll.sources.pieces import read_pieces
from tillroll.sources.records import resolve_column_positions, parse_lines
from tillroll.storage import materialized

_MERGE_METADATA_SCHEMA = build_schema(merge_id=STRING, merge_action=STRING)


def current_state_table(spark: SparkSession, path: str, spec: TableSpec) -> KeyedTable:
    return KeyedTable(
        spark, path, StructType([*spec.schema, *_MERGE_METADATA_SCHEMA]), [spec.key]
    )


def store_latest_records(table: KeyedTable, history_df: DataFrame) -> None:
    """Upsert the latest row for each id in `history_df`, as ordered by `landed_at`."""
    (key,) = table.keys
    table.upsert(
        get_latest_per_key(history_df, key).withColumns(
            dict.fromkeys(_MERGE_METADATA_SCHEMA.names, lit(None))
        )
    )


def _parse_records(
    area: LandingArea, spec: TableSpec, arrivals: DataFrame | None
) -> DataFrame:
    """Return typed records with their source file's `landed_at` and column `positions`."""
    chunks_df = read_pieces(area, spec)
    if arrivals is None:
        chunks_df = chunks_df.withColumnRenamed("modified_at", "landed_at")
    else:
        # Materialize the arrivals for an accurate size estimate: if small, they are broadcast and no file content is shuffled.
        chunks_df = skew_join(
            chunks_df,
            materialized(arrivals.select("object_key", "landed_at")),
            "object_key",
            "left",
        )
    return parse_lines(resolve_column_positions(chunks_df, spec), spec).where(
        "NOT is_header"
    )


def _apply_merge(table: KeyedTable, merged_df: DataFrame, untouched: str) -> DataFrame:
    """Upsert rows with their `merge_action`, and return the table with `untouched` as the action of all other rows."""
    merge_id = uuid.uuid4().hex
    table.upsert(merged_df.withColumn("merge_id", lit(merge_id)))
    action = when(col("merge_id") == merge_id, col("merge_action")).otherwise(untouched)
    return table.read().withColumn("merge_action", action).drop("merge_id")


def merge_items(
    table: KeyedTable, area: LandingArea, arrivals: DataFrame | None = None
) -> DataFrame:
    """Overwrite each item's entire row with its latest record, and return the table with a `merge_action` column.

    Files with a missing column are skipped, since they would set it to null. `arrivals` maps each `object_key` to
    its `landed_at`, which defaults to the file's modification time.
    """
    has_all_columns = least(*(f"positions.{name}" for name in ORDER_ITEMS.columns)) > 0
    records_df = _parse_records(area, ORDER_ITEMS, arrivals).where(has_all_columns)
    source_df = get_latest_per_key(
        records_df.select(*ORDER_ITEMS.columns, "landed_at"), "id"
    )
    target_df = table.read().select("id", lit("replaced").alias("merge_action"))
    return _apply_merge(
        table,
        source_df.join(target_df, "id", "left").fillna({"merge_action": "inserted"}),
        untouched="kept",
    )


def merge_catalog(
    table: KeyedTable, area: LandingArea, arrivals: DataFrame | None = None
) -> DataFrame:
    """Upsert each product's latest record, and return the table with a `merge_action` column.

    A record updates the columns present in its file, even with nulls. Other columns keep their stored values.
    """
    value_columns = [name for name in PRODUCTS.columns if name != "id"]
    sort_columns = ["landed_at", *value_columns, "object_key", "positions"]
    source_df = get_max_row_per_key(
        _parse_records(area, PRODUCTS, arrivals), "id", sort_columns
    )
    new_values = {
        name: when(col(f"positions.{name}") > 0, col(name)).otherwise(
            col(f"stored.{name}")
        )
        for name in value_columns
    }
    action = (
        when(col("stored").isNull(), "added")
        .when(col("stored").eqNullSafe(struct(*value_columns)), "unchanged")
        .otherwise("changed")
    )
    target_df = table.read().select("id", struct(*value_columns).alias("stored"))
    merged_df = (
        source_df.join(target_df, "id", "left")
        .withColumns(new_values)
        .withColumn("merge_action", action)
    )
    return _apply_merge(table, merged_df, untouched="unlisted")

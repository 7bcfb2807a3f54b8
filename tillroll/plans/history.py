"""Product catalog history (SCD Type 2): every version of every product, with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct
from pyspark.sql.types import IntegerType, StructType

from tillroll.operators.joins import filter_by_batch_keys, skew_join
from tillroll.operators.rows import union_by_name
from tillroll.schemas import PRODUCTS, TIMESTAMP, BIGINT, build_schema
from tillroll.sinks.keyed_table import KeyedTable

_ATTRIBUTE_SCHEMA = StructType(
    [field for field in PRODUCTS.schema if field.name != "id"]
)


def catalog_history_table(spark: SparkSession, path: str) -> KeyedTable:
    key_schema = build_schema(id=BIGINT, version_no=IntegerType())
    validity_schema = build_schema(valid_from=TIMESTAMP, valid_to=TIMESTAMP)
    return KeyedTable(
        spark,
        path,
        StructType([*key_schema, *_ATTRIBUTE_SCHEMA, *validity_schema]),
        key_schema.names,
    )


def update_catalog_history(table: KeyedTable, updates_df: DataFrame) -> None:
    """Insert a new version for each product row that differs from the previous one, and close the superseded version.

    If a product has several rows with the same `landed_at`, the greatest row is kept. Batches must be processed in
    arrival order: a row no later than its product's current version is treated as already processed. Each run is one
    atomic upsert of only the versions it opens or closes, so it is idempotent and safe to retry after an interruption.
    """
    states_df = (
        updates_df.dropna(subset="id")
        .groupBy("id", col("landed_at").alias("valid_from"))
        .agg(F.max(struct(*_ATTRIBUTE_SCHEMA.names)).alias("state"))
    )
    current_df = filter_by_batch_keys(
        table.read().where(col("valid_to").isNull()), updates_df, "id"
    ).select(
        "id",
        "version_no",
        "valid_from",
        struct(*_ATTRIBUTE_SCHEMA.names).alias("state"),
    )
    joined_df = skew_join(
        states_df,
        current_df.select("id", col("valid_from").alias("open_since")),
        "id",
        "left",
    )
    new_states_df = joined_df.where(
        col("open_since").isNull() | (col("valid_from") > col("open_since"))
    )

    # Rows are already deduplicated to one per product and arrival time.
    version_window = Window.partitionBy("id").orderBy("valid_from")
    versions_df = (
        union_by_name([current_df.withColumn("is_stored", lit(True)), new_states_df])
        .withColumn(
            "differs", ~col("state").eqNullSafe(lag("state").over(version_window))
        )
        .where("differs")
        .withColumns(
            {
                "version_no": F.sum(coalesce("version_no", lit(1))).over(
                    version_window
                ),
                "valid_to": lead("valid_from").over(version_window),
            }
        )
    )
    changed_df = versions_df.where(
        col("is_stored").isNull() | col("valid_to").isNotNull()
    )
    table.upsert(
        changed_df.select("id", "version_no", "state.*", "valid_from", "valid_to")
    )

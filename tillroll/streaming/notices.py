"""Load files in response to object store event notifications, avoiding directory polling."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import coalesce_zero
from tillroll.operators.joins import filter_by_batch_keys
from tillroll.plans.loading import LoadedTables
from tillroll.plans.refresh import publish_loads
from tillroll.schemas import STRING, TIMESTAMP, BIGINT, build_schema
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources.landing import LISTING_SCHEMA, LandingArea
from tillroll.sources.notices import parse_object_created_events
from tillroll.storage import short_lived_folder, write_and_read_back
from tillroll.streaming.runner import start


def notice_outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = build_schema(
        object_key=STRING,
        notices=BIGINT,
        first_received=TIMESTAMP,
        outcome=STRING,
        rows_loaded=BIGINT,
    )
    return KeyedTable(spark, path, schema, ["object_key"])


def _load_existing_files(
    landing_area: LandingArea, objects: DataFrame, tables: LoadedTables
) -> None:
    """Load the data files in `objects`, retrying on failure if a file was deleted or changed size mid-load."""
    files = objects.select(LISTING_SCHEMA.names).dropna()
    try:
        tables.load_new(landing_area, files)
    except (PySparkException, Py4JJavaError):
        with short_lived_folder(landing_area.spark) as temp_dir:
            refreshed_objects = write_and_read_back(
                landing_area.look_up(files.select("object_key")), f"{temp_dir}/objects"
            )
            if files.join(refreshed_objects, ["object_key", "size"], "anti").isEmpty():
                raise
            _load_existing_files(landing_area, refreshed_objects, tables)


def start_notified_loads(
    notifications: DataFrame,
    bucket: str,
    landing_area: LandingArea,
    tables: LoadedTables,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    store: KpiStore | None = None,
) -> StreamingQuery:
    """Load each data file named in `notifications` into `tables` once, and refresh `store` if provided.

    The landing area must be a top-level prefix of `bucket`. `notice_outcome_table(output)` records one outcome
    per object key: `loaded`, `ignored` if the object is not a data file, or `gone` if it does not exist.
    """
    spark = notifications.sparkSession
    outcome_table = notice_outcome_table(spark, output)
    outcome = (
        when(col("rows_loaded").isNotNull(), "loaded")
        .when(col("size").isNotNull() & col("table_name").isNull(), "ignored")
        .otherwise("gone")
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with short_lived_folder(spark) as temp_dir:
            objects = write_and_read_back(
                landing_area.look_up(batch), f"{temp_dir}/objects"
            )
            _load_existing_files(landing_area, objects, tables)
            ledger_entries = filter_by_batch_keys(
                tables.ledger(), objects, "object_key", "table_name"
            )
            load_results = objects.join(
                ledger_entries.select("object_key", "rows_loaded"), "object_key", "left"
            )
            outcome_table.upsert(
                load_results.withColumns(
                    {"outcome": outcome, "rows_loaded": coalesce_zero("rows_loaded")}
                )
            )
        if store is not None:
            publish_loads(tables, store)

    notifications_per_object = (
        parse_object_created_events(notifications, bucket, f"{landing_area.base_name}/")
        .groupBy("object_key")
        .agg(count("*").alias("notices"), F.min("received_at").alias("first_received"))
    )
    return start(
        spark,
        notifications_per_object.writeStream.outputMode("update").foreachBatch(
            process_batch
        ),
        checkpoint,
        interval,
    )

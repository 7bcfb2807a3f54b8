"""Shared helpers for reading streaming sources and starting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import get_unset_defaults, settings
from tillroll.sinks.keyed_table import KeyedTable

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Use RocksDB because state grows unbounded without a watermark and would exhaust the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_batch_bytes: int = 8 * 2**30,
) -> DataFrame:
    """Read a directory of Parquet files as a stream. `max_batch_bytes` limits the input size of each micro-batch."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(source_dir)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with settings(spark, get_unset_defaults(spark, _ROCKSDB_STATE_STORE_CONF)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_upserts(
    df: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation after each micro-batch. Replaying a batch is idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )
    return start(df.sparkSession, writer, checkpoint, interval)

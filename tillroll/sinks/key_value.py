"""Batched writes from the executors to a key-value store."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from tillroll.schemas import BIGINT, build_schema
from tillroll.session import run
from tillroll.storage import arrow_location, names_in, qualify_path

Record = dict[str, Any]


class KeyValueStore(Protocol):
    """Interface for key-value stores. Instances are pickled and sent to each task, so they should connect lazily."""

    def put_batch(self, table_name: str, records: list[Record]) -> None:
        """Upsert each full record by key, raising on failure. Values are `str`, `int` or `Decimal`."""


def _put_batches(
    table: KeyValueTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, table.batch_size):
            table.store.put_batch(
                table.name, batch.slice(offset, table.batch_size).to_pylist()
            )
        yield pa.record_batch({"records": [batch.num_rows]})


@dataclass(frozen=True)
class KeyValueTable:
    """A table in a key-value store. Writes replace records by key, so task retries and reruns are idempotent."""

    store: KeyValueStore
    name: str
    batch_size: int = 1000

    def upsert(self, df: DataFrame) -> None:
        """Upsert every row. A write that keeps failing fails the Spark job."""
        run(df.mapInArrow(partial(_put_batches, self), "records long"))


@dataclass
class DynamoDbStore:
    """Amazon DynamoDB store. Executors need `boto3`, which resolves region and credentials via its default chain."""

    region: str | None = None

    @cached_property
    def _service(self):
        try:
            import boto3
        except ImportError as error:
            raise ImportError(
                "writing to DynamoDB needs boto3: install tillroll[dynamodb]"
            ) from error
        return boto3.resource("dynamodb", region_name=self.region)

    def put_batch(self, table_name: str, records: list[Record]) -> None:
        with self._service.Table(table_name).batch_writer() as writer:
            for record in records:
                writer.put_item(Item=record)


@dataclass(frozen=True)
class FolderStore:
    """File-backed store for dry runs. Each batch is a JSON Lines file, and reads return the latest record per key."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> FolderStore:
        return cls(qualify_path(spark, base_dir))

    def put_batch(self, table_name: str, records: list[Record]) -> None:
        file_system, table_dir = arrow_location(f"{self.uri}/{table_name}")
        file_system.create_dir(table_dir)
        put_at = time.time_ns()
        file_name = f"{uuid.uuid4().hex}.json"
        lines = (
            json.dumps({"put_at": put_at, "record": record}, default="{:f}".format)
            for record in records
        )
        # Spark ignores files prefixed with `_`, so readers never see a partially written batch.
        with file_system.open_output_stream(f"{table_dir}/_{file_name}") as stream:
            stream.write("\n".join(lines).encode())
        file_system.move(f"{table_dir}/_{file_name}", f"{table_dir}/{file_name}")

    def read(
        self,
        spark: SparkSession,
        table_name: str,
        schema: StructType,
        keys: Sequence[str],
    ) -> DataFrame:
        """Return the latest record for each key in a table."""
        if table_name not in names_in(spark, self.uri):
            return spark.createDataFrame([], schema)
        write_log = spark.read.json(
            f"{self.uri}/{table_name}",
            build_schema(put_at=BIGINT, record=schema),
            mode="FAILFAST",
        )
        latest_record = max_by("record", "put_at").alias("latest")
        return (
            write_log.groupBy(*(f"record.{key}" for key in keys))
            .agg(latest_record)
            .select("latest.*")
        )

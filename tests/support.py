"""Shared test helpers: a local SparkSession, result assertions, and small table builders."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import MONEY, ORDER_ITEMS, ORDERS, PRODUCTS, TIMESTAMP
from tillroll.sinks import commits
from tillroll.storage import create_marker

TABLE_NAMES = (
    "order_items",
    "shop_orders",
    "products",
    "landing_files",
    "object_events",
)


def create_local_session(work_dir: Path) -> SparkSession:
    """Create a SparkSession tuned for small tables. Uses a time zone with DST to expose time zone dependencies."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = SparkSession.builder.master("local[3]").config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


def query_duckdb(
    data_dir: str, sql: str, tables: Iterable[str] = TABLE_NAMES
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_approx_equal(
    actual: DataFrame, expected: Iterable[tuple] | DataFrame
) -> None:
    """Assert that rows match, ignoring order. Doubles are compared with a tolerance, other types exactly."""
    expected_rows = sorted(
        as_tuples(expected.toArrow()) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    actual_rows = sorted(as_tuples(actual.toArrow()), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, tables: Iterable[str] = TABLE_NAMES
) -> None:
    """Assert that column names, column types and rows match the result of running `sql` in DuckDB."""
    expected = query_duckdb(data_dir, sql, tables)
    columns = [(field.name, field.type) for field in to_arrow_schema(actual.schema)]
    assert columns == [
        (field.name, field.type) for field in expected.schema
    ], f"{columns} != {expected.schema}"
    assert_rows_approx_equal(actual, as_tuples(expected))


def create_arrow_table(
    schema: StructType, rows: Iterable[Mapping[str, object]]
) -> pa.Table:
    """Build an Arrow table from partial rows. Timestamps and money values may be given as strings.

    Omitted columns are null, except `landed_at`, which has a default.
    """
    parsers = {TIMESTAMP: datetime.fromisoformat, MONEY: Decimal}

    def parse_value(name: str, value: object) -> object:
        parser = parsers.get(schema[name].dataType)
        return parser(str(value)) if parser and value is not None else value

    defaults = {"landed_at": "2024-01-01"} if "landed_at" in schema.names else {}
    typed_rows = [
        {name: parse_value(name, value) for name, value in {**defaults, **row}.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, columns: str, *rows: tuple
) -> DataFrame:
    """Create a DataFrame with `schema` from tuples of values for the space-separated `columns`."""
    row_dicts = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return spark.createDataFrame(create_arrow_table(schema, row_dicts), schema)


def create_items_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    return create_df(spark, ORDER_ITEMS.landed_schema, columns, *rows)


def create_orders_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    return create_df(spark, ORDERS.landed_schema, columns, *rows)


def create_products_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    return create_df(spark, PRODUCTS.landed_schema, columns, *rows)


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


@contextmanager
def stopped_before_commit(is_doomed: Callable[[str], bool]) -> Iterator[None]:
    """Inject a failure between a data write and its commit marker, and assert that the block raises.

    The `is_doomed` predicate selects the marker paths to fail on.
    """

    def create_marker_or_fail(spark: SparkSession, path: str) -> None:
        if is_doomed(path):
            raise OSError("power cut")
        create_marker(spark, path)

    with mock.patch.object(
        commits, "create_marker", create_marker_or_fail
    ), pytest.raises(Exception, match="power cut"):
        yield

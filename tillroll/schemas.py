"""Names, keys and schemas of the three source tables exported by the shop.

The source enforces no constraints: every column is nullable, and keys or entire rows may be duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
STRING = StringType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of a source table. `name` is also the name of its CSV directory."""

    name: str
    key: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def landed_schema(self) -> StructType:
        """The source schema plus `landed_at`, the arrival time of the row's file."""
        return StructType([*self.schema, StructField("landed_at", TIMESTAMP)])


ORDERS = TableSpec(
    "orders",
    "order_id",
    build_schema(
        order_id=BIGINT,
        user_id=BIGINT,
        status=STRING,
        created_at=TIMESTAMP,
        returned_at=TIMESTAMP,
        shipped_at=TIMESTAMP,
        delivered_at=TIMESTAMP,
        num_of_item=BIGINT,
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    "id",
    build_schema(
        id=BIGINT,
        order_id=BIGINT,
        user_id=BIGINT,
        product_id=BIGINT,
        status=STRING,
        created_at=TIMESTAMP,
        shipped_at=TIMESTAMP,
        delivered_at=TIMESTAMP,
        returned_at=TIMESTAMP,
        sale_price=MONEY,
    ),
)
PRODUCTS = TableSpec(
    "products",
    "id",
    build_schema(
        id=BIGINT,
        sku=STRING,
        cost=MONEY,
        category=STRING,
        name=STRING,
        brand=STRING,
        retail_price=MONEY,
        department=STRING,
    ),
)
TABLE_SPECS = (ORDERS, ORDER_ITEMS, PRODUCTS)


class Shop(NamedTuple):
    """DataFrames for the three source tables, in `TABLE_SPECS` order."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame

    def where(self, condition: Column) -> Shop:
        return Shop(*(df.where(condition) for df in self))

    def by_export(self) -> list[tuple[TableSpec, DataFrame]]:
        return list(zip(TABLE_SPECS, self))

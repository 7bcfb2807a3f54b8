"""A test landing area with a few synthetic CSV files, plus the output tables that jobs write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import SparkSession

from tests.support import assert_rows_approx_equal, write_files
from tillroll.plans.loading import LoadedTables
from tillroll.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources import records
from tillroll.sources.landing import LandingArea
from tillroll.sources.pieces import read_pieces


class SmallShop:
    """Test environment seeded with one Toys product, sold for 10 in order 1 on January 1."""

    def __init__(self, spark: SparkSession, root_dir: Path) -> None:
        self.folder = root_dir
        self.base = root_dir / "Data"
        self.area = LandingArea.at(spark, str(self.base))
        self.tables = LoadedTables(spark, str(root_dir / "loaded"))
        self.store = KpiStore.at(
            spark, str(root_dir / "by_category"), str(root_dir / "by_day")
        )
        self.land_product("first", 1, "Toys")
        self.land_order("first", 1, day=1)
        self.land_item("first", 1, order_id=1, product_id=1, day=1, price=10)

    def land(self, export: TableSpec, name: str, **values: object) -> None:
        record = ",".join(str(values.get(column, "")) for column in export.columns)
        write_files(
            self.base,
            {f"{export.name}/{name}.csv": f"{','.join(export.columns)}\n{record}\n"},
        )

    def land_product(self, name: str, product_id: int, category: str) -> None:
        self.land(PRODUCTS, name, id=product_id, category=category)

    def land_order(self, name: str, order_id: int, day: int) -> None:
        self.land(
            ORDERS,
            name,
            order_id=order_id,
            user_id=1,
            created_at=f"{january(day)}T12:00:00",
        )

    def land_item(
        self,
        name: str,
        item_id: int,
        order_id: int,
        product_id: int,
        day: int,
        price: int,
    ) -> None:
        ids = {"id": item_id, "order_id": order_id, "product_id": product_id}
        self.land(
            ORDER_ITEMS,
            name,
            **ids,
            created_at=f"{january(day)}T12:00:00",
            sale_price=price,
        )

    def land_header_only_items(self, count: int) -> list[str]:
        """Write header-only order item files and return their object keys."""
        names = [f"{ORDER_ITEMS.name}/filler-{i}.csv" for i in range(count)]
        write_files(self.base, dict.fromkeys(names, ",".join(ORDER_ITEMS.columns)))
        return [f"{self.base.name}/{name}" for name in names]

    @contextmanager
    def withdrawing_before_reads(self, name: str) -> Iterator[None]:
        """Patch the reader to delete a file after any listing, just before records are read."""

        def delete_and_read(*args):
            (self.base / name).unlink(missing_ok=True)
            return read_pieces(*args)

        with mock.patch.object(records, "read_pieces", delete_and_read):
            yield

    def assert_revenue(
        self, by_category: dict[tuple[str, int], float], by_day: dict[int, float]
    ) -> None:
        assert_rows_approx_equal(
            self.store.category.read().select(
                "category", "order_date", "daily_revenue"
            ),
            [
                (category, january(day), revenue)
                for (category, day), revenue in by_category.items()
            ],
        )
        assert_rows_approx_equal(
            self.store.order.read().select("order_date", "total_revenue"),
            [(january(day), revenue) for day, revenue in by_day.items()],
        )

    def commit_markers(self) -> set[Path]:
        """Return all commit marker paths. The set changes on every write to any table."""
        return set(self.folder.rglob("_commits/*"))


def january(day: int) -> str:
    return f"2025-01-{day:02d}"

"""Generate a small dataset with a high rate of the data quality issues seen in real exports.

All data is synthetic, including the malformed files and event notifications.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillroll.schemas import TABLE_SPECS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec
from tillroll.sources.tables import ARCHIVE_SCHEMA, NOTIFICATION_SCHEMA

SCHEMAS = {
    "shop_orders": ORDERS.landed_schema,
    "order_items": ORDER_ITEMS.landed_schema,
    "products": PRODUCTS.landed_schema,
    "landing_files": ARCHIVE_SCHEMA,
    "object_events": NOTIFICATION_SCHEMA,
}
CATEGORIES = (
    ["Toys"] * 8
    + ["Books"] * 4
    + ["toys", "Toys ", "Décor", "De\u0301cor", 'Bags, "Belts"', "～", "🎁"]
)
STATUSES = ["delivered", "returned"] * 4 + [
    "pending",
    "shipped",
    "cancelled",
    "Returned",
    " returned",
    "lost",
]
# Includes a nonexistent and an ambiguous New York local time (DST transitions), and the jobs' cutoffs.
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01",
    "1969-12-31 23:59:59",
    "2022-12-28 12:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-03-16",
    "2024-04-01",
    "2024-04-20 23:59:59.999999",
    "2024-07-16",
    "2024-12-01",
    "2031-05-05 05:05:05.5",
]
EDGE_CASE_FIELDS = [
    *("NULL", "NaN", "1e3", "$4.50", "12,5", "1_000", "٣", " ", "\t7", "-", "."),
    *(
        " 7 ",
        "+7",
        "007",
        "7.",
        ".5",
        "-2.345",
        "1.005",
        "9223372036854775808",
        "99999999999999999",
    ),
    *(
        "2025-02-30 10:00:00",
        "2025-01-05",
        "2025-01-05T24:00:00",
        "2025-01-05 10:00:60",
        "0000-01-01 00:00:00",
    ),
    *(
        " 2025-01-05T23:59:59-08:00 ",
        "2025-01-05 10:00:00Z",
        "2025-03-09T02:30:00",
        "2025-01-05T10:00:00.5",
    ),
]
EDGE_CASE_FILE_NAMES = [
    "a b",
    "x (1)",
    "50%",
    "%41",
    "c+d",
    "[e]",
    "{f,g}",
    "h*",
    "i?",
    "k=v",
    "l#m",
    "größe",
    "it's",
]


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table to `data_dir`. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class MessyShop:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        files = self.landing_files()
        return write_data_folder(
            data_dir,
            shop_orders=self.rows(ORDERS, 400),
            order_items=self.rows(ORDER_ITEMS, 2000),
            products=self.rows(PRODUCTS, 160),
            landing_files=files,
            object_events=self.notices([file["object_key"] for file in files]),
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, cardinality: int, hot: int = 1) -> int:
        """Return an ID beyond the 32-bit range or, to simulate skew, one of `hot` small hot keys."""
        return (
            self.random.randrange(hot) - 1
            if self.chance(0.25)
            else 2**40 + self.random.randrange(cardinality)
        )

    def time(self, base_time: datetime | None = None) -> datetime:
        if self.chance(0.08):
            return datetime.fromisoformat(self.random.choice(EDGE_CASE_TIMESTAMPS))
        if base_time:
            days = self.random.choice([-1, 0, 1, 2, 3, 7, 14, 30, 61])
            return base_time + timedelta(days=days, hours=self.random.randrange(2))
        start = self.random.choice(
            [datetime(2023, 2, 20), datetime(2024, 2, 20), datetime(2024, 9, 10)]
        )
        return start + timedelta(
            days=self.random.randrange(75), hours=self.random.randrange(0, 24, 3)
        )

    def price(self) -> Decimal:
        return (
            Decimal(
                self.random.choice(
                    [0, -1999, 1000, 1000, *self.random.choices(range(1, 30000), k=6)]
                )
            )
            / 100
        )

    def row(self, spec: TableSpec) -> dict:
        created_at = self.time()
        values = {
            "id": self.key(1200) if spec is ORDER_ITEMS else self.key(90),
            "order_id": self.key(300, hot=5),
            "user_id": self.key(80),
            "product_id": self.key(100),
            "status": self.random.choice(STATUSES),
            "num_of_item": self.random.randrange(-1, 7),
            "created_at": created_at,
            **{
                name: self.time(created_at)
                for name in ("shipped_at", "delivered_at", "returned_at")
            },
            **{name: self.price() for name in ("sale_price", "cost", "retail_price")},
            "sku": self.random.choice(["sku-{}", " SKU-{} ", "É{}", "é{}", " "]).format(
                self.random.randrange(40)
            ),
            "category": self.random.choice(CATEGORIES),
            "name": self.random.choice(
                [
                    '12" pan',
                    "a\\b",
                    "x" * 3000,
                    "c",
                    "bc",
                    f"n{self.random.randrange(60)}",
                ]
            ),
            "brand": self.random.choice(
                ["a", "ab", "AB ", "", *(f"b{n}" for n in range(30))]
            ),
            "department": self.random.choice(["Home", "Play"]),
        }
        with_nulls = {
            name: None if self.chance(0.06) else values[name] for name in spec.columns
        }
        return {**with_nulls, "landed_at": self.time(created_at)}

    def rows(self, spec: TableSpec, count: int) -> list[dict]:
        """Generate rows plus exact duplicates, redeliveries, and corrections that tie on `landed_at`."""
        rows = [self.row(spec) for _ in range(count)]
        for original in self.random.choices(rows, k=count // 5):
            column = self.random.choice([*spec.columns[1:], "landed_at", "landed_at"])
            rows.append(
                original
                if self.chance(0.3)
                else {**original, column: self.row(spec)[column]}
            )
        return rows

    def field(self, value: object, quote_all: bool) -> str:
        if isinstance(value, datetime):
            value = value.isoformat(self.random.choice("T "), "seconds")
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )

    def header(self, spec: TableSpec) -> list[str]:
        names = list(spec.columns)
        if self.chance(0.3):
            self.random.shuffle(names)
        index = self.random.randrange(len(names))
        name = names[index]
        replacements = [
            [],
            [name.upper()],
            [f" {name}"],
            [name, "coupon"],
            [name, ""],
            [name, names[0]],
        ]
        names[index : index + 1] = (
            self.random.choice(replacements) if self.chance(0.5) else [name]
        )
        return names

    def content(self, spec: TableSpec) -> str:
        names = self.header(spec)
        quote_all = self.chance(0.2)
        separator = (
            ";" if not quote_all and spec is not PRODUCTS and self.chance(0.08) else ","
        )
        lines = [separator.join(self.field(name, quote_all) for name in names)]
        for row in self.rows(spec, self.random.choice([0, 1, 10, 30])):
            values = [
                (
                    self.random.choice(EDGE_CASE_FIELDS)
                    if separator == "," and self.chance(0.05)
                    else row.get(name, 5)
                )
                for name in names
            ]
            field_count = len(values) + (
                self.random.choice([-3, -1, 1]) if self.chance(0.08) else 0
            )
            lines.append(
                separator.join(
                    self.field(value, quote_all)
                    for value in [*values, "more"][:field_count]
                )
            )
            if self.chance(0.1):
                lines.append(
                    self.random.choice(
                        ["", "   ", "\t", ",,", "a\rb", "# note", lines[0]]
                    )
                )
        newline = self.random.choice(["\n", "\n", "\r\n"])
        prefix = self.random.choice(
            ["", "", "\ufeff", f"\ufeff{newline}", f"  {newline}{newline}"]
        )
        return prefix + newline.join(lines) + self.random.choice([newline, ""])

    def landing_files(self) -> list[dict]:
        contents = {}
        for spec in TABLE_SPECS:
            table_dir = f"Data/{spec.name}"
            generated_files = {
                f"{table_dir}/{name}.csv": self.content(spec)
                for name in [*range(5), *EDGE_CASE_FILE_NAMES]
            }
            duplicate_content = max(generated_files.values(), key=len)
            extra_names = [
                "again.csv",
                "thrice.csv",
                "_hidden.csv",
                "_k=v.csv",
                ".dot.csv",
                "a.CSV",
                "b.csv.tmp",
            ]
            nested_paths = [
                "old/0.csv",
                "day=1/0.csv",
                "folder.csv/0.csv",
                f"backup/{table_dir}/0.csv",
            ]
            contents |= generated_files | {
                f"{table_dir}/{name}": duplicate_content
                for name in extra_names + nested_paths
            }
            contents |= {
                f"{table_dir}/empty.csv": "",
                f"{table_dir}/blank.csv": "\ufeff \r\n\n",
            }
            contents[f"{table_dir}_test/0.csv"] = duplicate_content
        contents |= {
            "Archive/orders/0.csv": self.content(ORDERS),
            "Archive/products/empty.csv": "",
        }
        start = datetime(2025, 1, 20)
        return [
            {
                "object_key": key,
                "content": content,
                "landed_at": start + timedelta(10 * self.random.randrange(8)),
            }
            for key, content in contents.items()
        ]

    def notices(self, keys: list[str]) -> list[dict]:
        payloads = ["ping", "", "{}", "null", "[]", '{"detail": 5}']
        missing_keys = ["Data/orders/lost.csv", "Data/../x", "Data/orders"]
        for key in self.random.choices(keys, k=3 * len(keys)) + missing_keys * 3:
            size = self.random.choice([1, "x"])
            detail = {
                "bucket": {"name": "example-shop-landing"},
                "object": {"key": key, "size": size},
            }
            valid = json.dumps(
                {"source": "aws.s3", "detail-type": "Object Created", "detail": detail}
            )
            invalid_payloads = [
                *(
                    valid[:-1],
                    valid[:-2],
                    valid + "x",
                    valid + valid,
                    f"{valid},{valid}",
                    f"[{valid}]",
                    valid + "]",
                ),
                *(
                    valid.replace('"', "'"),
                    valid.replace("Created", "Deleted"),
                    valid.replace("aws.s3", "replay"),
                ),
                *(
                    valid.replace("landing", "mirror"),
                    valid.replace("source", "Source"),
                ),
            ]
            payloads.append(
                self.random.choice(
                    [valid, f" {valid}\n"] if self.chance(0.6) else invalid_payloads
                )
            )
        start = datetime(2025, 2, 1)
        return [
            {
                "delivery_id": delivery_id,
                "payload": payload,
                "received_at": start + timedelta(self.random.randrange(60)),
            }
            for delivery_id, payload in enumerate(payloads)
        ]

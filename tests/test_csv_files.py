"""Tests for reading and validating CSV directories. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import sys
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    query_duckdb,
    write_files,
)
from tillroll.definitions import load_sql_definition, expand_includes
from tillroll.functions.dates import parse_date
from tillroll.functions.parsing import parse_field, split_fields
from tillroll.quality.headers import validate_files, validate_tables
from tillroll.quality.quarantine import quarantine_bad_records
from tillroll.schemas import MONEY, ORDER_ITEMS, ORDERS, PRODUCTS, TIMESTAMP, BIGINT
from tillroll.sources import file_tasks
from tillroll.sources.archive import restore_archive
from tillroll.sources.inference import infer_columns, read_inferred, unpivot_values
from tillroll.sources.landing import LandingArea
from tillroll.sources.records import scan
from tillroll.storage import materialized

ORDER_HEADER = ",".join(ORDERS.columns)
PARSING_CASES = {
    BIGINT: {
        " +07 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
        "1e3": None,
    },
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.5"),
        "NaN": None,
        "1" * 17: None,
    },
    TIMESTAMP: {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2025-01-05 23:59:59-08:00 ": datetime(2025, 1, 5, 23, 59, 59),
        "2025-02-30 10:00:00": None,
        "2025-01-05": None,
    },
}


@pytest.fixture
def area_of(spark, tmp_path):
    return lambda files: LandingArea.at(
        spark, write_files(tmp_path / "shop [1]", files)
    )


@pytest.fixture(scope="module")
def messy_area(spark, messy_dir, tmp_path_factory) -> LandingArea:
    """Create a landing area that mixes data files with hidden, nested and misnamed files."""
    objects = dict(
        as_tuples(
            query_duckdb(messy_dir, "SELECT object_key, content FROM landing_files")
        )
    )
    return LandingArea.at(
        spark, f"{write_files(tmp_path_factory.mktemp('landed'), objects)}/Data"
    )


@pytest.mark.parametrize("kind", PARSING_CASES, ids=str)
def test_parse_field_accepts_only_documented_formats(spark, kind):
    texts_df = spark.createDataFrame(
        [(text,) for text in PARSING_CASES[kind]], "text string"
    )
    assert_rows_approx_equal(
        texts_df.select("text", parse_field("text", kind)), PARSING_CASES[kind].items()
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\$é🎁', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        fields for (fields,) in lines_df.select(split_fields("line")).collect()
    ] == records


def test_quotes_are_unescaped_only_inside_quoted_fields(spark):
    lines_df = spark.createDataFrame(
        [('12"" pipe,"a ""b""",x"",""""""',)], "line string"
    )
    assert lines_df.select(split_fields("line")).first()[0] == [
        '12"" pipe',
        'a "b"',
        'x""',
        '""',
    ]


def test_parse_date_requires_full_timestamp(spark):
    cases = {
        "2024": None,
        "2024-05": None,
        "2024-05-06 7:8": None,
        "2024-05-06T07:08:09Z": date(2024, 5, 6),
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows_approx_equal(texts_df.select("text", parse_date("text")), cases.items())


def test_columns_are_resolved_by_name_per_file(area_of):
    area = area_of(
        {
            "products/a.csv": 'id,name,cost\n1,"Pan, 12""",2.50\n',
            "products/b.csv": "\ufeff\r\ncost,extra,id,id\r\n3,x,2,9\r\n   \r\n4\r\n",
            "products/_c.csv": "id\n5\n",
            "products/old/d.csv": "id\n6\n",
        }
    )
    assert_rows_approx_equal(
        scan(area, PRODUCTS).select("id", "name", "cost"),
        [(1, 'Pan, 12"', Decimal("2.5")), (2, None, 3), (None, None, 4)],
    )


@pytest.mark.parametrize("piece_bytes", [64, 1000])
def test_split_reads_match_whole_file_reads(
    messy_area, messy_dir, tmp_path, piece_bytes
):
    area = replace(messy_area, piece_bytes=piece_bytes)
    assert_matches_sql(
        scan(area, PRODUCTS), messy_dir, load_sql_definition("sources/scan_products")
    )
    assert_matches_sql(
        infer_columns(area), messy_dir, load_sql_definition("sources/scan_inferred")
    )
    values_sql = expand_includes(
        "SELECT * EXCLUDE (table_name) FROM ({{sources/read_inferred_rows}}) WHERE table_name = 'orders'"
    )
    assert_matches_sql(
        unpivot_values(read_inferred(area, ORDERS)), messy_dir, values_sql
    )
    quarantined_df = quarantine_bad_records(area, str(tmp_path))
    assert_matches_sql(
        quarantined_df, messy_dir, load_sql_definition("quality/quarantine_bad_records")
    )


def test_large_file_is_split_across_partitions(area_of):
    area = replace(
        area_of({"orders/all.csv": "order_id\n" + "\n".join(map(str, range(5000)))}),
        piece_bytes=500,
    )
    partition_counts = (
        scan(area, ORDERS)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 5000
    assert max(count for _, count in partition_counts) < 2500


def test_scan_reads_only_selected_files(messy_area):
    file_filter = "object_key NOT RLIKE '[0-2].csv'"
    selected_df = scan(messy_area, ORDER_ITEMS, messy_area.listing().where(file_filter))
    assert_rows_approx_equal(
        selected_df, scan(messy_area, ORDER_ITEMS).where(file_filter)
    )


def test_scan_fails_if_file_grows_after_listing(area_of):
    area = area_of({"orders/a.csv": "order_id\n1\n"})
    listing_df = materialized(area.listing())
    area_of({"orders/a.csv": "order_id\n1\n2\n"})
    with pytest.raises(PythonException, match="changed after it was listed"):
        scan(area, ORDERS, listing_df).collect()


def test_scan_supports_colons_in_file_names(area_of):
    area = area_of(
        {
            "orders/2025-01-05T10:00:00.csv": "order_id\n1\n",
            "orders/plain.csv": "order_id\n2\n",
        }
    )
    assert_rows_approx_equal(scan(area, ORDERS).select("order_id"), [(1,), (2,)])
    assert_rows_approx_equal(
        scan(area, ORDERS, area.listing()).select("order_id"), [(1,), (2,)]
    )


def test_headers_are_validated_per_file(area_of):
    area = area_of(
        {
            "orders/reordered.csv": ",".join(reversed(ORDERS.columns)),
            "orders/cased.csv": ORDER_HEADER.replace("status", "Status"),
            "orders/extra.csv": f"{ORDER_HEADER},coupon",
            "orders/empty.csv": "",
        }
    )
    assert_rows_approx_equal(
        validate_files(area).selectExpr(
            "split_part(object_key, '/', 3)", "status", "missing", "unexpected"
        ),
        [
            ("reordered.csv", "ok", "", ""),
            ("cased.csv", "missing", "status", "Status"),
            ("extra.csv", "unexpected", "", "coupon"),
            ("empty.csv", "unreadable", "", ""),
        ],
    )


def test_large_directory_is_paginated_and_fully_validated(area_of):
    area = area_of(
        {f"orders/{i}.csv": ORDER_HEADER * (i % 5000 == 0) for i in range(25_000)}
    )
    folders = [pa.record_batch({"object_key": [f"{area.base_name}/orders"]})]
    assert list(map(len, file_tasks.list_folders(area.root, (), folders))) == [
        10_000,
        10_000,
        5000,
    ]
    assert_rows_approx_equal(
        validate_files(area).groupBy("status").count(),
        [("ok", 5), ("unreadable", 24_995)],
    )
    assert_rows_approx_equal(
        validate_tables(area).where("table_name = 'orders'").select("status", "files"),
        [("ok", 25_000)],
    )


def test_s3_listing_fetches_pages_lazily(monkeypatch):
    s3_object = {
        "Key": "shop/Data/orders/a.csv",
        "Size": 3,
        "LastModified": datetime.fromtimestamp(7),
    }
    boto3 = mock.MagicMock(__spec__=mock.Mock())
    paginate = boto3.client().get_paginator().paginate
    paginate.return_value = itertools.repeat({"Contents": [s3_object] * 1000})
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    monkeypatch.setattr(
        file_tasks,
        "arrow_location",
        lambda root: (mock.Mock(type_name="s3"), "test-bucket/shop"),
    )
    folders = [pa.record_batch({"object_key": ["Data/orders"]})]
    first_batch = next(file_tasks.list_folders("s3a://test-bucket/shop", (), folders))
    assert first_batch.to_pylist()[0] == {
        "object_key": "Data/orders/a.csv",
        "size": 3,
        "modified_ns": 7 * 10**9,
    }
    paginate.assert_called_once_with(
        Bucket="test-bucket", Prefix="shop/Data/orders/", Delimiter="/"
    )


def test_listing_failure_does_not_block_other_tables(area_of):
    area = area_of(
        {"orders/a.csv": ORDER_HEADER, "products": "a file where a folder should be"}
    )
    assert_rows_approx_equal(
        validate_tables(area).select("table_name", "status", "files"),
        [
            ("orders", "ok", 1),
            ("order_items", "unreadable", 0),
            ("products", "unreadable", 0),
        ],
    )


def test_restore_archive_prevents_path_traversal(spark, tmp_path):
    keys = [
        "Data/orders/a.csv",
        "../escaped.csv",
        "Data/../../escaped.csv",
        "/absolute.csv",
    ]
    archive_df = spark.createDataFrame(
        [(key, "é\r\n") for key in keys], "object_key string, content string"
    )
    restore_archive(archive_df, str(tmp_path / "root"))
    assert {path: path.read_bytes() for path in tmp_path.rglob("*.csv")} == {
        tmp_path / "root/Data/orders/a.csv": "é\r\n".encode()
    }


def test_restore_archive_handles_file_and_directory_name_collisions(spark):
    keys = [
        "Data/orders/",
        "Data/orders/old",
        "Data/orders/old/b.csv",
        "Data/orders/a.csv/c",
        "Data/orders/a.csv",
    ]
    area = restore_archive(
        spark.createDataFrame(
            [(key, "order_id\n1") for key in keys], "object_key string, content string"
        )
    )
    assert_rows_approx_equal(
        scan(area, ORDERS).select("object_key"), [("Data/orders/a.csv",)]
    )
    lookup_df = spark.createDataFrame(
        [(key,) for key in [*keys, "Data/products/", "Data/orders"]],
        "object_key string",
    )
    assert_rows_approx_equal(
        area.look_up(lookup_df).dropna(subset="size").select("object_key"),
        [(key,) for key in keys],
    )


def test_lookup_finds_directory_marker_for_existing_directory(spark, area_of):
    area = area_of({"orders/a.csv": ""})
    expected = {
        "orders/": True,
        "orders": False,
        "orders/a.csv/": False,
        "products/": False,
    }
    lookup_df = spark.createDataFrame(
        [(name, f"{area.base_name}/{name}") for name in expected],
        ["name", "object_key"],
    )
    assert_rows_approx_equal(
        area.look_up(lookup_df).selectExpr("name", "size IS NOT NULL"), expected.items()
    )

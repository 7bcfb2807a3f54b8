"""Tests for the CLI, run in-process using the shared test SparkSession."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    as_tuples,
    assert_matches_sql,
    create_df,
    stopped_before_commit,
    write_files,
)
from tillroll.cli import main
from tillroll.definitions import load_sql_definition
from tillroll.plans.history import catalog_history_table
from tillroll.sources.tables import NOTIFICATION_SCHEMA


@pytest.fixture
def tillroll(shop):
    """Return a CLI runner that expands `./` to the shop's root directory."""
    return lambda command: main(
        [arg.replace("./", f"{shop.folder}/") for arg in command.split()]
    )


def test_validation_result_sets_exit_code(shop, tillroll, capsys):
    assert tillroll("validate ./Data") == 0
    write_files(
        shop.base,
        {"products/short.csv": "id,sku,cost,category,name,brand,retail_price\n"},
    )
    assert tillroll("validate ./Data --report ./report") == 1
    assert (
        "products: missing (1 of 2 files fail; missing: department)"
        in capsys.readouterr().out
    )
    assert tillroll("run ./Data ./by_category ./by_day --audit ./audit") == 1
    shop.assert_revenue({}, {})


@pytest.mark.parametrize(
    "lines",
    [
        "kpis ./Data ./by_category ./by_day",
        "run ./Data ./by_category ./by_day --audit ./audit --set-aside",
        "refresh ./Data ./by_category ./by_day --tables ./loaded",
        "watch ./Data ./by_category ./by_day --tables ./loaded --checkpoint ./checkpoint",
        "load ./Data --tables ./t; backfill ./by_category ./by_day --tables ./t --first 2025-01-01 --last 2025-01-01",
    ],
    ids=lambda lines: lines.split()[0],
)
def test_each_kpi_command_populates_kpi_tables(shop, tillroll, lines):
    assert all(tillroll(command) == 0 for command in lines.split(";"))
    shop.assert_revenue({("Toys", 1): 10}, {1: 10})


def test_listen_loads_only_files_with_notifications(spark, shop, tillroll):
    # Synthetic S3 event notification.
    detail = {
        "bucket": {"name": "test-bucket"},
        "object": {"key": "Data/orders/first.csv"},
    }
    payload = json.dumps(
        {"source": "aws.s3", "detail-type": "Object Created", "detail": detail}
    )
    create_df(
        spark, NOTIFICATION_SCHEMA, "received_at payload", ("2025-01-01", payload)
    ).write.parquet(f"{shop.folder}/notices")
    options = "--tables ./loaded --checkpoint ./checkpoint --notices ./notices --bucket test-bucket --outcomes ./keys"
    assert tillroll(f"listen ./Data ./by_category ./by_day {options}") == 0
    shop.assert_revenue({}, {1: 0})


def test_preview_does_not_write_tables(shop, tillroll, capsys):
    assert tillroll("preview ./Data") == 0
    assert "|Toys" in capsys.readouterr().out
    assert not shop.commit_markers()


def test_kpis_are_printed_and_can_be_exported(shop, tillroll, capsys):
    assert tillroll("kpis ./Data ./by_category ./by_day") == 0
    assert re.search(
        r"daily_revenue: decimal.*\|Toys.*total_orders: long",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert tillroll("export category ./by_category ./plain") == 0
    assert pq.read_table(shop.folder / "plain")["daily_revenue"].to_pylist() == [10]
    with pytest.raises(FileNotFoundError):
        tillroll("export category ./mistyped ./plain")


def test_infers_types_of_undeclared_columns(shop, tillroll):
    write_files(shop.base, {"orders/wider.csv": "order_id,Status,tax.rate\n2,7,0.5\n"})
    assert tillroll("infer ./Data orders ./typed") == 0
    inferred = (
        pq.read_table(shop.folder / "typed")
        .sort_by("order_id")
        .select(["line_no", "Status", "status", "tax.rate"])
    )
    assert as_tuples(inferred) == [(2, None, None, None), (2, 7, None, 0.5)]


def test_compaction_leaves_one_file_per_table(shop, tillroll):
    for order_id in (2, 3):
        shop.land_order(f"order-{order_id}", order_id, day=order_id)
        assert tillroll("load ./Data --tables ./loaded") == 0
    assert tillroll("compact --tables ./loaded") == 0
    assert [(len(df.inputFiles()), df.count()) for df in shop.tables.rows()] == [
        (1, 3),
        (1, 1),
        (1, 1),
    ]


def test_history_is_idempotent_across_failures_and_reruns(spark, messy_dir, tmp_path):
    argv = ["history", f"{messy_dir}/products.parquet", str(tmp_path)]
    with stopped_before_commit(lambda path: True):
        main(argv)
    assert main(argv) == main(argv) == 0
    assert_matches_sql(
        catalog_history_table(spark, argv[-1]).read(),
        messy_dir,
        load_sql_definition("plans/catalog_history"),
    )


def test_quarantine_separates_valid_and_malformed_records(spark, shop, tillroll):
    # The last two records are intentionally malformed.
    write_files(shop.base, {"orders/mixed.csv": "order_id,user_id\n2,1\n3,abc\n4\n"})
    assert tillroll("quarantine ./Data ./sorted") == 0
    assert {
        row.order_id
        for row in spark.read.parquet(f"{shop.folder}/sorted/orders").collect()
    } == {1, 2}
    assert {
        row.raw_line
        for row in spark.read.parquet(f"{shop.folder}/sorted/quarantine").collect()
    } == {"3,abc", "4"}


def test_merge_prints_action_counts(shop, tillroll, capsys):
    for category, action in (
        ("Toys", "added"),
        ("Toys", "unchanged"),
        ("Books", "changed"),
    ):
        shop.land_product("first", 1, category)
        assert tillroll("merge ./Data products ./catalog") == 0
        assert f"|{action}|1|" in capsys.readouterr().out.replace(" ", "")


def test_query_writes_full_result(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "kpis")
    assert main(["query", "order_kpis", messy_dir, "--output", output_path]) == 0
    assert_matches_sql(
        spark.read.parquet(output_path),
        messy_dir,
        load_sql_definition("reports/order_kpis"),
    )


@pytest.mark.parametrize(
    "line",
    [
        "kpis base a b --dynamodb",
        "query no_such_query folder",
        "--conf x validate base",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2

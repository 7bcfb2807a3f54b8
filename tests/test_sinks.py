"""Tests for upserts and failure recovery in keyed tables and key-value stores."""

from __future__ import annotations

import csv
import io
import os
import sys
from dataclasses import dataclass
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import PythonException

from tests.support import (
    assert_rows_approx_equal,
    create_df,
    stopped_before_commit,
    write_files,
)
from tillroll.schemas import MONEY, STRING, BIGINT, build_schema
from tillroll.sinks import commits
from tillroll.sinks.commits import CommitFolder, ConcurrentWriteError
from tillroll.sinks.export import export_table
from tillroll.sinks.key_value import DynamoDbStore, FolderStore, KeyValueTable
from tillroll.sinks.keyed_table import KeyedTable

SCHEMA = build_schema(key=STRING, value=BIGINT)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, "key value", *pairs)


def test_upsert_updates_inserts_and_preserves_other_rows(table, rows):
    assert_rows_approx_equal(table.read(), [])
    table.upsert(rows(("a", 1), ("b", 2), (None, 3)))
    for _ in range(2):
        table.upsert(rows(("b", None), ("c", 5), (None, 6)))
        assert_rows_approx_equal(
            table.read(), [("a", 1), ("b", None), ("c", 5), (None, 6)]
        )


def test_deleted_key_can_be_reinserted(table, rows):
    table.upsert(rows(("a", 1), ("b", 2)))
    table.upsert(rows(), remove=rows(("a", None)))
    assert_rows_approx_equal(table.read(), [("b", 2)])
    table.upsert(rows(("a", 3)))
    assert_rows_approx_equal(table.read(), [("a", 3), ("b", 2)])


def test_upserts_compact_into_snapshot_without_affecting_existing_readers(table, rows):
    table.upsert(rows(("last", 0)))
    initial_df = table.read()
    for i in range(1, 5):
        table.upsert(rows(("last", i), (str(i), i)))
    assert_rows_approx_equal(
        table.read(), [("last", 4), *((str(i), i) for i in range(1, 5))]
    )
    assert len(table.superseded_folders()) == 4
    assert_rows_approx_equal(initial_df, [("last", 0)])


def test_compacting_changes_preserves_deletes_without_rewriting_snapshot(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=1)
    for i in range(4):
        table.upsert(rows((str(i), i)))
    snapshot_files = set(table.read().inputFiles())
    table.upsert(rows(("0", 7)), remove=rows(("1", None), ("2", None)))
    table.upsert(rows(("0", 8), ("2", 9)))
    assert_rows_approx_equal(table.read(), [("0", 8), ("2", 9), ("3", 3)])
    assert (
        snapshot_files < set(table.read().inputFiles())
        and len(CommitFolder(spark, table.path).commits()) == 2
    )


def test_interrupted_upsert_is_atomic_and_retryable(table, rows):
    table.upsert(rows(("a", 1), ("b", 2)))
    with stopped_before_commit(lambda path: True):
        table.upsert(rows(("b", 3)))
    assert_rows_approx_equal(table.read(), [("a", 1), ("b", 2)])
    table.upsert(rows(("b", 3)))
    assert_rows_approx_equal(table.read(), [("a", 1), ("b", 3)])


def test_compaction_bounds_read_and_write_amplification(spark, tmp_path, monkeypatch):
    # Stub the three Hadoop calls with local equivalents to keep the test fast and track accessed paths.
    accessed_paths = []

    def fake_exists(_, path: str) -> bool:
        accessed_paths.append(path)
        return os.path.exists(path)

    def fake_list_dir(_, path: str) -> list[str]:
        accessed_paths.extend(names := os.listdir(path) if os.path.exists(path) else [])
        return names

    monkeypatch.setattr(commits, "exists", fake_exists)
    monkeypatch.setattr(commits, "names_in", fake_list_dir)
    monkeypatch.setattr(
        commits, "create_marker", lambda _, path: write_files(tmp_path, {path: ""})
    )
    folder = CommitFolder(spark, str(tmp_path))
    batches_by_commit = {}
    num_rewritten = 0
    for _ in range(3000):
        if to_compact := folder.due_for_folding():
            with folder.fold(to_compact, "fold") as compacted:
                batches_by_commit[compacted] = [
                    batch_id
                    for commit in to_compact
                    for batch_id in batches_by_commit[commit]
                ]
                num_rewritten += len(batches_by_commit[compacted])
        with folder.commit("batch") as commit:
            batches_by_commit[commit] = [commit.number]

    accessed_paths.clear()
    active_commits = folder.commits()
    assert [
        batch_id for commit in active_commits for batch_id in batches_by_commit[commit]
    ] == list(range(1, 3001))
    assert (
        len(active_commits) <= 24
        and len(accessed_paths) <= 40
        and num_rewritten <= 8 * 3000
    )


def test_uncommitted_compaction_is_ignored(table, rows, tmp_path):
    table.upsert(rows(("a", 1)))
    (tmp_path / "_folds/1/_commits").mkdir(parents=True)
    table.upsert(rows(("b", 2)))
    table.compact()
    assert_rows_approx_equal(table.read(), [("a", 1), ("b", 2)])


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.commit("slow"):
        folder.mark("fast")
    assert [commit.tag for commit in folder.commits()] == ["fast"]


def test_export_overwrites_stale_parts_and_writes_standard_csv(table, rows, tmp_path):
    target = tmp_path / "export"
    keys = [" padded ", 'a, "b"', "back\\slash", "e\u0301"]
    write_files(
        target, {f"part-0000000{i}.csv": "key,value\nstale,0\n" for i in (0, 1)}
    )
    table.upsert(rows(*((key, 1) for key in keys)))
    export_table(table, "csv", str(target))
    records = [
        record
        for part in target.iterdir()
        for record in csv.DictReader(io.StringIO(part.read_text("utf-8")))
    ]
    assert sorted(record["key"] for record in records) == sorted(keys)
    with pytest.raises(FileExistsError):
        export_table(table, "parquet", str(target))


def test_failed_put_fails_job_and_retry_writes_all_records(spark, tmp_path):
    schema = build_schema(key=STRING, count=BIGINT, amount=MONEY)
    expected = [(f"key {i}", i, Decimal(i) / 10) for i in range(10)]
    records = create_df(spark, schema, "key count amount", *expected)
    store = FolderStore.at(spark, str(tmp_path))

    @dataclass
    class FaultInjectingStore:
        refused: int | None

        def put_batch(self, table_name, batch):
            if len(batch) > 2 or any(
                list(map(type, record.values())) != [str, int, Decimal]
                for record in batch
            ):
                raise TypeError("not a small batch of whole records")
            if any(record["count"] == self.refused for record in batch):
                raise OSError("throttled")
            store.put_batch(table_name, batch)

    with pytest.raises(PythonException, match="throttled"):
        KeyValueTable(FaultInjectingStore(refused=9), "kpis", batch_size=2).upsert(
            records
        )
    KeyValueTable(FaultInjectingStore(refused=None), "kpis", batch_size=2).upsert(
        records
    )
    assert_rows_approx_equal(store.read(spark, "kpis", schema, ["key"]), expected)


def test_folder_store_returns_latest_value_per_key(spark, rows, tmp_path):
    store = FolderStore.at(spark, str(tmp_path))
    for batch in (rows(("a", 9), ("b", 2)), rows(("a", 1))):
        KeyValueTable(store, "kpis").upsert(batch)
    assert_rows_approx_equal(
        store.read(spark, "kpis", SCHEMA, ["key"]), [("a", 1), ("b", 2)]
    )


def test_dynamodb_store_puts_each_record_once_and_reuses_connection(monkeypatch):
    boto3 = mock.MagicMock()
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    store = DynamoDbStore("eu-west-1")
    records = [{"key": "a", "value": Decimal("0.1")}, {"key": "b", "value": 2}]
    for record in records:
        store.put_batch("kpis", [record])
    boto3.resource.assert_called_once_with("dynamodb", region_name="eu-west-1")
    writer = boto3.resource().Table().batch_writer().__enter__()
    assert writer.method_calls == [
        mock.call.put_item(Item=record) for record in records
    ]

"""Check that each query with a SQL definition matches DuckDB's columns, types and rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support import assert_matches_sql
from tillroll.cli import discover_queries
from tillroll.definitions import load_sql_definition
from tillroll.session import create_child_session

QUERIES = discover_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("tillroll") / PACKAGES[name] / "sql" / f"{name}.sql").is_file()
]
# The test tables are small enough to always be broadcast. Disable auto-broadcast to cover large-table plans too.
JOIN_CONFIGS = {
    "broadcast": {},
    "shuffled": {"spark.sql.autoBroadcastJoinThreshold": -1},
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, messy_dir, small_dir, empty_dir
) -> Iterator[dict[pytest.Item, Future]]:
    """Run the selected comparisons in a thread pool, since planning a small query uses only one core."""
    data_dirs = {"messy": messy_dir, "sample": small_dir, "empty": empty_dir}

    def compare(name: str, tables: str, joins: str) -> None:
        result = QUERIES[name](
            create_child_session(spark, JOIN_CONFIGS[joins]), data_dirs[tables]
        )
        assert_matches_sql(
            result, data_dirs[tables], load_sql_definition(f"{PACKAGES[name]}/{name}")
        )

    pool = ThreadPoolExecutor(6)
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables, joins",
    [
        ("messy", "broadcast"),
        ("messy", "shuffled"),
        ("sample", "broadcast"),
        ("empty", "broadcast"),
    ],
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, comparisons, name, tables, joins):
    comparisons[request.node].result()

"""Load the reference SQL definitions stored alongside the queries, in each package's `sql` folder.

Each definition is a DuckDB query written for clarity rather than scale. It documents the corresponding
Spark query, and the tests check the Spark output against it.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expand_includes(sql: str) -> str:
    """Replace each `{{package/name}}` placeholder with the SQL definition it references."""
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"\n{load_sql_definition(match[1])}\n", sql
    )


def load_sql_definition(name: str) -> str:
    """Return the expanded SQL for `<package>/<name>`. It expects a data folder's tables to be registered as views."""
    package, file_name = name.split("/")
    return expand_includes(
        (files("tillroll") / package / "sql" / f"{file_name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )

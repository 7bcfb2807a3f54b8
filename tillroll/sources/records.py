"""Parse CSV files with any column order into typed rows.

Spark's CSV reader resolves columns by position, so it silently misreads files with a different column order.
This reader resolves the expected columns once per file split, using that split's header, and then parses its
records. It takes a single pass with no shuffle and parses only the columns that are used.

Columns are matched by exact header name. Missing, empty and unparseable fields become null, extra columns are
ignored, and no records are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.functions.parsing import (
    get_header_line_number,
    is_blank,
    parse_field,
    split_fields,
    strip_carriage_return,
)
from tillroll.schemas import TableSpec
from tillroll.sources.landing import LandingArea, with_header
from tillroll.sources.pieces import read_pieces


def split_lines(splits: DataFrame) -> DataFrame:
    """Explode the `content` of splits that have a `header` into one row per non-blank line, keeping other columns.

    Adds `line`, `fields`, `line_no` (relative to the split) and `is_header`.
    """
    lines = expr(
        r"posexplode(CASE WHEN header IS NOT NULL THEN split(content, '\n') END)"
    ).alias("index", "line")
    return (
        splits.withColumn("header_index", get_header_line_number("content") - 1)
        .select("*", lines)
        .where(expr("index >= header_index") & ~is_blank("line"))
        .withColumns(
            {
                "line": strip_carriage_return("line"),
                "line_no": expr("index + 1L"),
                "is_header": expr("index = header_index"),
            }
        )
        .withColumn("fields", split_fields("line"))
        .drop("content", "index", "header_index")
    )


def resolve_column_positions(splits: DataFrame, export: TableSpec) -> DataFrame:
    """Add each split's `header` and the one-based `positions` of the expected columns in it (0 if missing)."""
    positions = ", ".join(
        f"int(array_position(header, '{name}')) AS {name}" for name in export.columns
    )
    return with_header(splits, "content").withColumn(
        "positions", expr(f"struct({positions})")
    )


def raw_field_sql(column: str) -> str:
    """Build the SQL expression for an expected column's raw text, which is null if the header or line lacks it."""
    return f"get(fields, positions.{column} - 1)"


def parse_lines(resolved_splits: DataFrame, export: TableSpec) -> DataFrame:
    """Parse the output of `resolve_column_positions` into lines with a typed value for each expected column."""
    values = {
        field.name: parse_field(raw_field_sql(field.name), field.dataType)
        for field in export.schema
    }
    return split_lines(resolved_splits).withColumns(values)


def scan(
    area: LandingArea, export: TableSpec, listing: DataFrame | None = None
) -> DataFrame:
    """Read all of a table's files, or only those in `listing`, as typed rows with their `object_key`."""
    lines = parse_lines(
        resolve_column_positions(read_pieces(area, export, listing), export), export
    )
    return lines.where("NOT is_header").selectExpr("object_key", *export.columns)

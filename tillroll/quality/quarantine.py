"""Quarantine invalid CSV records with their source file, line number and failure reason.

A record is invalid if its field count differs from the header's or it contains an unparseable value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, size, when

from tillroll.functions.measures import coalesce_zero
from tillroll.functions.parsing import is_unparseable, count_newlines
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name
from tillroll.schemas import STRING, TableSpec
from tillroll.sources.landing import LandingArea
from tillroll.sources.pieces import for_each_table, compute_line_offsets, read_pieces
from tillroll.sources.records import (
    resolve_column_positions,
    raw_field_sql,
    parse_lines,
)
from tillroll.storage import short_lived_folder, write_and_read_back

_LOCATION_COLUMNS = ("object_key", "piece", "line_endings", "line_no", "is_header")
_ERROR_COLUMNS = ("table_name", "field_surplus", "bad_columns", "raw_line")


def _validate_lines(landing_area: LandingArea, spec: TableSpec) -> DataFrame:
    """Return header and data lines with their parsed values. `raw_line` is set only for invalid records."""
    splits = resolve_column_positions(read_pieces(landing_area, spec), spec).withColumn(
        "line_endings", count_newlines("content")
    )
    non_string_columns = sorted(
        field.name for field in spec.schema if field.dataType != STRING
    )
    bad_column_names = (
        when(is_unparseable(raw_field_sql(name), name), name)
        for name in non_string_columns
    )
    is_invalid = ~col("is_header") & (
        (col("field_surplus") != 0) | (col("bad_columns") != "")
    )
    return (
        parse_lines(splits, spec)
        .withColumns(
            {
                "table_name": lit(spec.name),
                "field_surplus": size("fields") - size("header"),
                "bad_columns": concat_ws("|", *bad_column_names),
            }
        )
        .withColumn("raw_line", when(is_invalid, col("line")))
        .selectExpr(*_LOCATION_COLUMNS, *_ERROR_COLUMNS, *spec.columns)
    )


def _get_invalid_records(lines: DataFrame) -> DataFrame:
    """Return invalid records with line numbers relative to the file rather than the split."""
    line_offsets = compute_line_offsets(
        lines.where("is_header").withColumnRenamed("line_no", "header_line_no")
    )
    invalid_df = skew_join(
        lines.where(col("raw_line").isNotNull()),
        line_offsets,
        ["object_key", "piece"],
        "left",
    )
    return invalid_df.select(
        "object_key",
        (col("line_no") + coalesce_zero("lines_before")).alias("line_no"),
        *_ERROR_COLUMNS,
    )


def quarantine_bad_records(landing_area: LandingArea, output: str) -> DataFrame:
    """Write valid records to `<output>/<table>` and invalid ones to `<output>/quarantine`, and return the latter."""
    with short_lived_folder(landing_area.spark) as temp_dir:

        def write_valid_records(spec: TableSpec) -> DataFrame:
            lines = write_and_read_back(
                _validate_lines(landing_area, spec), f"{temp_dir}/{spec.name}"
            )
            valid_df = lines.where("NOT is_header AND raw_line IS NULL").selectExpr(
                "object_key", *spec.columns
            )
            write_and_read_back(valid_df, f"{output}/{spec.name}")
            return lines.selectExpr(*_LOCATION_COLUMNS, *_ERROR_COLUMNS)

        return write_and_read_back(
            _get_invalid_records(
                union_by_name(for_each_table(landing_area.spark, write_valid_records))
            ),
            f"{output}/quarantine",
        )

"""Schema inference for CSV exports whose column names and types are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_and,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from tillroll.functions.measures import coalesce_zero
from tillroll.functions.parsing import (
    DECIMAL_PATTERN,
    get_header_line_number,
    count_newlines,
    parse_field,
)
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name
from tillroll.schemas import TABLE_SPECS, STRING, TIMESTAMP, BIGINT, TableSpec
from tillroll.sources.landing import LandingArea, with_header
from tillroll.sources.pieces import compute_line_offsets, read_pieces
from tillroll.sources.records import split_lines
from tillroll.storage import materialized

INFERRED_TYPES = {
    "bigint": BIGINT,
    "double": DoubleType(),
    "timestamp": TIMESTAMP,
    "string": STRING,
}
_VALUE_COLUMNS = ("bigint_value", "double_value", "time_value", "string_value")

# One bit per type a value can be parsed as, narrowest first. A column's mask is the bitwise AND of its values' masks.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}


def _compatible_type_mask(column: str) -> Column:
    return (
        when(
            parse_field(column, BIGINT).isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(col(column).rlike(DECIMAL_PATTERN), _TYPE_BITS["double"])
        .when(parse_field(column, TIMESTAMP).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def _narrowest_type(type_mask: Column) -> Column:
    candidates = (
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def infer_columns(
    area: LandingArea, specs: Sequence[TableSpec] = TABLE_SPECS
) -> DataFrame:
    """Return one row per table and header column, with the narrowest type compatible with all its values.

    `files` counts the headers containing the column and `filled_values` counts its non-empty values. Columns with
    no values default to string. For duplicate names in a header, the first occurrence is used. All values are
    scanned in a single pass, and partial aggregation limits each task's output to one row per column.
    """
    splits = union_by_name(
        read_pieces(area, spec).withColumn("table_name", lit(spec.name))
        for spec in specs
    )
    first_occurrences = transform(
        "header", lambda name, i: when(array_position("header", name) == i + 1, name)
    )
    cells = (
        split_lines(
            with_header(splits, "content").withColumn("names", first_occurrences)
        )
        .select(
            "table_name",
            "piece",
            "is_header",
            "names",
            posexplode("fields").alias("position", "text"),
        )
        .withColumn("column_name", get("names", "position"))
        .where(col("column_name").isNotNull())
    )
    is_value = ~col("is_header") & (col("text") != "")
    return cells.groupBy("table_name", "column_name").agg(
        _narrowest_type(bit_and(when(is_value, _compatible_type_mask("text")))).alias(
            "inferred_type"
        ),
        count_if(col("is_header") & (col("piece") == 0)).alias("files"),
        count_if(is_value).alias("filled_values"),
    )


def read_inferred(area: LandingArea, spec: TableSpec) -> DataFrame:
    """Read a table with an inferred schema: `object_key`, `line_no`, then all header columns sorted by name.

    Only the table's name is used, not its expected columns. Types come from `infer_columns`, so no value is lost
    to a parse failure. Names are preserved exactly; set `spark.sql.caseSensitive` to tell `Status` from `status`.
    """
    columns = sorted(
        infer_columns(area, [spec]).select("column_name", "inferred_type").collect()
    )
    names = [name for name, _ in columns]
    splits = read_pieces(area, spec)
    line_counts = splits.withColumns(
        {
            "line_endings": count_newlines("content"),
            "header_line_no": get_header_line_number("content"),
        }
    )
    positions = transform(
        lit(names), lambda name: array_position("header", name).cast("int")
    )
    lines = split_lines(
        with_header(splits, "content").withColumn("positions", positions)
    ).where("NOT is_header")

    # The first split needs no line offset, so single-split files skip the join.
    lines_with_offsets = skew_join(
        lines.where("piece > 0"),
        materialized(compute_line_offsets(line_counts)),
        ["object_key", "piece"],
    )
    values = (
        parse_field(f"get(fields, positions[{i}] - 1)", INFERRED_TYPES[type_name])
        for i, (_, type_name) in enumerate(columns)
    )
    records = union_by_name([lines.where("piece = 0"), lines_with_offsets])
    return records.select(
        "object_key", col("line_no") + coalesce_zero("lines_before"), *values
    ).toDF("object_key", "line_no", *names)


def unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot `read_inferred` output to one row per non-null value, so tables with any schema can be unioned."""
    fields = df.schema.fields[2:]
    positional_df = df.toDF(
        "object_key", "line_no", *(f"value_{i}" for i in range(len(fields)))
    )

    def build_cell(name: str, type_name: str, value: Column) -> Column:
        values = (
            (value if type_name == candidate else lit(None)).cast(
                INFERRED_TYPES[candidate]
            )
            for candidate in INFERRED_TYPES
        )
        return when(value.isNotNull(), struct(lit(name), lit(type_name), *values))

    type_names = {
        data_type: type_name for type_name, data_type in INFERRED_TYPES.items()
    }
    cells = [
        build_cell(field.name, type_names[field.dataType], col(f"value_{i}"))
        for i, field in enumerate(fields)
    ]
    exploded_df = positional_df.select(
        "object_key",
        "line_no",
        inline(array(cells or [build_cell("", "string", lit(None))])),
    )
    unpivoted_df = exploded_df.toDF(
        "object_key", "line_no", "column_name", "inferred_type", *_VALUE_COLUMNS
    )
    return unpivoted_df.dropna(subset="column_name")

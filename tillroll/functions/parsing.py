"""Parse CSV text into lines, fields and typed values using only built-in Spark expressions.

Spark's casts accept far more than the export format allows (`1e3`, `NaN`, a bare year as a timestamp), so each
value is validated against a pattern first. Values in any other format are malformed and parse to null.

Arguments named `content`, `line` or `text` are SQL expressions, usually just a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    expr,
    regexp_extract,
    size,
    sort_array,
    split,
)
from pyspark.sql.types import DataType, DoubleType

from tillroll.schemas import MONEY, STRING, TIMESTAMP, BIGINT

# Surrounding spaces and a timestamp's time zone suffix are ignored.
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++) *\z"
TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)? *\z"
)
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_PATTERNS_BY_TYPE = {
    BIGINT: INTEGER_PATTERN,
    MONEY: DECIMAL_PATTERN,
    DoubleType(): DECIMAL_PATTERN,
    TIMESTAMP: TIMESTAMP_PATTERN,
}

# Matches an optional byte-order mark (BOM), any blank lines, and the header (group 1) up to its line ending.
_HEADER_PATTERN = r"\A\x{FEFF}?+(?: *+\r?\n)*+(?! *+\r?\z)([^\n]*?)\r?(?=\n|\z)"
# Matches a comma and the next field: quoted, excluding its closing quote (group 1), or unquoted (group 2).
_FIELD_PATTERN = r',(?:("(?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
# Matches from a field's opening quote, or its previous escaped quote (""), through the next escaped quote.
_QUOTED_SEGMENT_PATTERN = r'(?:(\n)"|\G(?<=""))([^"\n]*+)(?:(")")?'


def extract_header_line(content: str) -> Column:
    """Return a file's first non-blank line without the BOM or line ending, or an empty string if there is none."""
    return regexp_extract(expr(content), _HEADER_PATTERN, 1)


def get_header_line_number(content: str) -> Column:
    """Return the 1-based line number of a file's header."""
    return size(split(regexp_extract(expr(content), _HEADER_PATTERN, 0), "\n"))


def count_newlines(content: str) -> Column:
    return expr(rf"octet_length({content}) - octet_length(replace({content}, '\n'))")


def strip_carriage_return(line: str) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return expr(
        rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def is_blank(line: str) -> Column:
    """Return true if a line split on LF is empty or all spaces, ignoring a trailing CR."""
    return expr(rf"ltrim({line}) IN ('', '\r')")


def split_fields(line: str) -> Column:
    """Split a CSV line into fields. In a quoted field, commas are literal and a doubled quote is an escaped quote."""
    # A line never contains LF, so LF is safe to use as a temporary field delimiter.
    newline_delimited = rf"regexp_replace(',' || {line}, r'{_FIELD_PATTERN}', '\n$1$2')"
    quote_aware_split = rf"split(substr(regexp_replace({newline_delimited}, r'{_QUOTED_SEGMENT_PATTERN}', '$1$2$3'), 2), '\n')"
    return expr(
        f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""
    )


def parse_field(text: str, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is missing, empty or malformed."""
    if data_type == STRING:
        return expr(f"CASE WHEN {text} <> '' THEN {text} END")
    value_expr = (
        f"left(ltrim({text}), {TIMESTAMP_LENGTH})" if data_type == TIMESTAMP else text
    )
    return expr(
        f"CASE WHEN {text} RLIKE r'{_PATTERNS_BY_TYPE[data_type]}' THEN try_cast({value_expr} AS {data_type.simpleString()}) END"
    )


def is_unparseable(text: str, parsed_col: str) -> Column:
    """Return true if the raw field is non-empty but its parsed value in `parsed_col` is null."""
    return expr(f"coalesce({text}, '') <> '' AND {parsed_col} IS NULL")


def join_distinct_names(names: Column) -> Column:
    """Deduplicate an array of names, sort them by code point and join them with `|`."""
    return array_join(sort_array(array_distinct(names)), "|")

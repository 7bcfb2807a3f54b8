"""Row-level validation rules for order items."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    split,
    when,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import is_returned, coalesce_zero
from tillroll.storage import write_and_read_back

ITEM_STATUSES = ("pending", "shipped", "delivered", "returned", "cancelled")
_REQUIRED_COLUMNS = ("id", "order_id", "product_id", "created_at", "sale_price")
_ORDERED_TIMESTAMP_COLUMNS = ("created_at", "shipped_at", "delivered_at", "returned_at")


def item_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A row passes if the condition evaluates to null."""
    return {
        "missing_value": greatest(*(col(name).isNull() for name in _REQUIRED_COLUMNS)),
        "negative_price": col("sale_price") < 0,
        "unknown_status": col("status").isNull() | ~col("status").isin(*ITEM_STATUSES),
        "time_order": greatest(
            *(col(a) > col(b) for a, b in combinations(_ORDERED_TIMESTAMP_COLUMNS, 2))
        ),
        "return_mismatch": is_returned() != col("returned_at").isNotNull(),
    }


def find_invalid_items(items: DataFrame) -> DataFrame:
    """Return item rows that fail at least one rule, with the rule names in `failed_rules`."""
    failed_rules = concat_ws(
        ",", *(when(condition, name) for name, condition in item_rules().items())
    )
    return items.where(failed_rules != "").withColumn(
        "failed_rules", split(failed_rules, ",")
    )


def check_items(items: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid rows to `quarantine_path` and count failures per landing date and rule."""
    landed_date = parse_date("landed_at").alias("landed_date")
    failed_counts = (
        write_and_read_back(find_invalid_items(items), quarantine_path)
        .select(landed_date, explode("failed_rules").alias("rule_name"))
        .groupBy("landed_date", "rule_name")
        .agg(count("*").alias("failed_rows"))
    )
    checked_counts = (
        items.groupBy(landed_date)
        .agg(count("*").alias("checked_rows"))
        .withColumn("rule_name", explode(lit(list(item_rules()))))
    )
    return checked_counts.join(
        failed_counts, ["landed_date", "rule_name"], "left"
    ).withColumn("failed_rows", coalesce_zero("failed_rows"))

"""Parse object-created event notifications from the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, json_array_length, lit

# The source and type of the event that S3 sends for a new object.
EVENT_SOURCE = "aws.s3"
EVENT_TYPE = "Object Created"

_EVENT_SCHEMA = "source string, `detail-type` string, detail struct<bucket struct<name string>, object struct<key string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object_created_events(
    notifications: DataFrame, bucket: str, prefix: str
) -> DataFrame:
    """Return (`object_key`, `received_at`) for each object-created event under `prefix` in `bucket`.

    Other event types, and payloads that are not a single well-formed JSON object, are skipped.
    """
    # `from_json` ignores anything after the first value. Wrap the payload in an array to detect trailing content.
    is_single_json_value = json_array_length(concat(lit("["), "payload", lit("]"))) == 1
    events = notifications.where(
        is_single_json_value & col("payload").rlike(r"\}\s*\z")
    ).select(
        "received_at",
        from_json("payload", _EVENT_SCHEMA, _STRICT_JSON_OPTIONS).alias("event"),
    )
    key = col("event.detail.object.key")
    return events.where(
        (col("event.source") == EVENT_SOURCE)
        & (col("event.detail-type") == EVENT_TYPE)
        & (col("event.detail.bucket.name") == bucket)
        & key.startswith(prefix)
    ).select(key.alias("object_key"), "received_at")

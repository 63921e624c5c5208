"""The topic's wire format: one UTF-8 JSON object with eight string fields per chat event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.functions.strict_json import with_column_evaluated_once, with_json_object
from chattide.functions.times import parse_timestamp
from chattide.operators.joins import union_by_name

EVENT_FIELDS = (
    "event_id",
    "channel_id",
    "channel_name",
    "stream_id",
    "user_id",
    "username",
    "text",
    "timestamp",
)
# Optional event fields, and the subset used to label counts.
DETAIL_FIELDS = ("channel_name", "stream_id", "user_id", "username", "text")
LABEL_FIELDS = ("channel_name", "stream_id")

REJECT_SCHEMA = (
    "topic_partition bigint, record_offset bigint, appended_at timestamp, reason string, "
    "record_value binary"
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def encode_event() -> Column:
    """Serialize the event fields to a record value. `timestamp` may be a string or a timestamp."""
    return F.to_json(F.struct(*EVENT_FIELDS), _JSON_OPTIONS).cast("binary")


def extract_event_fields(records: DataFrame) -> DataFrame:
    """Extract the eight event fields from records that are known to be well-formed."""
    json_text = F.col("record_value").cast("string")
    return records.select(F.json_tuple(json_text, *EVENT_FIELDS).alias(*EVENT_FIELDS))


def decode_records(
    records: DataFrame, details: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Add the event fields, `event_time`, and a rejection `reason` (null for valid records).

    Only invalid records keep their `record_value`. Spark cannot prune fields inside the parser,
    so request only the `details` you need. Already decoded records are not parsed again.
    """
    if {"event_time", "reason"} <= set(records.columns):
        return records.drop(*(name for name in DETAIL_FIELDS if name not in details))
    field_names = [
        name for name in EVENT_FIELDS if name in details or name not in DETAIL_FIELDS
    ]
    schema = ", ".join(f"{name} string" for name in field_names)
    json_text = F.try_validate_utf8(F.col("record_value").cast("string"))
    decoded_df = with_json_object(
        records.withColumn("json", json_text), "event", F.col("json"), schema
    )
    timestamped_df = with_column_evaluated_once(
        decoded_df, "event_time", parse_timestamp(F.col("event.timestamp"))
    )
    reason = (
        F.when(F.isnull("event"), "not_json")
        .when(F.isnull("event.event_id"), "no_event_id")
        .when(F.isnull("event.channel_id"), "no_channel_id")
        .when(F.isnull("event_time"), "bad_timestamp")
    )
    field_paths = [f"event.{name}" for name in field_names]
    validated_df = timestamped_df.select(
        *records.columns, *field_paths, "event_time", reason.alias("reason")
    )
    return validated_df.withColumn(
        "record_value", F.when(F.isnotnull("reason"), F.col("record_value"))
    )


def filter_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that have an event id, a channel id and a valid timestamp."""
    return decoded_df.filter(F.isnull("reason")).drop("reason", "record_value")


def rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their original bytes."""
    return decoded_df.filter(F.isnotnull("reason")).select(
        "topic_partition", "record_offset", "appended_at", "reason", "record_value"
    )


def parse_events(
    records: DataFrame, details: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Parse a batch or stream of topic records and return the valid events."""
    return filter_valid_events(decode_records(records, details))


def concat_topics(*topics: DataFrame) -> DataFrame:
    """Union topics, adding a `segment` column that orders each topic after the previous one."""
    return union_by_name(
        *(topic.withColumn("segment", F.lit(i)) for i, topic in enumerate(topics))
    )


def get_arrival_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort records in arrival order."""
    segment_cols = ["segment"] if "segment" in records.columns else []
    return [*segment_cols, "appended_at", "topic_partition", "record_offset"]

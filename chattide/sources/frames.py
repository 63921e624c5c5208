"""Parsers that extract frame types and chat messages from raw socket frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.strict_json import (
    JsonArraySpec,
    with_column_evaluated_once,
    with_json_object,
)
from chattide.functions.times import parse_timestamp
from chattide.operators.ranking import first_per_key

FRAME_ORDER = ("received_at", "frame_id")

# Frame types and the chat subscription type, as defined by the platform.
NOTIFICATION = "notification"
WELCOME = "session_welcome"
RECONNECT = "session_reconnect"
CHAT_SUBSCRIPTION = "channel.chat.message"

_METADATA_SCHEMA = "metadata struct<message_type string, subscription_type string, message_timestamp string>"
_HEADER_SCHEMA = f"{_METADATA_SCHEMA}, payload struct<session struct<id string>>"
_CHAT_SCHEMA = (
    f"{_METADATA_SCHEMA}, payload struct<event struct<message_id string, broadcaster_user_id string, "
    "broadcaster_user_name string, chatter_user_id string, chatter_user_name string, "
    "message struct<{message}>>>"
)

# JSON path of each chat event field within a frame.
_EVENT_PATHS = {
    "event_id": "payload.event.message_id",
    "channel_id": "payload.event.broadcaster_user_id",
    "channel_name": "payload.event.broadcaster_user_name",
    "user_id": "payload.event.chatter_user_id",
    "username": "payload.event.chatter_user_name",
    "text": "payload.event.message.text",
    "timestamp": "metadata.message_timestamp",
}

MALFORMED_SCHEMA = schemas.SCHEMAS[schemas.FRAMES] + ", reason string"
_NOT_CHAT = "not_chat"
_BASE_CHAT_COLUMNS = (*FRAME_ORDER, "event_id", "channel_id", "user_id")


def parse_frame_headers(frames: DataFrame) -> DataFrame:
    """Parse each frame's types and connection id, which are null when `readable` is false."""
    return with_json_object(frames, "json", F.col("frame"), _HEADER_SCHEMA).select(
        "collector_id",
        *FRAME_ORDER,
        F.isnotnull("json").alias("readable"),
        "json.metadata.message_type",
        "json.metadata.subscription_type",
        F.col("json.payload.session.id").alias("connection_id"),
    )


def decode_frames(frames: DataFrame, fragment_schema: str | None = None) -> DataFrame:
    """Add flattened chat fields, `event_time`, and a rejection `reason` (null for valid chat).

    Only malformed frames keep their raw text. Message `fragments` make up most of a frame, so
    they are decoded only when `fragment_schema` is provided.
    """
    paths = dict(_EVENT_PATHS)
    message_schema = "text string"
    array_spec = None
    if fragment_schema:
        array_spec = JsonArraySpec("payload.event.message.fragments", fragment_schema)
        paths["fragments"] = array_spec.path
        message_schema += ", fragments array<{item}>"
    schema = _CHAT_SCHEMA.format(message=message_schema)
    decoded_df = with_json_object(
        frames, "json", F.col("frame"), schema, items=array_spec
    )
    flattened_df = decoded_df.selectExpr(
        "*", *(f"json.{path} AS {name}" for name, path in paths.items())
    )
    timestamped_df = with_column_evaluated_once(
        flattened_df, "event_time", parse_timestamp(F.col("timestamp"))
    )
    is_notification = F.col("json.metadata.message_type").eqNullSafe(NOTIFICATION)
    is_chat_subscription = F.col("json.metadata.subscription_type").eqNullSafe(
        CHAT_SUBSCRIPTION
    )
    reason = (
        F.when(F.isnull("json"), "not_json")
        .when(~(is_notification & is_chat_subscription), _NOT_CHAT)
        .when(F.isnull("event_id"), "no_event_id")
        .when(F.isnull("channel_id"), "no_channel_id")
        .when(F.isnull("event_time"), "bad_timestamp")
    )
    raw_text = F.when(F.col("reason") != _NOT_CHAT, F.col("frame"))
    return (
        timestamped_df.withColumn("reason", reason)
        .withColumn("frame", raw_text)
        .drop("json")
    )


def filter_valid_chat(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded chat frames that have an event id, a channel id and a valid timestamp."""
    return decoded_df.filter(F.isnull("reason")).drop("reason", "frame")


def malformed_frames(decoded_df: DataFrame) -> DataFrame:
    """Return malformed frames with raw text, excluding control frames and other subscriptions."""
    malformed_df = decoded_df.filter(F.col("reason") != _NOT_CHAT)
    return malformed_df.select(
        "frame_id", "collector_id", "received_at", "frame", "reason"
    )


def parse_chat(frames: DataFrame, fragment_schema: str | None = None) -> DataFrame:
    """Parse chat messages from a batch or stream of frames, including redeliveries."""
    return filter_valid_chat(decode_frames(frames, fragment_schema))


def deduplicate_chat(chat_df: DataFrame) -> DataFrame:
    """Deduplicate messages by `event_id`, keeping the earliest frame."""
    return first_per_key(chat_df, ["event_id"], FRAME_ORDER).drop(*FRAME_ORDER)


def parse_chat_with_mentions(frames: DataFrame) -> DataFrame:
    """Parse chat frames with `mentions`: the distinct mentioned user ids in order of appearance."""
    chat_df = parse_chat(frames, "mention struct<user_id string>")
    mentions = F.array_distinct(F.array_compact("fragments.mention.user_id"))
    return chat_df.select(*_BASE_CHAT_COLUMNS, "event_time", mentions.alias("mentions"))


def parse_chat_with_emotes(frames: DataFrame) -> DataFrame:
    """Parse chat frames with `emotes`: the emote fragments, each with `text` and `emote.id`."""
    chat_df = parse_chat(frames, "text string, emote struct<id string>")
    emotes = F.filter("fragments", lambda fragment: fragment["emote"]["id"].isNotNull())
    return chat_df.select(*_BASE_CHAT_COLUMNS, emotes.alias("emotes"))

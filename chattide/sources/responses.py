"""Parsers for landed platform API responses: login lookups and live-status polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.functions.strict_json import (
    JsonArraySpec,
    with_column_evaluated_once,
    with_json_object,
)
from chattide.functions.times import parse_timestamp

_LOGIN_ENTRY_SCHEMA = "login string, id string"
_LIVE_ENTRY_SCHEMA = "id string, user_id string, user_name string, started_at string"


def with_entries(responses: DataFrame, entry_schema: str = "id string") -> DataFrame:
    """Replace `body` with `entries`: its parsed `data` array, or null if the request failed."""
    body = F.when(F.col("http_status") == 200, F.col("body"))
    array_spec = JsonArraySpec("data", entry_schema)
    decoded_df = with_json_object(
        responses, "json", body, "data array<{item}>", items=array_spec
    )
    return decoded_df.withColumn("entries", F.col("json.data")).drop("json", "body")


def resolve_logins(lookups: DataFrame) -> DataFrame:
    """Return the channel id for each collector and login, using the login's last entry."""
    return (
        with_entries(lookups, _LOGIN_ENTRY_SCHEMA)
        .select("collector_id", F.posexplode("entries").alias("position", "entry"))
        .filter("entry.login IS NOT NULL AND entry.id IS NOT NULL")
        .groupBy("collector_id", F.col("entry.login").alias("login"))
        .agg(F.max_by("entry.id", "position").alias("channel_id"))
    )


def observe_channels(polls: DataFrame, viewers: bool = False) -> DataFrame:
    """Return one row per successful poll and channel, with a null `stream_id` if it was offline.

    Responses list only live channels, so a null placeholder is prepended for each requested channel
    and the last entry per channel is kept. An empty response therefore marks every channel offline,
    while a failed poll produces no rows. Set `viewers` to include `viewer_count`.
    """
    entry_schema = _LIVE_ENTRY_SCHEMA + (", viewer_count double" if viewers else "")

    def build_observation(
        channel_id: Column, position: Column, entry: Column
    ) -> Column:
        return F.struct(
            channel_id.alias("channel_id"), position.alias("at"), entry.alias("entry")
        )

    def is_last_for_channel(observation: Column, position: Column) -> Column:
        next_channel = F.get("sightings", position + 1)["channel_id"]
        return observation["channel_id"].isNotNull() & ~observation[
            "channel_id"
        ].eqNullSafe(next_channel)

    null_entry = F.lit(None).cast(f"struct<{entry_schema}>")
    placeholders = F.transform(
        "channel_ids", lambda channel: build_observation(channel, F.lit(-1), null_entry)
    )
    live_observations = F.transform(
        F.filter("entries", lambda entry: entry["id"].isNotNull()),
        lambda entry, position: build_observation(entry["user_id"], position, entry),
    )
    sorted_observations = F.sort_array(F.concat(placeholders, live_observations))
    distinct_polls = polls.select(
        "poll_id", "polled_at", "channel_ids", "http_status", "body"
    ).distinct()
    return (
        with_column_evaluated_once(
            with_entries(distinct_polls, entry_schema), "sightings", sorted_observations
        )
        .select(
            "poll_id", "polled_at", F.inline(F.filter("sightings", is_last_for_channel))
        )
        .select(
            "poll_id",
            "channel_id",
            "polled_at",
            F.col("entry.id").alias("stream_id"),
            F.col("entry.user_name").alias("channel_name"),
            parse_timestamp(F.col("entry.started_at")).alias("started_at"),
            *(["entry.viewer_count"] if viewers else []),
        )
    )

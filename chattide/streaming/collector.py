"""Collector that parses raw frames, adds session ids and publishes chat events to the topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide.operators.joins import lookup
from chattide.operators.live import POLL_ORDER, history_between, with_live_session
from chattide.operators.ordered import get_time_bounds
from chattide.sinks.tables import Table
from chattide.sizes import is_small
from chattide.sources.events import encode_event, extract_event_fields
from chattide.sources.frames import (
    MALFORMED_SCHEMA,
    decode_frames,
    malformed_frames,
    filter_valid_chat,
)
from chattide.sources.responses import observe_channels, resolve_logins
from chattide.sources.tables import read_lookups, read_polls, stream_frames
from chattide.streaming.runner import await_query, start_foreach_batch
from chattide.topics import JsonLinesTopic, Topic
from chattide.workspace import materialize, measured, resolve_output_folder


def filter_tracked_channels(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the rows whose channel is in `channels`, which must contain distinct channel ids."""
    return lookup(df, channels, ["channel_id"], "left_semi")


def build_enriched_records(chat: DataFrame, observations: DataFrame) -> DataFrame:
    """Convert chat frames to topic records, enriched with the session live at arrival time."""
    return with_live_session(chat, observations, "received_at").select(
        F.col("frame_id").alias("record_offset"),
        F.lit(0).cast("long").alias("topic_partition"),
        F.col("received_at").alias("appended_at"),
        encode_event().alias("record_value"),
    )


def malformed_frames_table(spark: SparkSession, folder: str) -> Table:
    """Return the collector's dead-letter table for malformed frames."""
    return Table(spark, f"{folder}/malformed_frames", MALFORMED_SCHEMA)


def start_collector(
    frames: DataFrame,
    load_channels: Callable[[], DataFrame],
    load_observations: Callable[[], DataFrame],
    topic: Topic,
    folder: str,
    follow: bool = False,
) -> StreamingQuery:
    """Publish chat events of tracked channels. Channels and observations are reloaded per batch."""
    malformed_table = malformed_frames_table(frames.sparkSession, folder)

    def publish_batch(decoded: DataFrame, batch_id: int) -> None:
        malformed_table.write(malformed_frames(decoded), batch_id)
        chat = filter_valid_chat(decoded)
        history = load_observations()
        if not is_small(history):
            history = history_between(history, *get_time_bounds(chat, "received_at"))
        with measured(load_channels().select("channel_id").distinct()) as channels:
            topic.publish(
                build_enriched_records(
                    filter_tracked_channels(chat, channels), history
                ),
                batch_id,
            )

    return start_foreach_batch(
        decode_frames(frames), publish_batch, f"{folder}/collector.checkpoint", follow
    )


def collector_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich available frames with poll data, publish them and return the decoded records."""
    folder = resolve_output_folder(spark, output_dir, "collector")
    topic = JsonLinesTopic(spark, f"{folder}/topic")
    channels = resolve_logins(read_lookups(spark, data_dir))
    observations = materialize(
        observe_channels(read_polls(spark, data_dir)).select(
            "channel_id", *POLL_ORDER, "stream_id"
        )
    )
    frames = stream_frames(spark, data_dir)
    await_query(
        start_collector(frames, lambda: channels, lambda: observations, topic, folder)
    )
    return extract_event_fields(topic.read())

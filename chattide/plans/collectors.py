"""Reports on collector channel coverage and received socket frames."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.text import ascii_lower
from chattide.functions.times import micros_between
from chattide.operators.joins import sum_by_key
from chattide.operators.ordered import previous, with_window_measures
from chattide.sinks.folders import publish
from chattide.sources.frames import (
    FRAME_ORDER,
    RECONNECT,
    WELCOME,
    decode_frames,
    parse_frame_headers,
    malformed_frames,
    parse_chat,
)
from chattide.sources.responses import observe_channels, resolve_logins, with_entries
from chattide.sources.tables import read_frames, read_lookups, read_polls
from chattide.workspace import materialize_if_large, resolve_output_folder

log = logging.getLogger(__name__)


def failed_lookups(lookups: DataFrame) -> DataFrame:
    """The collectors that track nothing because their lookup failed or cannot be read."""
    return (
        with_entries(lookups)
        .filter(F.isnull("entries"))
        .select("collector_id", "http_status")
    )


def report_failed_lookups(lookups: DataFrame, output_dir: str) -> None:
    """Write the failed lookups to `failed_lookups` in `output_dir`, and warn if there are any."""
    if not publish(failed_lookups(lookups), output_dir, "failed_lookups").isEmpty():
        log.warning(
            "Some collectors track nothing because their lookup failed; see %s",
            output_dir,
        )


def channel_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each collector's logins to channel ids, and report the lookups that failed."""
    lookups = read_lookups(spark, data_dir)
    report_failed_lookups(
        lookups, resolve_output_folder(spark, output_dir, "directory")
    )
    return resolve_logins(lookups)


def find_unresolved_logins(lookups: DataFrame) -> DataFrame:
    """Find configured logins with no match in the collector's response, returned as entered."""
    reason = F.when(F.isnull("entries"), "lookup_failed").otherwise("unknown")
    configured_logins = with_entries(lookups).select(
        "collector_id", reason.alias("reason"), F.posexplode(F.split("login_list", ","))
    )
    resolved_logins = resolve_logins(lookups).select(
        "collector_id", ascii_lower("login").alias("folded")
    )
    return (
        configured_logins.withColumn("folded", ascii_lower("col"))
        .join(resolved_logins, ["collector_id", "folded"], "left_anti")
        .selectExpr("collector_id", "pos + 1 AS item_number", "col AS login", "reason")
    )


def unresolved_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configured logins that did not resolve to a channel and are silently untracked."""
    return find_unresolved_logins(read_lookups(spark, data_dir))


def count_frame_types(frames: DataFrame) -> DataFrame:
    """Count distinct frames per collector and type, labelling malformed frames 'unreadable'."""
    message_type = F.when(F.col("readable"), F.col("message_type")).otherwise(
        "unreadable"
    )
    return (
        parse_frame_headers(frames)
        .groupBy(
            "collector_id", message_type.alias("message_type"), "subscription_type"
        )
        .agg(
            F.count_distinct("frame_id").alias("frames"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def frame_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw frames by collector and type to profile socket traffic."""
    return count_frame_types(read_frames(spark, data_dir))


def chat_frame_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract chat messages from the raw frames and flatten their nested fields."""
    return parse_chat(read_frames(spark, data_dir)).drop("collector_id", "timestamp")


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated malformed frames with their rejection reason and raw text."""
    return malformed_frames(decode_frames(read_frames(spark, data_dir))).distinct()


def measure_coverage(
    lookups: DataFrame, polls: DataFrame, frames: DataFrame
) -> DataFrame:
    """Count collectors, polls and received messages per channel, and flag coverage gaps.

    `gap` is 'untracked' if no collector tracks the channel (its messages are never published),
    'unpolled' if it appears in no poll (its messages are never assigned a session), or else null.
    """
    channel_collectors = (
        resolve_logins(lookups).select("channel_id", "collector_id").distinct()
    )
    messages = parse_chat(frames).select("channel_id", "event_id").distinct()
    totals = sum_by_key(
        ["channel_id"],
        channel_collectors.selectExpr("channel_id", "1 AS collectors"),
        observe_channels(polls).selectExpr("channel_id", "1 AS polls"),
        messages.selectExpr("channel_id", "1 AS messages"),
    )
    gap = F.when(F.col("collectors") == 0, "untracked").when(
        F.col("polls") == 0, "unpolled"
    )
    return totals.withColumn("gap", gap)


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each channel is both tracked and polled, since gaps cause silent data loss."""
    lookups = read_lookups(spark, data_dir)
    polls = read_polls(spark, data_dir)
    return measure_coverage(lookups, polls, read_frames(spark, data_dir))


def rebuild_connections(frames: DataFrame) -> DataFrame:
    """Sessionize each collector's frames into connections, starting one at each welcome frame."""
    connection_info = F.struct(
        F.col("frame_id").alias("welcome_frame_id"),
        "connection_id",
        F.col("received_at").alias("connected_at"),
    )
    headers = parse_frame_headers(frames).select(
        "collector_id",
        *FRAME_ORDER,
        F.when(F.col("message_type") == WELCOME, connection_info).alias("opened"),
        F.col("message_type").eqNullSafe(RECONNECT).alias("asks_to_reconnect"),
    )
    distinct_headers = materialize_if_large(headers.distinct())
    tagged_headers = with_window_measures(
        distinct_headers, ["collector_id"], FRAME_ORDER, running=previous("opened")
    )
    # A welcome frame belongs to the new connection and also ends the gap after the previous one.
    previous_connection = F.when(F.isnotnull("opened"), F.col("running"))
    connection_assignments = F.array(
        F.struct(
            F.coalesce("opened", "running").alias("connection"),
            F.lit(True).alias("member"),
        ),
        F.struct(previous_connection.alias("connection"), F.lit(False).alias("member")),
    )
    is_member = F.col("member")
    received_at = F.col("received_at")
    last_frame_at = F.max(F.when(is_member, received_at))
    next_welcome_at = F.min(F.when(~is_member, received_at))
    return (
        tagged_headers.select("*", F.inline(connection_assignments))
        .filter(F.isnotnull("connection"))
        .select("*", "connection.*")
        .groupBy("collector_id", "welcome_frame_id", "connection_id", "connected_at")
        .agg(
            last_frame_at.alias("last_frame_at"),
            F.count_if(is_member).alias("frames"),
            F.bool_or("asks_to_reconnect").alias("reconnect_requested"),
            micros_between(last_frame_at, next_welcome_at).alias("silence_micros"),
        )
    )


def connection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collector's socket connections, distinguishing requested reconnects from drops."""
    return rebuild_connections(read_frames(spark, data_dir))

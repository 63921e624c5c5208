"""Repair, rollup and data movement jobs for the stored tables. None of them modifies its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import (
    DAY,
    HOUR,
    minutes_between,
    period_start,
    utc_date,
    utc_timestamp_literal,
)
from chattide.operators.joins import lookup, union_by_name
from chattide.operators.ordered import as_of_join
from chattide.operators.rates import GRAINS, RATE_KEY, Grain, compute_channel_rates
from chattide.sinks.folders import publish
from chattide.sinks.tables import Table
from chattide.sources.events import encode_event, extract_event_fields
from chattide.sources.tables import read_messages, read_sessions, read_table, read_texts
from chattide.topics import JsonLinesTopic
from chattide.workspace import materialize, resolve_output_folder

_ROLLUP_KEY = ("channel_id", "period_start")
_ROLLUP_SCHEMA = (
    "channel_id string, period_start timestamp, message_count bigint, active_minutes bigint, "
    "peak_count bigint, peak_minute timestamp"
)


def compute_missing_rates(
    messages: DataFrame, rates: DataFrame, grain: Grain
) -> DataFrame:
    """Compute rates for the channel windows that have messages but are missing from `rates`."""
    computed_rates = compute_channel_rates(messages, grain, ["ingested_at", "event_id"])
    return computed_rates.join(rates, list(RATE_KEY), "left_anti")


def rate_table_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both rate tables backfilled from the message log, and return the inserted rows."""
    folder = resolve_output_folder(spark, output_dir, "backfill")
    messages = read_messages(spark, data_dir)
    inserted = []
    for grain in GRAINS:
        stored_rates = read_table(spark, data_dir, grain.table)
        missing_rates = materialize(
            compute_missing_rates(messages, stored_rates, grain)
        )
        publish(union_by_name(stored_rates, missing_rates), folder, grain.table)
        inserted.append(
            missing_rates.withColumn("window_seconds", F.lit(grain.seconds))
        )
    return union_by_name(*inserted).select(
        "window_seconds",
        *RATE_KEY,
        "end_window",
        "channel_name",
        "stream_id",
        "message_count",
    )


def assign_active_sessions(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Assign each message its channel's latest session as of its event time, if still active.

    Adds `stream_minute`. Both it and `stream_id` are null if there is no such session.
    """
    session_history = sessions.drop("channel_name")
    order_by = ["started_at", "stream_id"]
    matched = as_of_join(
        messages, session_history, ["channel_id"], "event_time", order_by
    )
    active_session = F.expr(
        "if(match.ended_at IS NULL OR match.ended_at > event_time, match, NULL)"
    )
    return matched.withColumns(
        {
            "stream_id": active_session["stream_id"],
            "stream_minute": minutes_between(
                active_session["started_at"], "event_time"
            ),
        }
    ).drop("match")


def message_restamp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the message log with missing session IDs backfilled, and return the repaired rows."""
    folder = resolve_output_folder(spark, output_dir, "restamp")
    messages = read_messages(spark, data_dir)
    has_session = F.isnotnull("stream_id")
    backfilled = materialize(
        assign_active_sessions(
            messages.filter(~has_session), read_sessions(spark, data_dir)
        )
    )
    all_messages = union_by_name(
        messages.filter(has_session), backfilled.drop("stream_minute")
    )
    publish(all_messages, folder, schemas.MESSAGES)
    repaired = backfilled.filter(has_session)
    return repaired.select(
        "event_id", "channel_id", "event_time", "stream_id", "stream_minute"
    )


def close_stale_sessions(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Close and return the open sessions that are followed by a later one in the same channel.

    Each ends at its last message up to the next session's start, or at its own start if it has none.
    """
    with_next_session = as_of_join(
        sessions.filter(F.isnull("ended_at")).select(
            "stream_id", "channel_id", "started_at"
        ),
        sessions.select("channel_id", F.col("started_at").alias("next_started_at")),
        ["channel_id"],
        "started_at",
        ["next_started_at"],
        strict=True,
        ahead=True,
    )
    columns = ["stream_id", "channel_id", "started_at", "match.next_started_at"]
    stale_sessions = materialize(
        with_next_session.filter(F.isnotnull("match")).select(*columns)
    )
    last_messages = (
        lookup(
            messages.select("stream_id", "event_time"), stale_sessions, ["stream_id"]
        )
        .filter("event_time BETWEEN started_at AND next_started_at")
        .groupBy("stream_id")
        .agg(F.max("event_time").alias("ended_at"))
    )
    closed_sessions = stale_sessions.join(last_messages, "stream_id", "left")
    return closed_sessions.withColumn("ended_at", F.coalesce("ended_at", "started_at"))


def stale_session_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close sessions whose end polling missed, write the full table, and return the repairs."""
    folder = resolve_output_folder(spark, output_dir, "session-repair")
    sessions = read_sessions(spark, data_dir)
    repairs = materialize(
        close_stale_sessions(sessions, read_messages(spark, data_dir))
    )
    updated_sessions = (
        sessions.join(
            repairs.selectExpr("stream_id", "ended_at AS found"), "stream_id", "left"
        )
        .withColumn("ended_at", F.coalesce("ended_at", "found"))
        .drop("found")
    )
    publish(updated_sessions, folder, schemas.SESSIONS)
    return repairs


def roll_up(periods: DataFrame, seconds: int) -> DataFrame:
    """Aggregate per-channel periods to a coarser grain, keeping the earliest peak on ties."""
    peak = F.min(F.struct(-F.col("peak_count"), "peak_minute"))
    return periods.groupBy(
        "channel_id", period_start("period_start", seconds).alias("period_start")
    ).agg(
        F.sum("message_count").alias("message_count"),
        F.sum("active_minutes").alias("active_minutes"),
        F.max("peak_count").alias("peak_count"),
        peak["peak_minute"].alias("peak_minute"),
    )


def rate_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the per-minute rates into hourly and daily tables for long-range dashboards.

    Each run upserts by channel and period, leaving other rows unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "rollup")
    periods = read_table(spark, data_dir, schemas.MINUTE_RATES).selectExpr(
        "channel_id",
        "start_window AS period_start",
        "message_count",
        "1L AS active_minutes",
        "message_count AS peak_count",
        "start_window AS peak_minute",
    )
    rollups = []
    for grain, seconds in (("hour", HOUR), ("day", DAY)):
        table = Table(
            spark, f"{folder}/messages_per_{grain}", _ROLLUP_SCHEMA, _ROLLUP_KEY
        )
        table.write(roll_up(periods, seconds))
        periods = table.read()
        rollups.append(periods.select(F.lit(grain).alias("grain"), "*"))
    return union_by_name(*rollups)


def archive_messages(messages: DataFrame, cutoff_date: str, folder: str) -> DataFrame:
    """Write messages before the UTC cutoff date to `archive` and the rest to a new live log.

    Returns the written rows with their `event_date` and `tier`.
    """
    is_before_cutoff = F.col("event_time") < utc_timestamp_literal(cutoff_date)
    event_date = utc_date("event_time")
    old_messages = messages.filter(is_before_cutoff).withColumn(
        "event_date", event_date
    )
    archived_messages = publish(
        old_messages, folder, "archive", partition_by=["event_date"]
    )
    live_messages = publish(
        messages.filter(~is_before_cutoff), folder, schemas.MESSAGES
    )
    return union_by_name(
        archived_messages.withColumn("tier", F.lit("archive")),
        live_messages.withColumns({"event_date": event_date, "tier": F.lit("live")}),
    )


def message_log_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: str = "2025-03-08",
) -> DataFrame:
    """Archive old messages into date partitions, and return a manifest by date and tier."""
    folder = resolve_output_folder(spark, output_dir, "archive")
    written = archive_messages(read_messages(spark, data_dir), cutoff_date, folder)
    return written.groupBy("event_date", "tier").agg(
        F.count("*").alias("messages"),
        F.count_distinct("channel_id").alias("channels"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def to_topic_records(messages: DataFrame) -> DataFrame:
    """Convert logged messages to topic records, using the ingestion time as the append time."""
    events = messages.withColumnsRenamed(
        {"text_message": "text", "event_time": "timestamp"}
    )
    return events.select(
        F.xxhash64("event_id").alias("record_offset"),
        F.lit(0).cast("long").alias("topic_partition"),
        F.col("ingested_at").alias("appended_at"),
        encode_event().alias("record_value"),
    )


def log_replay_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the message log to a topic for a new consumer, and return the decoded records.

    Reruns into the same folder publish only the messages that are not yet in the topic.
    """
    topic = JsonLinesTopic(
        spark, f"{resolve_output_folder(spark, output_dir, 'replay')}/topic"
    )
    messages = read_texts(spark, data_dir)
    unpublished = messages.join(
        extract_event_fields(topic.read()), "event_id", "left_anti"
    )
    topic.publish(to_topic_records(unpublished), topic.next_batch_id())
    return extract_event_fields(topic.read())

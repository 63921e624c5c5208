"""Queries for dashboard panels and pickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.text import contains_phrase
from chattide.functions.times import seconds_between
from chattide.operators.joins import lookup
from chattide.operators.live import with_session_minute
from chattide.sinks.folders import publish
from chattide.sizes import is_small
from chattide.sources.tables import read_messages, read_sessions, read_table
from chattide.workspace import materialize, resolve_output_folder

DEFAULT_CHANNEL = "Zorvanteli"
DEFAULT_PHRASE = "clips.example"
FEED_ROWS = 25
PICKER_ROWS = 50

_MAX_PUSHDOWN_IDS = 1_000


def filter_sessions_by_channel_name(
    sessions: DataFrame, channel_name: str
) -> DataFrame:
    """Return sessions whose channel name exactly matches `channel_name`."""
    return sessions.filter(F.col("channel_name") == channel_name)


def activity_by_minute(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count messages per session and minute since session start, ordered by minute."""
    sessions = sessions.select("stream_id", "channel_name", "started_at")
    return (
        with_session_minute(messages.select("stream_id", "event_time"), sessions)
        .groupBy("stream_id", "channel_name", "started_at", "stream_minute")
        .agg(F.count("*").alias("message_count"))
        .selectExpr(
            "channel_name", "started_at AS start_time", "stream_minute", "message_count"
        )
        .orderBy("stream_minute", "start_time")
    )


def channel_activity(
    messages: DataFrame, sessions: DataFrame, channel_name: str
) -> DataFrame:
    """Compute `activity_by_minute` for the sessions matching `channel_name`."""
    channel_sessions = filter_sessions_by_channel_name(sessions, channel_name)
    if not is_small(channel_sessions):
        # Spark cannot estimate the filter's selectivity. Materializing the sessions avoids
        # shuffling the log, and pushing down a short id list lets the scan skip most row groups.
        channel_sessions = materialize(channel_sessions)
        stream_ids = [
            row["stream_id"] for row in channel_sessions.take(_MAX_PUSHDOWN_IDS + 1)
        ]
        if len(stream_ids) <= _MAX_PUSHDOWN_IDS:
            messages = messages.filter(F.col("stream_id").isin(stream_ids))
    return activity_by_minute(messages, channel_sessions)


def session_activity(
    spark: SparkSession, data_dir: str, channel_name: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Count messages per minute since session start for every session of one channel."""
    messages = read_messages(spark, data_dir)
    sessions = read_sessions(spark, data_dir)
    return channel_activity(messages, sessions, channel_name)


def activity_panel(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count messages and distinct chatters per session and minute since session start."""
    messages = messages.select("stream_id", "event_time", "user_id")
    return (
        with_session_minute(messages, sessions.drop("ended_at"))
        .withColumnRenamed("started_at", "start_time")
        .groupBy(
            "stream_id", "stream_minute", "channel_id", "channel_name", "start_time"
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_id").alias("chatters"),
        )
    )


def session_activity_all_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute the session-minute panel of every channel as a table for dashboards to read."""
    panel = activity_panel(
        read_messages(spark, data_dir), read_sessions(spark, data_dir)
    )
    return publish(
        panel, resolve_output_folder(spark, output_dir, "panel"), "session_activity"
    )


def rate_series(rates: DataFrame) -> DataFrame:
    """Convert a rate table to long format, ordered by time, with one series per channel name."""
    series = rates.selectExpr(
        "message_count AS value",
        "start_window AS time",
        "channel_name AS metric",
        "channel_id",
    )
    # The secondary sort key lets Spark split a skewed timestamp across several tasks.
    return series.orderBy("time", "channel_id").drop("channel_id")


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 1-minute message rate as a time series."""
    return rate_series(read_table(spark, data_dir, schemas.MINUTE_RATES))


def five_second_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 5-second message rate as a time series."""
    return rate_series(read_table(spark, data_dir, schemas.FIVE_SECOND_RATES))


def newest(messages: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` messages, newest first, breaking ties by ascending `event_id`."""
    latest = messages.orderBy(F.desc("event_time"), "event_id").limit(limit)
    return latest.select(
        "channel_name", "username", "text_message", "event_time", "ingested_at"
    )


def latest_messages(
    spark: SparkSession, data_dir: str, limit: int = FEED_ROWS
) -> DataFrame:
    """Return the latest messages across all channels."""
    return newest(read_messages(spark, data_dir), limit)


def total_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the message log."""
    return read_messages(spark, data_dir).groupBy().count()


def list_channel_names(sessions: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` distinct channel names in code point order, with nulls last."""
    names = sessions.select("channel_name").distinct()
    return names.orderBy(F.asc_nulls_last("channel_name")).limit(limit)


def channel_options(
    spark: SparkSession, data_dir: str, limit: int = PICKER_ROWS
) -> DataFrame:
    """Return the first `limit` channel names that have a session, for the channel picker."""
    return list_channel_names(read_sessions(spark, data_dir), limit)


def list_session_start_times(sessions: DataFrame, channel_name: str) -> DataFrame:
    """Return the start time of each session matching `channel_name`."""
    return filter_sessions_by_channel_name(sessions, channel_name).select("started_at")


def session_start_options(
    spark: SparkSession, data_dir: str, channel_name: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Return one channel's session start times, for the session picker."""
    return list_session_start_times(read_sessions(spark, data_dir), channel_name)


def find_phrase(messages: DataFrame, sessions: DataFrame, phrase: str) -> DataFrame:
    """Find messages containing `phrase`, with the seconds since session start where known."""
    columns = [
        "event_id",
        "channel_id",
        "stream_id",
        "username",
        "text_message",
        "event_time",
    ]
    matches = messages.filter(contains_phrase(F.col("text_message"), phrase)).select(
        *columns
    )
    session_starts = sessions.select("stream_id", "started_at")
    if not is_small(session_starts):
        # A large lookup takes two passes, so materialize to run the text search only once.
        matches = materialize(matches)
    joined = lookup(matches, session_starts, ["stream_id"], "left")
    offset_seconds = seconds_between("started_at", "event_time")
    return joined.select(*columns, offset_seconds.alias("stream_second"))


def message_search(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Find every logged message that contains a phrase, so a moderator can jump to it."""
    return find_phrase(
        read_messages(spark, data_dir), read_sessions(spark, data_dir), phrase
    )

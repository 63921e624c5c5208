"""Session state and polling health reports derived from the live-status polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import micros_between
from chattide.operators.joins import lookup
from chattide.operators.live import (
    POLL_ORDER,
    live_changes,
    to_session_events,
    session_updates,
    with_live_session,
    with_previous_session,
)
from chattide.operators.ordered import following, with_window_measures
from chattide.operators.ranges import count_distinct_in_ranges
from chattide.operators.ranking import first_per_key, last_per_key
from chattide.sources.frames import parse_chat
from chattide.sources.responses import observe_channels, with_entries
from chattide.sources.tables import read_frames, read_polls
from chattide.workspace import materialize, materialize_if_large

_SESSION_KEY = ["channel_id", "stream_id"]


def poll_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per successful poll and channel, including offline channels."""
    return observe_channels(read_polls(spark, data_dir))


def find_live_channels(polls: DataFrame) -> DataFrame:
    """Return the channels that are live in their latest successful poll."""
    latest_observations = last_per_key(
        observe_channels(polls), ["channel_id"], POLL_ORDER
    )
    live_channels = latest_observations.filter(F.isnotnull("stream_id"))
    return live_channels.select(
        *_SESSION_KEY, "channel_name", "started_at", "polled_at"
    )


def current_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that are currently live."""
    return find_live_channels(read_polls(spark, data_dir))


def _get_observed_session_ids(polls: DataFrame) -> DataFrame:
    return materialize_if_large(
        observe_channels(polls).select(*_SESSION_KEY, *POLL_ORDER)
    )


def list_transitions(polls: DataFrame) -> DataFrame:
    """Return an 'open' or 'close' row each time a session appears or disappears between polls."""
    transitions = to_session_events(live_changes(_get_observed_session_ids(polls)))
    return transitions.select(
        "channel_id", "poll_id", "change", "stream_id", "polled_at"
    )


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session start and end detected between consecutive polls."""
    return list_transitions(read_polls(spark, data_dir))


def sessions_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sessions table from the polls alone, to audit or replace the stored table."""
    observations = materialize_if_large(observe_channels(read_polls(spark, data_dir)))
    return session_updates(live_changes(observations))


def find_flaps(polls: DataFrame) -> DataFrame:
    """Return the sessions that were observed live again after they were first closed."""
    observations = materialize(with_previous_session(_get_observed_session_ids(polls)))
    sort_key = F.struct(*POLL_ORDER)
    session_changed = F.expr("NOT stream_id <=> previous_id")
    first_close_events = (
        observations.filter(session_changed & F.isnotnull("previous_id"))
        .groupBy("channel_id", F.col("previous_id").alias("stream_id"))
        .agg(F.min(sort_key).alias("closing"))
    )
    return (
        lookup(observations, first_close_events, _SESSION_KEY)
        .filter(sort_key > F.col("closing"))
        .groupBy(*_SESSION_KEY)
        .agg(
            (1 + F.count_if(session_changed)).alias("runs"),
            F.min("closing.polled_at").alias("first_closed_at"),
            F.max("polled_at").alias("last_live_at"),
            F.count("*").alias("later_polls"),
        )
    )


def session_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions that closed and then reappeared, so their recorded end is too early."""
    return find_flaps(read_polls(spark, data_dir))


def find_outages(polls: DataFrame) -> DataFrame:
    """Find each collector's runs of consecutive failed polls, grouped by next successful poll."""
    outcomes = with_entries(polls).select(
        "collector_id",
        *POLL_ORDER,
        F.isnotnull("entries").alias("good"),
        F.isnull("http_status").alias("timed_out"),
    )
    sort_key = F.struct(*POLL_ORDER)
    next_success = following(F.when(F.col("good"), sort_key))
    deduplicated = materialize_if_large(outcomes.distinct())
    ordered = with_window_measures(
        deduplicated, ["collector_id"], POLL_ORDER, recovery=next_success
    )
    return (
        ordered.filter(~F.col("good"))
        .groupBy("collector_id", "recovery")
        .agg(
            F.min(sort_key)["poll_id"].alias("first_poll_id"),
            F.min("polled_at").alias("failed_from"),
            F.count("*").alias("failed_polls"),
            F.count_if("timed_out").alias("timeouts"),
        )
        .withColumn("recovered_at", F.col("recovery.polled_at"))
        .drop("recovery")
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods when a collector's polls kept failing, leaving its live state stale."""
    return find_outages(read_polls(spark, data_dir))


def measure_detection_lag(polls: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute the detection lag and missed message count per session.

    Sessions that were already live when their channel was first observed are excluded.
    """
    observations = observe_channels(polls).drop("channel_name")
    first_seen = materialize(first_per_key(observations, _SESSION_KEY, POLL_ORDER))
    already_live = first_per_key(first_seen, ["channel_id"], POLL_ORDER).select(
        *_SESSION_KEY
    )
    new_sessions = materialize(
        first_seen.filter(F.isnotnull("stream_id"))
        .join(already_live, _SESSION_KEY, "left_anti")
        .select(*_SESSION_KEY, "started_at", F.col("polled_at").alias("first_seen_at"))
    )
    lag_intervals = new_sessions.withColumnsRenamed(
        {"started_at": "begin", "first_seen_at": "end"}
    )
    missed_counts = count_distinct_in_ranges(
        parse_chat(frames), lag_intervals, "channel_id", "event_id", "received_at"
    )
    return new_sessions.join(missed_counts, _SESSION_KEY, "left").select(
        *new_sessions.columns,
        micros_between("started_at", "first_seen_at").alias("lag_micros"),
        F.zeroifnull("distinct_values").alias("missed_messages"),
    )


def session_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new session's detection lag and how many messages arrived before detection."""
    return measure_detection_lag(
        read_polls(spark, data_dir), read_frames(spark, data_dir)
    )


def compute_session_engagement(polls: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute each observed session's mean viewer count and messages received while live."""
    observations = materialize(
        observe_channels(polls, viewers=True).select(
            *_SESSION_KEY, *POLL_ORDER, "viewer_count"
        )
    )
    viewer_stats = (
        observations.filter(F.isnotnull("stream_id"))
        .groupBy(*_SESSION_KEY)
        .agg(F.count("*").alias("polls"), F.avg("viewer_count").alias("mean_viewers"))
    )
    chat = parse_chat(frames).select("channel_id", "event_id", "received_at").distinct()
    message_counts = (
        with_live_session(materialize(chat), observations, "received_at")
        .groupBy(*_SESSION_KEY)
        .agg(F.count_distinct("event_id").alias("messages"))
    )
    return (
        viewer_stats.join(message_counts, _SESSION_KEY, "left")
        .withColumn("messages", F.zeroifnull("messages"))
        .withColumn("messages_per_viewer", F.try_divide("messages", "mean_viewers"))
    )


def chat_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the engagement of live sessions by their messages per viewer."""
    return compute_session_engagement(
        read_polls(spark, data_dir), read_frames(spark, data_dir)
    )

"""Derive broadcast sessions from live-status polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.functions.times import minutes_between
from chattide.operators.joins import anti_join_history, lookup
from chattide.operators.ordered import as_of_join, previous, with_window_measures
from chattide.operators.ranking import last_per_key

POLL_ORDER = ("polled_at", "poll_id")


def with_previous_session(observations: DataFrame) -> DataFrame:
    """Add `previous_id`, the session id from the channel's previous observation, or null if none."""
    prev_session = previous(F.struct("stream_id"))
    lagged = with_window_measures(
        observations, ["channel_id"], POLL_ORDER, previous_id=prev_session
    )
    return lagged.withColumn("previous_id", F.col("previous_id.stream_id"))


def live_changes(observations: DataFrame) -> DataFrame:
    """Return the observations where a channel's session id changed. Channels start offline."""
    return with_previous_session(observations).filter("NOT stream_id <=> previous_id")


def to_session_events(changes: DataFrame) -> DataFrame:
    """Split each change into an 'open' event for the new session and a 'close' for the previous."""
    events = F.array(
        F.struct(F.lit("open").alias("change"), F.col("stream_id")),
        F.struct(
            F.lit("close").alias("change"), F.col("previous_id").alias("stream_id")
        ),
    )
    passthrough_cols = [
        name for name in changes.columns if name not in ("stream_id", "previous_id")
    ]
    return changes.select(*passthrough_cols, F.inline(events)).filter(
        F.col("stream_id").isNotNull()
    )


def session_updates(changes: DataFrame) -> DataFrame:
    """Build one row per session in `changes` from its first open and first close events.

    If a session has only close events in `changes`, only `ended_at` is meaningful.
    """
    is_open_event = F.col("change") == "open"
    open_event = F.struct(*POLL_ORDER, "channel_id", "channel_name", "started_at")
    return (
        to_session_events(changes)
        .groupBy("stream_id")
        .agg(
            F.min(F.when(is_open_event, open_event)).alias("first"),
            F.min(F.when(~is_open_event, F.col("polled_at"))).alias("ended_at"),
        )
        .select(
            "stream_id",
            "first.channel_id",
            "first.channel_name",
            "first.started_at",
            "ended_at",
        )
    )


def with_live_session(
    rows: DataFrame, observations: DataFrame, time_col: str
) -> DataFrame:
    """Add `stream_id` from the channel's latest poll as of `time_col`, or null if offline.

    `observations` only needs to contain the status changes.
    """
    history = observations.select("channel_id", *POLL_ORDER, "stream_id")
    matched = as_of_join(rows, history, ["channel_id"], time_col, POLL_ORDER)
    return matched.select(*rows.columns, "match.stream_id")


def history_between(
    observations: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    """Return the observations needed for as-of joins from `start_time` to `end_time`."""
    before_range = observations.filter(F.col("polled_at") < start_time)
    in_range = observations.filter(F.col("polled_at").between(start_time, end_time))
    return in_range.unionByName(last_per_key(before_range, ["channel_id"], POLL_ORDER))


def find_unknown_sessions(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the distinct session ids in `rows` that are missing from `sessions`."""
    referenced_ids = rows.select("stream_id").dropna().distinct()
    return anti_join_history(referenced_ids, sessions, ["stream_id"])


def nullify_unknown_sessions(rows: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """Set `stream_id` to null where it is in `unknown_ids`, keeping all rows.

    Unknown ids are rare, so unlike the sessions table they can nearly always be broadcast.
    """
    flagged = lookup(
        rows, unknown_ids.withColumn("_unknown", F.lit(True)), ["stream_id"], "left"
    )
    valid_stream_id = F.when(F.isnull("_unknown"), F.col("stream_id"))
    return flagged.withColumn("stream_id", valid_stream_id).select(*rows.columns)


def with_session_minute(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join messages to their session and add `stream_minute`, the minutes since it started.

    Messages without a known session are dropped. The end time is ignored, because a session
    missed by a single poll is recorded as ended even though its chat continues.
    """
    joined = lookup(messages, sessions, ["stream_id"])
    return joined.withColumn(
        "stream_minute", minutes_between("started_at", "event_time")
    )

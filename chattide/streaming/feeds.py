"""Incrementally updated tables for panels that would otherwise need to scan the message log.

These queries accept arbitrarily late events, so their deduplication state never expires.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide.functions.times import MINUTE, add_seconds
from chattide.operators.joins import union_by_name, sum_by_key
from chattide.operators.key_index import (
    first_per_new_key,
    detect_new_keys,
    with_new_keys,
)
from chattide.operators.live import with_session_minute
from chattide.operators.ordered import get_time_bounds
from chattide.operators.ranking import top_n_per_key
from chattide.sinks.tables import Table
from chattide.sources.events import get_arrival_order_columns, parse_events
from chattide.sources.tables import (
    read_messages,
    read_sessions,
    stream_messages,
    stream_topic,
)
from chattide.streaming.runner import await_query, start_foreach_batch
from chattide.workspace import cached, resolve_output_folder

FEED_LENGTH = 25

_SESSION_MINUTE_KEY = ["stream_id", "stream_minute"]


def _start_first_event_query(
    records: DataFrame,
    details: Sequence[str],
    new_keys: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    follow: bool,
) -> StreamingQuery:
    """Start a query that passes the first event for each key in `new_keys` to `batch_handler`."""

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return first_per_new_key(
            batch_df, new_keys.columns, get_arrival_order_columns(records)
        )

    stream = with_new_keys(parse_events(records, details).drop("timestamp"), new_keys)
    return start_foreach_batch(
        stream, batch_handler, checkpoint, follow, prepare=deduplicate
    )


def _new_event_ids(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    return detect_new_keys(parse_events(records, details=()).select("event_id"), known)


def announcements_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of each chatter's first message per channel."""
    schema = (
        "channel_id string, user_id string, event_id string, username string, text string, "
        "event_time timestamp"
    )
    return Table(spark, f"{folder}/first_time_chatters", schema)


def start_announcements(
    records: DataFrame, log_stream: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Emit one announcement for each (channel, chatter) pair not already in the message log."""
    table = announcements_table(records.sparkSession, folder)
    chatters = (
        parse_events(records, ["user_id"]).select("channel_id", "user_id").dropna()
    )
    details = ["user_id", "username", "text"]
    new_chatters = detect_new_keys(chatters, known=log_stream)
    return _start_first_event_query(
        records, details, new_chatters, table.write, table.checkpoint, follow
    )


def stream_first_time_chatters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each chatter's first ever message in a channel as it arrives."""
    folder = resolve_output_folder(spark, output_dir, "announcements")
    log_stream = stream_messages(spark, data_dir)
    await_query(start_announcements(stream_topic(spark, data_dir), log_stream, folder))
    return announcements_table(spark, folder).read()


def feed_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of each channel's latest messages, with their rank in `place`."""
    schema = (
        "channel_id string, place int, event_id string, username string, text_message string, "
        "event_time timestamp"
    )
    return Table(spark, f"{folder}/latest_messages", schema, ["channel_id", "place"])


def start_feed(records: DataFrame, folder: str, follow: bool = False) -> StreamingQuery:
    """Maintain each channel's latest messages, rewriting only the channels present in a batch."""
    feed = feed_table(records.sparkSession, folder)

    def update_feed(new_events: DataFrame, batch_id: int) -> None:
        affected_channels = new_events.select("channel_id").distinct()
        existing = (
            feed.read(before=batch_id)
            .join(affected_channels, "channel_id", "left_semi")
            .drop("place")
        )
        candidates = union_by_name(
            existing, new_events.withColumnRenamed("text", "text_message")
        )
        latest_first = [F.desc("event_time"), "event_id"]
        feed.write(
            top_n_per_key(candidates, ["channel_id"], latest_first, FEED_LENGTH),
            batch_id,
        )

    details = ["username", "text"]
    new_ids = _new_event_ids(records)
    return _start_first_event_query(
        records, details, new_ids, update_feed, feed.checkpoint, follow
    )


def stream_latest_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of each channel's 25 latest messages."""
    folder = resolve_output_folder(spark, output_dir, "feed")
    await_query(start_feed(stream_topic(spark, data_dir), folder))
    return feed_table(spark, folder).read()


def live_panel_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of counts for session minutes with new messages since the log snapshot."""
    schema = "stream_id string, stream_minute bigint, new_messages bigint, message_count bigint"
    return Table(spark, f"{folder}/live_session_activity", schema, _SESSION_MINUTE_KEY)


def start_live_panel(
    records: DataFrame,
    log_snapshot: DataFrame,
    log_stream: DataFrame,
    load_sessions: Callable[[], DataFrame],
    folder: str,
    follow: bool = False,
) -> StreamingQuery:
    """Count messages missing from the static `log_snapshot` and add them to the snapshot's counts.

    `log_stream` is the same snapshot as a stream, read once to seed the known event ids.
    """
    panel = live_panel_table(records.sparkSession, folder)

    def update_panel(new_events: DataFrame, batch_id: int) -> None:
        increments = (
            with_session_minute(
                new_events, load_sessions().select("stream_id", "started_at")
            )
            .groupBy(*_SESSION_MINUTE_KEY, "started_at")
            .agg(F.count("*").alias("gained"))
        )
        with cached(increments):
            if increments.count():
                panel.write(
                    _compute_updated_totals(
                        increments, panel.read(before=batch_id), log_snapshot
                    ),
                    batch_id,
                )

    new_ids = _new_event_ids(records, known=log_stream)
    return _start_first_event_query(
        records, ["stream_id"], new_ids, update_panel, panel.checkpoint, follow
    )


def _compute_updated_totals(
    increments: DataFrame, panel: DataFrame, log_snapshot: DataFrame
) -> DataFrame:
    minute_start = add_seconds("started_at", F.col("stream_minute") * MINUTE)
    min_time, max_time = get_time_bounds(
        increments.select(minute_start.alias("time")), "time"
    )
    messages_in_range = log_snapshot.filter(
        F.col("event_time").between(min_time, add_seconds(max_time, MINUTE))
    )
    affected_sessions = increments.select("stream_id", "started_at").distinct()
    logged_messages = with_session_minute(
        messages_in_range.select("stream_id", "event_time"), affected_sessions
    )
    existing_counts = panel.join(affected_sessions, "stream_id", "left_semi")
    totals = sum_by_key(
        _SESSION_MINUTE_KEY,
        increments.drop("started_at"),
        existing_counts.selectExpr(*_SESSION_MINUTE_KEY, "new_messages AS earlier"),
        logged_messages.selectExpr(*_SESSION_MINUTE_KEY, "1 AS logged"),
    )
    return totals.filter("gained > 0").selectExpr(
        *_SESSION_MINUTE_KEY,
        "earlier + gained AS new_messages",
        "logged + earlier + gained AS message_count",
    )


def stream_session_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the messages-per-session-minute panel from the topic."""
    folder = resolve_output_folder(spark, output_dir, "live-panel")
    records = stream_topic(spark, data_dir)
    log_sources = read_messages(spark, data_dir), stream_messages(spark, data_dir)
    await_query(
        start_live_panel(
            records, *log_sources, lambda: read_sessions(spark, data_dir), folder
        )
    )
    return live_panel_table(spark, folder).read()

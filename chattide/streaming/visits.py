"""Sessionize messages into visits per channel and user, splitting on gaps over five minutes.

Spark's session windows emit a visit only after it closes, and they drop late events. This module
stores open visits in the table and merges each micro-batch into the affected visits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide.functions.times import MINUTE, add_seconds
from chattide.operators.joins import union_by_name
from chattide.operators.merge import compute_changeset
from chattide.operators.ordered import bucket_activity, get_time_bounds, with_run_start
from chattide.sinks.tables import Table
from chattide.sources.events import parse_events
from chattide.sources.tables import stream_topic
from chattide.streaming.runner import await_query, start_foreach_batch
from chattide.workspace import resolve_output_folder

GAP_SECONDS = 5 * MINUTE

_CHANNEL_USER_KEY = ["channel_id", "user_id"]
_VISIT_KEY = [*_CHANNEL_USER_KEY, "visit_start"]
_VISIT_SCHEMA = (
    "channel_id string, user_id string, visit_start timestamp, visit_end timestamp, "
    "message_count bigint, withdrawn boolean"
)


def extend_visits(visits: DataFrame, buckets: DataFrame) -> DataFrame:
    """Merge new activity buckets into visits. A bucket may also combine two visits into one."""
    visit_buckets = visits.withColumnsRenamed(
        {
            "visit_start": "first_time",
            "visit_end": "last_time",
            "message_count": "row_count",
        }
    )
    return (
        with_run_start(
            union_by_name(visit_buckets, buckets), _CHANNEL_USER_KEY, GAP_SECONDS
        )
        .groupBy(*_CHANNEL_USER_KEY, F.col("run_start").alias("visit_start"))
        .agg(
            F.max("last_time").alias("visit_end"),
            F.sum("row_count").alias("message_count"),
        )
    )


def visits_table(spark: SparkSession, folder: str) -> Table:
    """Return the visits table, which includes open visits."""
    return Table(spark, f"{folder}/chatter_visits", _VISIT_SCHEMA, _VISIT_KEY)


def start_visits(
    records: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Start a streaming query that updates the visits table. Events may arrive in any order."""
    visits = visits_table(records.sparkSession, folder)

    def bucket_events(events: DataFrame) -> DataFrame:
        return bucket_activity(events, _CHANNEL_USER_KEY, "event_time", GAP_SECONDS)

    def upsert_visits(buckets: DataFrame, batch_id: int) -> None:
        min_time, _ = get_time_bounds(buckets, "first_time")
        recent_visits = visits.read(
            batch_id, F.col("visit_end") >= add_seconds(min_time, -GAP_SECONDS)
        )
        existing = recent_visits.drop("withdrawn").join(
            buckets, _CHANNEL_USER_KEY, "left_semi"
        )
        visits.write(
            compute_changeset(existing, extend_visits(existing, buckets), _VISIT_KEY),
            batch_id,
        )

    events = parse_events(records, ["user_id"]).filter(F.isnotnull("user_id"))
    return start_foreach_batch(
        events, upsert_visits, visits.checkpoint, follow, prepare=bucket_events
    )


def stream_chatter_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the message stream into visits per channel and user."""
    folder = resolve_output_folder(spark, output_dir, "visits")
    await_query(start_visits(stream_topic(spark, data_dir), folder))
    return visits_table(spark, folder).read().drop("withdrawn")

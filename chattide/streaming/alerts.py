"""Message rate alerts. Separate trigger and sustain thresholds (hysteresis) prevent flapping."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide.functions.times import MINUTE, period_number, add_seconds
from chattide.operators.merge import compute_changeset
from chattide.operators.ordered import get_time_bounds
from chattide.operators.rates import PER_MINUTE, RATE_KEY, count_by_window, with_window
from chattide.sinks.tables import Table
from chattide.sources.events import parse_events
from chattide.sources.tables import stream_topic
from chattide.streaming.runner import await_query, start_foreach_batch
from chattide.workspace import cached, resolve_output_folder

# Messages per minute required to trigger an alert and to keep it active.
ALERT_TRIGGER_THRESHOLD = 10
ALERT_SUSTAIN_THRESHOLD = 5

_MINUTE_SCHEMA = "channel_id string, start_window timestamp, message_count bigint"
_ALERT_KEY = ("channel_id", "alert_start")
_ALERT_SCHEMA = (
    "channel_id string, alert_start timestamp, alert_end timestamp, peak_count bigint, "
    "message_count bigint, withdrawn boolean"
)


def find_alerts(minute_counts: DataFrame) -> DataFrame:
    """Find alerts in runs of consecutive minutes that meet the sustain threshold.

    An alert lasts from the first minute that meets the trigger threshold to the end of the run.
    The input has one row per channel and minute, regardless of message volume.
    """
    count = F.col("message_count")
    channel_window = Window.partitionBy("channel_id").orderBy("start_window")
    run_id = period_number("start_window", MINUTE) - F.row_number().over(channel_window)
    return (
        minute_counts.filter(count >= ALERT_SUSTAIN_THRESHOLD)
        .withColumn("run", run_id)
        .withColumn(
            "raised_run",
            F.max(F.when(count >= ALERT_TRIGGER_THRESHOLD, F.col("run"))).over(
                channel_window
            ),
        )
        .filter("run = raised_run")
        .groupBy("channel_id", "run")
        .agg(
            F.min("start_window").alias("alert_start"),
            add_seconds(F.max("start_window"), MINUTE).alias("alert_end"),
            F.max(count).alias("peak_count"),
            F.sum(count).alias("message_count"),
        )
        .drop("run")
    )


def alerts_table(spark: SparkSession, folder: str) -> Table:
    """Return the alerts table.

    If late events move an alert's start earlier, the row with the old start is marked withdrawn.
    """
    return Table(spark, f"{folder}/rate_alerts", _ALERT_SCHEMA, _ALERT_KEY)


def start_alerts(
    records: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Start a query that emits alerts immediately and extends them as minute counts grow."""
    spark = records.sparkSession
    alerts = alerts_table(spark, folder)
    busy_minutes = Table(spark, f"{folder}/busy_minutes", _MINUTE_SCHEMA, RATE_KEY)

    def update_alerts(updated_counts: DataFrame, batch_id: int) -> None:
        busy_minutes.write(updated_counts, batch_id)
        # Counts only grow, so alerts that ended before the earliest updated minute are final.
        min_updated_minute, _ = get_time_bounds(updated_counts, "start_window")
        is_affected = F.col("alert_end") >= min_updated_minute
        with cached(
            alerts.read(batch_id, is_affected).drop("withdrawn")
        ) as existing_alerts:
            min_alert_start, _ = get_time_bounds(existing_alerts, "alert_start")
            minute_counts = busy_minutes.read(
                where=F.col("start_window")
                >= F.least(min_updated_minute, min_alert_start)
            )
            alerts.write(
                compute_changeset(
                    existing_alerts,
                    find_alerts(minute_counts).filter(is_affected),
                    _ALERT_KEY,
                ),
                batch_id,
            )

    events = parse_events(records, details=())
    counts = count_by_window(
        with_window(events, PER_MINUTE), PER_MINUTE, ["channel_id"]
    )
    busy_counts = counts.filter(F.col("message_count") >= ALERT_SUSTAIN_THRESHOLD)
    return start_foreach_batch(busy_counts, update_alerts, alerts.checkpoint, follow)


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Open an alert when a channel's message rate spikes, and close it when the rate drops."""
    folder = resolve_output_folder(spark, output_dir, "alerts")
    await_query(start_alerts(stream_topic(spark, data_dir), folder))
    return alerts_table(spark, folder).read().drop("withdrawn")

"""Additional streaming rate metrics. All use the same watermark delay as the minute rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide.functions.sketches import distinct_sketch
from chattide.functions.times import MINUTE, period_number, period_start, add_seconds
from chattide.operators.merge import sum_of_versions
from chattide.operators.rates import (
    CHAT_GROUP_KEY,
    PER_MINUTE,
    RATE_KEY,
    count_by_window,
    with_window,
)
from chattide.sinks.tables import Table
from chattide.sources.events import LABEL_FIELDS, parse_events
from chattide.sources.replay import PacedReplay
from chattide.sources.tables import read_topic, stream_topic
from chattide.streaming.runner import QueryGroup, await_query, start_foreach_batch
from chattide.workspace import resolve_output_folder

SLIDING_MINUTES = 5
CHANGELOG_STEP_SECONDS = 10 * MINUTE


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by event id within each channel and minute.

    State for an id expires with its window. `dropDuplicates` would shuffle all copies of an event
    to one task, whereas an aggregation combines them map-side first. `current_timestamp` is
    constant within a micro-batch, so an id is new if its min and max `seen_at` are equal.
    """
    return (
        with_window(events.withColumn("seen_at", F.current_timestamp()), PER_MINUTE)
        .groupBy("window", *RATE_KEY, "event_id")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .select(*RATE_KEY)
    )


def deduplicated_rate_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of distinct event counts per channel and minute."""
    schema = "channel_id string, start_window timestamp, message_count bigint"
    return Table(
        spark, f"{folder}/deduplicated_rate", schema, RATE_KEY, sum_of_versions
    )


def start_deduplicated_rate(
    records: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Increment the minute counts by the number of new event ids in each batch."""
    table = deduplicated_rate_table(records.sparkSession, folder)

    def count_per_minute(new_events: DataFrame) -> DataFrame:
        return new_events.groupBy(*RATE_KEY).agg(F.count("*").alias("message_count"))

    new_events = deduplicate_events(parse_events(records, details=()))
    return start_foreach_batch(
        new_events, table.write, table.checkpoint, follow, prepare=count_per_minute
    )


def count_sliding_windows(events: DataFrame) -> DataFrame:
    """Count events per channel in five-minute windows that slide every minute."""
    window_seconds = SLIDING_MINUTES * MINUTE
    windowed = with_window(
        events.select("channel_id", "event_time"), PER_MINUTE, window_seconds
    )
    return count_by_window(windowed, PER_MINUTE, ["channel_id"]).select(
        *RATE_KEY,
        add_seconds("start_window", window_seconds).alias("end_window"),
        "message_count",
        (F.col("message_count") / SLIDING_MINUTES).alias("per_minute"),
    )


def count_active_chatters(events: DataFrame) -> DataFrame:
    """Return the event count and approximate distinct chatter count per channel and minute."""
    approx_chatters = F.hll_sketch_estimate(distinct_sketch("user_id")).alias(
        "chatters"
    )
    counts = count_by_window(
        with_window(events, PER_MINUTE), PER_MINUTE, ["channel_id"], approx_chatters
    )
    return counts.select(*RATE_KEY, "message_count", "chatters")


def build_rate_table(counts: DataFrame, path: str) -> Table:
    """Return a sink table for a stream of running totals, keyed by channel and window."""
    return Table(counts.sparkSession, path, counts.schema, RATE_KEY)


def start_table_writer(
    counts: DataFrame, table: Table, follow: bool = False
) -> StreamingQuery:
    """Write each batch's changed counts to `table`."""
    return start_foreach_batch(counts, table.write, table.checkpoint, follow)


def _run_to_table(counts: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    folder = resolve_output_folder(counts.sparkSession, output_dir, name)
    table = build_rate_table(counts, f"{folder}/{name}")
    await_query(start_table_writer(counts, table))
    return table.read()


def stream_deduplicated_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream minute counts that ignore redeliveries, so the live rate matches the message log."""
    folder = resolve_output_folder(spark, output_dir, "deduplicated_rate")
    await_query(start_deduplicated_rate(stream_topic(spark, data_dir), folder))
    return deduplicated_rate_table(spark, folder).read()


def stream_sliding_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream a five-minute moving average of each channel's message rate, sliding every minute."""
    events = parse_events(stream_topic(spark, data_dir), details=())
    return _run_to_table(count_sliding_windows(events), output_dir, "sliding_rate")


def stream_approx_active_chatters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the approximate number of distinct chatters per channel and minute."""
    events = parse_events(stream_topic(spark, data_dir), ["user_id"])
    return _run_to_table(count_active_chatters(events), output_dir, "active_chatters")


def count_by_arrival_step(events: DataFrame, step_seconds: int) -> DataFrame:
    """Return minute counts per channel, name and session, each with its latest arrival step."""
    step_start = period_start(F.max("appended_at"), step_seconds).alias("step_start")
    counts = count_by_window(
        with_window(events, PER_MINUTE), PER_MINUTE, CHAT_GROUP_KEY, step_start
    )
    return counts.select("step_start", "start_window", *CHAT_GROUP_KEY, "message_count")


def stream_minute_changelog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_seconds: int = CHANGELOG_STEP_SECONDS,
) -> DataFrame:
    """Replay the topic in arrival-time steps and return a changelog of the running totals.

    The watermark advances after each step, so later steps drop events that fall behind it.
    """
    folder = resolve_output_folder(spark, output_dir, "changelog")
    replay = PacedReplay(spark, f"{folder}/topic")
    counts = count_by_arrival_step(
        parse_events(replay.read_stream(), LABEL_FIELDS), step_seconds
    )
    changelog = Table(spark, f"{folder}/minute_changelog", counts.schema)
    records = read_topic(spark, data_dir)
    query = start_table_writer(counts, changelog, follow=True)
    with QueryGroup(query):
        for _ in replay.deliver(records, period_number("appended_at", step_seconds)):
            query.processAllAvailable()
    return changelog.read()

"""Run the consumer on a growing topic and serve tables that external dashboards read directly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import MINUTE, period_number, period_start, add_seconds
from chattide.operators.joins import union_by_name
from chattide.operators.ordered import get_time_bounds
from chattide.operators.rates import GRAINS, PER_FIVE_SECONDS, Grain
from chattide.sinks.served import ServedStore
from chattide.sinks.tables import Table
from chattide.sources.events import filter_valid_events
from chattide.sources.replay import PacedReplay
from chattide.sources.tables import read_table, read_topic
from chattide.streaming.consumer import CONSOLE_INTERVAL, start_consumer, start_decoder
from chattide.streaming.runner import IMMEDIATE_TRIGGER_INTERVAL, QueryGroup
from chattide.workspace import materialize, resolve_output_folder

STEP_SECONDS = 10 * MINUTE

_REPORT_KEY = ["step", "table_name"]
_REPORT_SCHEMA = "step bigint, table_name string, table_rows bigint, messages bigint, newest_time timestamp"


def describe_tables(spark: SparkSession, folder: str, earlier: DataFrame) -> DataFrame:
    """Return counts and the latest timestamp for the message log and both rate tables.

    The tables are read as an external tool would read them. The log's row count comes from Parquet
    footers. Because the log is append-only, timestamps are scanned only in files with messages at
    or after the latest time in the `earlier` reports.
    """
    messages = read_table(spark, folder, schemas.MESSAGES)
    _, previous_max_time = get_time_bounds(
        earlier.filter(F.col("table_name") == schemas.MESSAGES), "newest_time"
    )
    recent_messages = messages.filter(
        previous_max_time.isNull() | (F.col("event_time") >= previous_max_time)
    )
    table_stats = [
        (
            schemas.MESSAGES,
            messages.selectExpr("count(*) AS table_rows", "count(*) AS messages"),
        ),
        (schemas.MESSAGES, recent_messages.selectExpr("max(event_time) AS time")),
    ]
    rate_aggregates = (
        F.count("message_count").alias("table_rows"),
        F.sum("message_count").alias("messages"),
        F.max("start_window").alias("time"),
    )
    for grain in GRAINS:
        table_stats.append(
            (grain.table, read_table(spark, folder, grain.table).agg(*rate_aggregates))
        )
    combined_stats = union_by_name(
        *(df.withColumn("table_name", F.lit(name)) for name, df in table_stats)
    )
    return combined_stats.groupBy("table_name").agg(
        F.sum("table_rows").alias("table_rows"),
        F.zeroifnull(F.sum("messages")).alias("messages"),
        F.max("time").alias("newest_time"),
    )


def count_late_records(events: DataFrame, step_seconds: int) -> DataFrame:
    """Count events whose window closed in an earlier step, per arrival `step` and rate table.

    Spark's own late-row metric is unsuitable because it counts rows after partial aggregation.
    """
    step = period_number("appended_at", step_seconds).alias("step")
    bucket_start = period_start("event_time", PER_FIVE_SECONDS.seconds).alias("cell")
    aggregates = F.count("*").alias("records"), F.max("event_time").alias("newest")
    buckets = materialize(events.groupBy(step, bucket_start).agg(*aggregates))
    preceding_steps = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    previous_max_times = buckets.groupBy("step").agg(
        F.max(F.max("newest")).over(preceding_steps).alias("reached")
    )

    def find_late_buckets(grain: Grain) -> DataFrame:
        window_end = add_seconds(period_start("cell", grain.seconds), grain.seconds)
        is_closed = window_end <= F.col("reached") - F.expr(
            f"INTERVAL {grain.watermark}"
        )
        late_buckets = buckets.join(previous_max_times, "step").filter(is_closed)
        return late_buckets.withColumn("table_name", F.lit(grain.table))

    late_buckets = union_by_name(*map(find_late_buckets, GRAINS))
    return late_buckets.groupBy(*_REPORT_KEY).agg(
        F.sum("records").alias("late_records")
    )


def live_table_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_seconds: int = STEP_SECONDS,
    follow: bool = False,
) -> DataFrame:
    """Replay the topic into serving tables and report their statistics after each step.

    Tables are written to `output_dir` as `<name>.parquet`. All four output queries share one
    decoder, start together and run across all steps, so their state stays loaded. The console sink
    prints each step immediately, or every five seconds if `follow` is set.
    """
    folder = resolve_output_folder(spark, output_dir, "serving")
    store = ServedStore(spark, folder, data_dir)
    replay = PacedReplay(spark, f"{folder}/topic")
    reports = Table(spark, f"{folder}/serving_reports", _REPORT_SCHEMA, _REPORT_KEY)
    records = read_topic(spark, data_dir)
    interval = CONSOLE_INTERVAL if follow else IMMEDIATE_TRIGGER_INTERVAL
    with QueryGroup() as group:
        decoded = start_decoder(group, replay.read_stream(), folder)
        start_consumer(
            group,
            decoded.read_stream(),
            store,
            folder,
            follow=True,
            console_interval=interval,
        )
        for step in replay.deliver(records, period_number("appended_at", step_seconds)):
            group.catch_up()
            report = describe_tables(spark, folder, reports.read())
            reports.write(report.withColumn("step", F.lit(step).cast("long")))
    late_counts = count_late_records(filter_valid_events(decoded.read()), step_seconds)
    return (
        reports.read()
        .join(late_counts, _REPORT_KEY, "left")
        .select(
            F.timestamp_seconds(F.col("step") * step_seconds).alias("step_start"), "*"
        )
        .drop("step")
        .fillna({"late_records": 0})
    )

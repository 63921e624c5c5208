"""Batch jobs over the topic: event parsing, rejected records and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import MICROS, micros_between, period_start, add_seconds
from chattide.operators.joins import union_by_name
from chattide.operators.ordered import max_before, with_window_measures
from chattide.operators.rates import CHAT_GROUP_KEY, GRAINS, explode_by_grain
from chattide.sinks.tables import Table
from chattide.sources.events import (
    EVENT_FIELDS,
    LABEL_FIELDS,
    REJECT_SCHEMA,
    get_arrival_order_columns,
    decode_records,
    parse_events,
    rejected_records,
)
from chattide.sources.tables import read_messages, read_sessions, read_topic
from chattide.workspace import materialize, resolve_output_folder

CANDIDATE_DELAYS = (0, 10, 30, 60, 120, 300, 900)

_RECORD_KEY = ["topic_partition", "record_offset"]


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into typed chat events, with event times as absolute timestamps."""
    events = parse_events(read_topic(spark, data_dir))
    return events.select(*_RECORD_KEY, *EVENT_FIELDS, "event_time")


def quarantine_invalid_records(records: DataFrame, table: Table) -> None:
    """Append the invalid records that are not already in `table`."""
    rejects = rejected_records(decode_records(records, details=()))
    table.write(rejects.join(table.read(), _RECORD_KEY, "left_anti"))


def event_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records with their rejection reason and raw bytes."""
    folder = resolve_output_folder(spark, output_dir, "rejects")
    table = Table(spark, f"{folder}/quarantine", REJECT_SCHEMA)
    quarantine_invalid_records(read_topic(spark, data_dir), table)
    return table.read()


def count_events_by_grain(events: DataFrame) -> DataFrame:
    """Count events per window, channel, channel name and session at both window sizes."""
    return (
        explode_by_grain(events)
        .withColumn("end_window", add_seconds("start_window", F.col("window_seconds")))
        .groupBy("window_seconds", "start_window", "end_window", *CHAT_GROUP_KEY)
        .agg(F.count("*").alias("message_count"))
    )


def topic_rate_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute rates over the whole topic at both window sizes, including late events."""
    return count_events_by_grain(
        parse_events(read_topic(spark, data_dir), LABEL_FIELDS)
    )


def find_collisions(events: DataFrame) -> DataFrame:
    """Find the channel windows that have more than one (channel name, session) pair."""
    total = F.sum("part")
    return (
        count_events_by_grain(events)
        .withColumnRenamed("message_count", "part")
        .groupBy("window_seconds", "channel_id", "start_window")
        .agg(
            F.count("*").alias("group_count"),
            total.alias("message_count"),
            (total - F.max("part")).alias("least_lost"),
            (total - F.min("part")).alias("most_lost"),
        )
        .filter("group_count > 1")
    )


def window_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows split by a session or name change, and messages lost by keeping one group."""
    return find_collisions(parse_events(read_topic(spark, data_dir), LABEL_FIELDS))


def find_unknown_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summarize events per channel and session ID for the IDs missing from `sessions`."""
    referenced_sessions = (
        events.filter(F.isnotnull("stream_id"))
        .groupBy("stream_id", "channel_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("event_id").alias("messages"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return referenced_sessions.join(sessions, "stream_id", "left_anti")


def unknown_session_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session IDs that are referenced by events but missing from the sessions table.

    These IDs are cleared when the events are stored.
    """
    events = parse_events(read_topic(spark, data_dir), ["stream_id"])
    return find_unknown_sessions(events, read_sessions(spark, data_dir))


def measure_redeliveries(events: DataFrame) -> DataFrame:
    """Compute redelivered and altered event counts and the longest redelivery gap per channel."""
    per_event = events.groupBy("channel_id", "event_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct("text", "stream_id")).alias("variants"),
        micros_between(F.min("appended_at"), F.max("appended_at")).alias("gap_micros"),
    )
    return per_event.groupBy("channel_id").agg(
        F.sum("copies").alias("records"),
        F.count("*").alias("messages"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.count_if(F.col("variants") > 1).alias("altered"),
        F.max("gap_micros").alias("max_gap_micros"),
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redelivered events inflate each channel's rates."""
    return measure_redeliveries(
        parse_events(read_topic(spark, data_dir), ["stream_id", "text"])
    )


def simulate_watermark_delays(
    events: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the records each delay would drop if the watermark advanced after every record."""
    order_by = get_arrival_order_columns(events)
    arrivals = materialize(events.select(*order_by, "channel_id", "event_time"))
    ordered = with_window_measures(
        arrivals, [], order_by, newest=max_before("event_time")
    )

    counts, results = [], []
    for grain in GRAINS:
        window_age = micros_between(period_start("event_time", grain.seconds), "newest")
        for delay in delays:
            late_col = f"late_{grain.seconds}_{delay}"
            counts.append(
                F.count_if(window_age >= (grain.seconds + delay) * MICROS).alias(
                    late_col
                )
            )
            results.append(
                F.expr(
                    f"struct({grain.seconds} AS window_seconds, {delay} AS delay_seconds,"
                    " zeroifnull(sum(records)) AS records,"
                    f" zeroifnull(sum({late_col})) AS late_records,"
                    f" count_if({late_col} > 0) AS late_channels)"
                )
            )
    per_channel = ordered.groupBy("channel_id").agg(
        F.count("*").alias("records"), *counts
    )
    return per_channel.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def lateness_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the worst-case number of dropped events for each candidate watermark delay."""
    return simulate_watermark_delays(
        parse_events(read_topic(spark, data_dir), details=())
    )


def count_offset_runs(records: DataFrame) -> DataFrame:
    """Count the `runs` of consecutive offsets that start in each 32-offset block of a partition.

    Each block is encoded as a bitmask whose lowest bit represents the previous block's last offset.
    A run starts at each set bit directly above an unset bit, which avoids sorting the partition.
    """
    block_positions = records.selectExpr(
        "topic_partition",
        "shiftright(record_offset, 5) AS own",
        "int(record_offset & 31) AS place",
    )
    block_bits_sql = """inline(array(
        struct(own AS block, shiftleft(2L, place) AS bit),
        struct(own + 1 AS block, bigint(place = 31) AS bit)
    ))"""
    return (
        block_positions.selectExpr("topic_partition", block_bits_sql)
        .filter("bit != 0")
        .groupBy("topic_partition", "block")
        .agg(F.bit_or("bit").alias("mask"))
        .selectExpr("topic_partition", "bit_count(shiftright(mask, 1) & ~mask) AS runs")
    )


def check_partitions(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, gaps, invalid records and records not in the log."""
    decoded = decode_records(records, details=())
    # Pre-aggregate duplicates so each event is joined to the log only once per topic partition.
    per_event = decoded.groupBy(
        "topic_partition",
        F.when(F.isnull("reason"), F.col("event_id")).alias("event_id"),
    ).agg(
        F.count("*").alias("copies"),
        F.min("record_offset").alias("least"),
        F.max("record_offset").alias("greatest"),
    )
    logged_ids = messages.select("event_id", F.lit(True).alias("logged"))
    record_count = F.col("copies")
    is_unstored = F.isnotnull("event_id") & F.isnull("logged")
    return (
        union_by_name(
            per_event.join(logged_ids, "event_id", "left"), count_offset_runs(records)
        )
        .groupBy("topic_partition")
        .agg(
            F.sum(record_count).alias("records"),
            F.min("least").alias("first_offset"),
            F.max("greatest").alias("last_offset"),
            (F.max("greatest") - F.min("least") + 1 - F.sum(record_count)).alias(
                "missing_offsets"
            ),
            (F.sum("runs") - 1).alias("gaps"),
            F.zeroifnull(F.sum(F.when(F.isnull("event_id"), record_count))).alias(
                "unusable"
            ),
            F.zeroifnull(F.sum(F.when(is_unstored, record_count))).alias("unstored"),
            F.min(F.when(is_unstored, F.col("least"))).alias("resume_offset"),
        )
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, invalid records and the ingestion backlog per topic partition."""
    records = read_topic(spark, data_dir)
    return check_partitions(records, read_messages(spark, data_dir))

"""Data quality checks for ingestion lag and consistency across the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    micros_between,
    period_start,
    seconds_between,
    add_seconds,
)
from chattide.operators.joins import lookup, union_by_name, sum_by_key
from chattide.operators.ordered import get_time_bounds
from chattide.operators.quantiles import exact_percentiles
from chattide.sources.tables import read_messages, read_sessions, read_table


def compute_hourly_lag(messages: DataFrame) -> DataFrame:
    """Compute exact ingestion lag statistics per hour of event time."""
    lags = messages.select(
        period_start("event_time", HOUR).alias("hour_start"),
        micros_between("event_time", "ingested_at").alias("lag"),
    )
    totals = lags.groupBy("hour_start").agg(
        F.count("*").alias("messages"),
        F.max("lag").alias("max_micros"),
        F.count_if(F.col("lag") > MINUTE * MICROS).alias("over_one_minute"),
    )
    percentiles = exact_percentiles(lags, ["hour_start"], "lag", [50, 99]).selectExpr(
        "hour_start",
        "if(percent = 50, lag, NULL) AS p50_micros",
        "if(percent = 99, lag, NULL) AS p99_micros",
    )
    metric_cols = [
        "messages",
        "p50_micros",
        "p99_micros",
        "max_micros",
        "over_one_minute",
    ]
    grouped_by_hour = union_by_name(totals, percentiles).groupBy("hour_start")
    return grouped_by_hour.agg(*(F.max(name).alias(name) for name in metric_cols))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag to help detect consumer stalls."""
    return compute_hourly_lag(read_messages(spark, data_dir))


def reconcile_counts(
    messages: DataFrame, minute_rates: DataFrame, five_second_rates: DataFrame
) -> DataFrame:
    """Find channel-minutes where the three counts differ, within the minute table's time range."""
    min_time, max_time = get_time_bounds(minute_rates, "start_window")
    start = period_start(min_time, MINUTE)
    end = add_seconds(period_start(max_time, MINUTE), MINUTE)

    def select_counts_in_range(
        df: DataFrame, time_col: str, count_expr: str
    ) -> DataFrame:
        in_range_df = df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))
        minute_start = period_start(time_col, MINUTE).alias("start_window")
        return in_range_df.select("channel_id", minute_start, F.expr(count_expr))

    return sum_by_key(
        ["channel_id", "start_window"],
        select_counts_in_range(messages, "event_time", "1 AS log_count"),
        select_counts_in_range(
            minute_rates, "start_window", "message_count AS minute_count"
        ),
        select_counts_in_range(
            five_second_rates, "start_window", "message_count AS five_second_count"
        ),
    ).filter("log_count != minute_count OR minute_count != five_second_count")


def rate_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the message log with both rate tables and return the mismatched channel-minutes."""
    return reconcile_counts(
        read_messages(spark, data_dir),
        read_table(spark, data_dir, schemas.MINUTE_RATES),
        read_table(spark, data_dir, schemas.FIVE_SECOND_RATES),
    )


def find_session_bounds_violations(
    messages: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Find sessions with messages outside [started_at, ended_at) or in a different channel.

    `overrun_seconds` is the time from the session's recorded end to its last message.
    """
    events = messages.selectExpr("stream_id", "channel_id AS written_in", "event_time")
    is_before_start = F.expr("event_time < started_at")
    is_after_end = F.expr("event_time >= ended_at")
    is_channel_mismatch = F.expr("written_in != channel_id")
    return (
        lookup(events, sessions.drop("channel_name"), ["stream_id"])
        .filter(is_before_start | is_after_end | is_channel_mismatch)
        .groupBy("stream_id", "channel_id")
        .agg(
            F.count_if(is_before_start).alias("before_start"),
            F.count_if(is_after_end).alias("after_end"),
            F.count_if(is_channel_mismatch).alias("other_channel"),
            F.max(
                F.when(is_after_end, seconds_between("ended_at", "event_time"))
            ).alias("overrun_seconds"),
        )
    )


def session_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose messages are inconsistent with the recorded start, end or channel."""
    return find_session_bounds_violations(
        read_messages(spark, data_dir), read_sessions(spark, data_dir)
    )

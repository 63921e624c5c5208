"""Chatter activity reports. Messages without an author are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattide.functions.times import utc_date
from chattide.operators.ranking import top_n_per_key
from chattide.operators.spans import find_peak_windows, join_messages_to_windows
from chattide.sources.tables import read_messages
from chattide.workspace import materialize

FLOOD_SECONDS = 30
FLOOD_MESSAGES = 8

_CHANNEL_USER_KEY = ["channel_id", "user_id"]


def filter_authored_messages(messages: DataFrame) -> DataFrame:
    """Return messages with a non-null `user_id`."""
    return messages.filter(F.isnotnull("user_id"))


def _aggregate_chatter_activity(messages: DataFrame) -> DataFrame:
    timestamped_username = F.when(
        F.isnotnull("username"), F.struct("event_time", "event_id", "username")
    )
    return messages.groupBy(*_CHANNEL_USER_KEY).agg(
        F.count("*").alias("messages"),
        F.max(timestamped_username).alias("naming"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def rank_chatters(messages: DataFrame, top_n: int) -> DataFrame:
    """Return each channel's most active chatters, with their latest username in that channel."""
    messages = filter_authored_messages(messages)
    totals = messages.groupBy("channel_id").count()
    order_by = [F.desc("messages"), "user_id"]
    top_chatters = top_n_per_key(
        _aggregate_chatter_activity(messages), ["channel_id"], order_by, top_n
    )
    return top_chatters.join(totals, "channel_id").selectExpr(
        "channel_id",
        "place",
        "user_id",
        "naming.username",
        "messages",
        "messages / count AS share",
    )


def top_chatters_per_channel(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each channel's most active chatters."""
    return rank_chatters(read_messages(spark, data_dir), top_n)


def build_profiles(messages: DataFrame) -> DataFrame:
    """Aggregate each chatter's latest username, activity metrics and most active channel."""
    messages = filter_authored_messages(messages)
    home_channel = F.min(F.struct(-F.col("messages"), "channel_id"))["channel_id"]
    activity = (
        _aggregate_chatter_activity(messages)
        .groupBy("user_id")
        .agg(
            F.max("naming")["username"].alias("username"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("channels"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            home_channel.alias("home_channel_id"),
        )
    )
    distinct_counts = messages.groupBy("user_id").agg(
        F.count_distinct("stream_id").alias("sessions"),
        F.count_distinct(utc_date("event_time")).alias("active_days"),
    )
    count_cols = ["messages", "channels", "sessions", "active_days"]
    return activity.join(distinct_counts, "user_id").select(
        "user_id", "username", *count_cols, "first_seen", "last_seen", "home_channel_id"
    )


def chatter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per chatter: current username, activity metrics and home channel."""
    return build_profiles(read_messages(spark, data_dir))


def compute_cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute daily chatter retention for cohorts defined by channel and first message date."""
    active_days = (
        filter_authored_messages(messages)
        .select(*_CHANNEL_USER_KEY, utc_date("event_time").alias("date"))
        .distinct()
    )
    cohort_keys = ["channel_id", "cohort_date"]
    # Every chatter is active on day 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_chatters").over(Window.partitionBy(*cohort_keys))
    return (
        active_days.withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy(*_CHANNEL_USER_KEY))
        )
        .groupBy(*cohort_keys, F.datediff("date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_chatters"))
        .select(
            *cohort_keys,
            "day_offset",
            cohort_size.alias("cohort_size"),
            "active_chatters"
        )
        .withColumn("retention", F.col("active_chatters") / F.col("cohort_size"))
    )


def chatter_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each channel's daily cohorts of first-time chatters."""
    return compute_cohort_retention(read_messages(spark, data_dir))


def find_floods(messages: DataFrame) -> DataFrame:
    """Find chatters whose peak 30-second message count in a channel reaches the flood threshold."""
    authored_messages = filter_authored_messages(messages).select(
        *_CHANNEL_USER_KEY, "event_time", "text_message"
    )
    peak_windows = find_peak_windows(
        authored_messages, _CHANNEL_USER_KEY, FLOOD_SECONDS
    )
    floods = materialize(peak_windows.filter(F.col("peak_messages") >= FLOOD_MESSAGES))
    return (
        join_messages_to_windows(
            authored_messages, floods, _CHANNEL_USER_KEY, FLOOD_SECONDS
        )
        .groupBy(*floods.columns)
        .agg(F.count_distinct("text_message").alias("distinct_texts"))
        .select(
            *_CHANNEL_USER_KEY,
            "peak_start",
            "peak_messages",
            "distinct_texts",
            "total_messages"
        )
    )


def chatter_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chatters who flooded a channel, for moderator review."""
    return find_floods(read_messages(spark, data_dir))

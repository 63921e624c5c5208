"""Reports on individual broadcast sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattide.functions.times import (
    MINUTE,
    minutes_between,
    seconds_between,
    add_seconds,
)
from chattide.operators.joins import lookup, union_by_name, with_group_total
from chattide.operators.live import with_session_minute
from chattide.operators.ordered import previous, with_window_measures, sum_before
from chattide.operators.spans import find_peak_windows, join_messages_to_windows
from chattide.sources.tables import read_messages, read_sessions
from chattide.workspace import materialize, materialize_if_large

RESTART_SECONDS = 5 * MINUTE
HIGHLIGHT_SECONDS = 30
MOVING_AVERAGE_MINUTES = 5

_SESSION_ORDER = ("started_at", "stream_id")


def summarize_sessions(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each session's duration, message count, distinct chatters and first peak minute."""
    session_starts = sessions.select("stream_id", "started_at")
    message_stats = (
        with_session_minute(messages.select("stream_id", "event_time"), session_starts)
        .groupBy("stream_id", "stream_minute")
        .count()
        .groupBy("stream_id")
        .agg(
            F.sum("count").alias("messages"),
            F.min(F.struct(-F.col("count"), "stream_minute"))["stream_minute"].alias(
                "peak_minute"
            ),
            F.max("count").alias("peak_count"),
        )
    )
    user_counts = messages.groupBy("stream_id").agg(
        F.count_distinct("user_id").alias("chatters")
    )
    return (
        sessions.join(message_stats, "stream_id", "left")
        .join(user_counts, "stream_id", "left")
        .select(
            "stream_id",
            "channel_id",
            seconds_between("started_at", "ended_at").alias("duration_seconds"),
            F.zeroifnull("messages").alias("messages"),
            F.zeroifnull("chatters").alias("chatters"),
            "peak_minute",
            F.zeroifnull("peak_count").alias("peak_count"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's duration, message count, chatter count and peak minute."""
    return summarize_sessions(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )


def _get_finished_sessions(sessions: DataFrame) -> DataFrame:
    last_minute = minutes_between("started_at", "ended_at").alias("last_minute")
    finished_sessions = sessions.filter("ended_at > started_at")
    return finished_sessions.select(
        "stream_id", "channel_id", "started_at", last_minute
    )


def _count_messages_per_minute(
    finished_sessions: DataFrame, messages: DataFrame
) -> DataFrame:
    return (
        with_session_minute(
            messages.select("stream_id", "event_time"), finished_sessions
        )
        .filter("stream_minute BETWEEN 0 AND last_minute")
        .groupBy("stream_id", "channel_id", "last_minute", "stream_minute")
        .count()
    )


def fill_missing_minutes(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Gap-fill per-minute counts for finished sessions, with a moving average and running total.

    Only minutes with messages are shuffled. Each is then exploded to cover the empty minutes after
    it, and a sentinel row at minute -1 covers any gap at the start of the session.
    """
    finished_sessions = _get_finished_sessions(sessions)
    sentinels = finished_sessions.selectExpr(
        "stream_id", "last_minute", "-1L AS stream_minute", "0L AS count"
    )
    sparse_counts = union_by_name(
        _count_messages_per_minute(finished_sessions, messages), sentinels
    )
    window = Window.partitionBy("stream_id").orderBy("stream_minute")
    recent_counts = F.collect_list(F.struct("stream_minute", "count"))
    next_minute = F.coalesce(
        F.lead("stream_minute").over(window), F.col("last_minute") + 1
    )
    minute_ranges = sparse_counts.select(
        "stream_id",
        "count",
        F.col("stream_minute").alias("known_minute"),
        (next_minute - 1).alias("until_minute"),
        F.sum("count").over(window).alias("running_total"),
        recent_counts.over(window.rowsBetween(1 - MOVING_AVERAGE_MINUTES, 0)).alias(
            "recent"
        ),
    )
    cutoff_minute = f"stream_minute - {MOVING_AVERAGE_MINUTES}"
    moving_sum = " + ".join(
        f"if(get(recent, {i}).stream_minute > {cutoff_minute}, recent[{i}].count, 0)"
        for i in range(MOVING_AVERAGE_MINUTES)
    )
    return (
        minute_ranges.withColumn(
            "stream_minute", F.explode(F.sequence("known_minute", "until_minute"))
        )
        .filter("stream_minute >= 0")
        .selectExpr(
            "stream_id",
            "stream_minute",
            "if(stream_minute = known_minute, count, 0) AS message_count",
            f"({moving_sum}) / least(stream_minute + 1, {MOVING_AVERAGE_MINUTES}) AS moving_mean",
            "running_total",
        )
    )


def session_minutes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled per-minute time series for each finished session, for plotting."""
    return fill_missing_minutes(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )


def compute_baseline_curves(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the mean and exact median message count per channel and session minute.

    Each minute includes only the finished sessions that lasted that long. Empty minutes are counted
    without generating a row per session, so cost scales with message volume, not total duration.
    """
    finished_sessions = _get_finished_sessions(sessions)
    group_keys = ["channel_id", "stream_minute"]
    window = Window.partitionBy("channel_id").orderBy(F.desc("last_minute"))
    first_minute = F.lead("last_minute", default=-1).over(window) + 1
    session_counts = (
        finished_sessions.groupBy("channel_id", "last_minute")
        .count()
        .withColumns(
            {"sessions": F.sum("count").over(window), "first_minute": first_minute}
        )
        .withColumn(
            "stream_minute", F.explode(F.sequence("first_minute", "last_minute"))
        )
        .select(*group_keys, "sessions")
    )
    # A histogram has an entry per distinct count: at most sqrt(2n) entries for n messages.
    histograms = (
        _count_messages_per_minute(finished_sessions, messages)
        .groupBy(*group_keys, F.col("count").alias("messages"))
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(F.col("messages") * F.col("count")).alias("total"),
            F.sort_array(F.collect_list(F.struct("messages", "count")), False).alias(
                "histogram"
            ),
        )
    )
    median_ranks = [F.expr("(sessions + 1) div 2"), F.expr("sessions div 2 + 1")]
    return session_counts.join(histograms, group_keys, "left").select(
        *group_keys,
        "sessions",
        (F.zeroifnull("total") / F.col("sessions")).alias("mean_messages"),
        (sum(_message_count_at_rank(rank) for rank in median_ranks) / 2).alias(
            "median_messages"
        ),
    )


def _message_count_at_rank(rank: Column) -> Column:
    """Return the message count at `rank` in the descending histogram, or 0 if past its end."""

    def merge(acc: Column, entry: Column) -> Column:
        value = F.when(acc["passed"] < rank, entry["messages"]).otherwise(acc["found"])
        return F.struct(
            (acc["passed"] + entry["count"]).alias("passed"), value.alias("found")
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["passed"] >= rank, acc["found"])

    initial_value = F.expr("struct(0L AS passed, 0L AS found)")
    return F.zeroifnull(F.aggregate("histogram", initial_value, merge, finish))


def typical_session_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's typical message count per session minute, as a session baseline."""
    return compute_baseline_curves(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )


def find_highlights(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Find the peak chat window of each session with messages, keeping the earliest on ties."""
    chat = messages.filter(F.isnotnull("stream_id")).select(
        "stream_id", "event_time", "user_id"
    )
    peaks = find_peak_windows(chat, ["stream_id"], HIGHLIGHT_SECONDS)
    session_peaks = materialize(
        peaks.join(sessions.select("stream_id", "started_at"), "stream_id")
    )
    return (
        join_messages_to_windows(chat, session_peaks, ["stream_id"], HIGHLIGHT_SECONDS)
        .groupBy(
            "stream_id",
            F.col("peak_start").alias("highlight_start"),
            seconds_between("started_at", "peak_start").alias("stream_second"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("chatters"),
        )
    )


def session_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's busiest 30 seconds of chat as a candidate highlight clip."""
    return find_highlights(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )


def chain_restarts(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Chain sessions that start at most `RESTART_SECONDS` after the channel's previous one ends."""
    window_args = (["channel_id"], _SESSION_ORDER)
    numbered = with_window_measures(
        sessions.drop("channel_name"),
        *window_args,
        number=sum_before(F.lit(1)),
        former=previous(F.struct("ended_at")),
    )
    is_restart = F.col("started_at") <= add_seconds("former.ended_at", RESTART_SECONDS)
    new_head = F.when(is_restart, None).otherwise(
        F.struct("stream_id", "started_at", "number")
    )
    with_heads = materialize_if_large(numbered.withColumn("head", new_head))
    chain_head = F.coalesce("head", "earlier_head")
    chained = with_window_measures(
        with_heads, *window_args, earlier_head=previous("head")
    ).select(
        "stream_id",
        "channel_id",
        chain_head["stream_id"].alias("chain_id"),
        (F.col("number") - chain_head["number"] + 1)
        .cast("int")
        .alias("chain_position"),
        chain_head["started_at"].alias("chain_started_at"),
    )
    counts = materialize(
        chained.join(messages.groupBy("stream_id").count(), "stream_id", "left")
    )
    totals = with_group_total(
        counts, ["chain_id"], F.zeroifnull("count"), "chain_messages"
    )
    return totals.select(*chained.columns, "chain_messages")


def session_restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions that were restarted under a new ID into one logical broadcast."""
    return chain_restarts(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )


def measure_turnover(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each session's new, retained, returning and churned chatters within its channel.

    No step collects a user's sessions, which avoids skew from bots that are active in all of them.
    """
    starts = sessions.select("channel_id", *_SESSION_ORDER)
    numbered = with_window_measures(
        starts, ["channel_id"], _SESSION_ORDER, number=sum_before(F.lit(1))
    )
    numbered = materialize_if_large(numbered.drop("started_at"))
    chatters = messages.select("stream_id", "user_id").dropna().distinct()
    user_sessions = lookup(chatters, numbered, ["stream_id"])
    first_sessions = user_sessions.groupBy("channel_id", "user_id").agg(
        F.min("number").alias("number"), F.lit(True).alias("debut")
    )
    activity_flags = (
        user_sessions.withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(
            "channel_id", "user_id", (F.col("number") + F.col("step")).alias("number")
        )
        .agg(
            (F.min("step") == 0).alias("now"), (F.max("step") == 1).alias("just_before")
        )
    )
    counts = (
        union_by_name(activity_flags, first_sessions)
        .groupBy("channel_id", "number")
        .agg(
            F.expr("count_if(now) AS chatters"),
            F.expr("count_if(debut) AS newcomers"),
            F.expr("count_if(now AND just_before) AS kept"),
            F.expr("count_if(now AND NOT just_before) - count_if(debut) AS returned"),
            F.expr("count_if(just_before AND NOT now) AS lost"),
        )
    )
    metric_columns = ["chatters", "newcomers", "kept", "returned", "lost"]
    joined = numbered.join(counts, ["channel_id", "number"], "left")
    return joined.select("stream_id", "channel_id", *metric_columns).fillna(
        0, metric_columns
    )


def session_audience_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of new, retained, returning and churned chatters per session."""
    return measure_turnover(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )

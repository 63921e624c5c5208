"""Channel activity reports over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import (
    COLLECTOR_ZONE,
    HOUR,
    MICROS,
    MINUTE,
    floor_div,
    period_number,
    period_start,
    add_seconds,
    utc_date,
)
from chattide.operators.joins import lookup, union_by_name
from chattide.operators.ordered import (
    following,
    previous,
    with_window_measures,
    sum_after,
    sum_before,
    with_range_totals,
)
from chattide.operators.ranking import top_n_per_key
from chattide.operators.rates import PER_FIVE_SECONDS
from chattide.sources.tables import read_messages, read_sessions, read_table
from chattide.workspace import materialize, materialize_if_large

SPIKE_HISTORY_SECONDS = 300
SPIKE_MIN_MESSAGES = 4
SPIKE_FACTOR = 5

_MESSAGE_ORDER = ("event_time", "event_id")


def _preaggregate_names(messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages that have a channel name into rows with a `messages` count.

    Channel-hours with a single name collapse to one row before any shuffle. Hours with a name
    change keep one row per message, so the order of the changes is preserved.
    """
    bucket_keys = ["channel_id", "hour"]
    named_messages = (
        messages.filter(F.isnotnull("channel_name"))
        .select("channel_id", "channel_name", *_MESSAGE_ORDER)
        .withColumn("hour", period_number("event_time", HOUR))
    )
    hourly_stats = materialize(
        named_messages.groupBy(*bucket_keys, "channel_name")
        .agg(F.min("event_time").alias("event_time"), F.count("*").alias("messages"))
        .groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("names"),
            *(
                F.min(name).alias(name)
                for name in ("channel_name", "event_time", "messages")
            ),
        )
    )
    rename_hours = materialize_if_large(
        hourly_stats.filter("names > 1").select(*bucket_keys)
    )
    unaggregated = lookup(
        named_messages, rename_hours, bucket_keys, "left_semi"
    ).withColumn("messages", F.lit(1))
    return union_by_name(
        hourly_stats.filter("names = 1").drop("names"), unaggregated
    ).drop("hour")


def build_name_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of channel display names, with a message count per version."""
    window_args = (["channel_id"], _MESSAGE_ORDER)
    preaggregated = materialize_if_large(_preaggregate_names(messages))
    version_starts = materialize_if_large(
        with_window_measures(
            preaggregated,
            *window_args,
            former=previous("channel_name"),
            later=sum_after("messages"),
        )
        .filter("NOT channel_name <=> former")
        .withColumn("from_here_on", F.col("messages") + F.col("later"))
    )
    next_start = following(F.struct("event_time", "from_here_on"))
    return with_window_measures(
        version_starts, *window_args, earlier=sum_before(F.lit(1)), next=next_start
    ).selectExpr(
        "channel_id",
        "int(earlier + 1) AS version",
        "channel_name",
        "event_time AS valid_from",
        "next.event_time AS valid_to",
        "from_here_on - zeroifnull(next.from_here_on) AS messages",
    )


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's display name history, since renames split time series and filters."""
    return build_name_history(read_messages(spark, data_dir))


def find_spikes(five_second_rates: DataFrame) -> DataFrame:
    """Find windows whose count is at least `SPIKE_FACTOR` times the trailing five-minute mean."""
    num_windows = SPIKE_HISTORY_SECONDS // PER_FIVE_SECONDS.seconds
    rates_with_history = with_range_totals(
        five_second_rates.select("channel_id", "start_window", "message_count"),
        ["channel_id"],
        "start_window",
        {"prior_total": (-SPIKE_HISTORY_SECONDS, 0)},
        slice_seconds=HOUR,
        weight="message_count",
    )
    count = F.col("message_count")
    prior_total = F.col("prior_total")
    is_spike = (count >= SPIKE_MIN_MESSAGES) & (
        count * num_windows >= SPIKE_FACTOR * prior_total
    )
    return rates_with_history.filter(is_spike).withColumn(
        "baseline", prior_total / num_windows
    )


def chat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-second windows where a channel's message rate spikes above its baseline."""
    return find_spikes(read_table(spark, data_dir, schemas.FIVE_SECOND_RATES))


def summarize_days(messages: DataFrame) -> DataFrame:
    """Compute exact counts per channel and UTC date, with null keys marking rollup rows.

    Messages are pre-aggregated by chatter and by session before the grouping sets expand the rows.
    """
    daily_keys = ["channel_id", "event_date"]
    unpivot_expr = """inline(array(
        struct('chatter' AS role, user_id AS member), struct('session' AS role, stream_id AS member)
    ))"""
    member_counts = (
        messages.select(
            "channel_id",
            utc_date("event_time").alias("event_date"),
            F.expr(unpivot_expr),
        )
        .groupBy(*daily_keys, "role", "member")
        .count()
    )
    grouping_sets = [
        [*keys, "role", "member"]
        for keys in (daily_keys, daily_keys[:1], daily_keys[1:], [])
    ]
    distinct_members = member_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("count").alias("count")
    )
    # Emit the grand total row even if the log is empty.
    grand_total_seed = messages.sparkSession.sql(
        "SELECT 'session' AS role, 0L AS count"
    )
    return (
        union_by_name(distinct_members, grand_total_seed)
        .groupBy(*daily_keys)
        .agg(
            F.expr("sum(if(role = 'session', count, 0)) AS messages"),
            F.expr(
                "sum(if(role = 'session' AND member IS NULL, count, 0)) AS offline_messages"
            ),
            F.expr("count_if(role = 'chatter' AND member IS NOT NULL) AS chatters"),
            F.expr("count_if(role = 'session' AND member IS NOT NULL) AS sessions"),
        )
    )


def channel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, chatters and sessions per channel-day, per channel, per day and overall."""
    return summarize_days(read_messages(spark, data_dir))


def rank_channels_by_hour(messages: DataFrame, top_n: int) -> DataFrame:
    """Return each hour's top channels by message count, with their share and previous-hour rank.

    The previous rank can fall outside the top N. It is computed by counting the channels that
    ranked above each top channel, which avoids ranking any hour in full.
    """
    join_keys = ["hour_start", "channel_id"]
    counts = materialize(
        messages.groupBy(
            period_start("event_time", HOUR).alias("hour_start"), "channel_id"
        ).agg(F.count("*").alias("messages"))
    )
    totals = counts.groupBy("hour_start").agg(F.sum("messages").alias("total"))
    top_channels = top_n_per_key(
        counts, ["hour_start"], [F.desc("messages"), "channel_id"], top_n
    )
    previous_counts = materialize(
        top_channels.select(
            add_seconds("hour_start", -HOUR).alias("hour_start"), "channel_id"
        )
        .join(counts, join_keys)
        .selectExpr("hour_start", "channel_id AS leader", "messages AS leader_messages")
    )
    previous_ranks = (
        lookup(counts, previous_counts, ["hour_start"])
        .filter(
            "messages > leader_messages OR messages = leader_messages AND channel_id <= leader"
        )
        .groupBy(
            add_seconds("hour_start", HOUR).alias("hour_start"),
            F.expr("leader AS channel_id"),
        )
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return (
        top_channels.join(totals, "hour_start")
        .join(previous_ranks, join_keys, "left")
        .withColumn("share", F.col("messages") / F.col("total"))
        .select(
            "hour_start", "place", "channel_id", "messages", "share", "previous_place"
        )
    )


def hourly_channel_leaderboard(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each hour's busiest channels, with their share of all messages and previous rank."""
    return rank_channels_by_hour(read_messages(spark, data_dir), top_n)


def count_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Count live sessions and channels at each minute boundary using running sums of deltas."""

    def ceil_to_minute(time_col: str) -> Column:
        return -floor_div(-F.unix_micros(time_col), MINUTE * MICROS)

    boundary_events = F.array(
        F.struct(ceil_to_minute("started_at").alias("minute"), F.lit(1).alias("step")),
        F.struct(ceil_to_minute("ended_at").alias("minute"), F.lit(-1).alias("step")),
    )
    live_sessions = F.sum("sessions").over(
        Window.partitionBy("channel_id").orderBy("minute")
    )
    channel_deltas = (
        sessions.filter("ended_at IS NULL OR ended_at > started_at")
        .select("channel_id", F.inline(boundary_events))
        .filter(F.isnotnull("minute"))
        .groupBy("channel_id", "minute")
        .agg(F.sum("step").alias("sessions"))
        .withColumn(
            "channels",
            (live_sessions > 0).cast("int")
            - (live_sessions > F.col("sessions")).cast("int"),
        )
    )
    first_minute, last_minute = sessions.agg(
        period_number(F.min("started_at"), MINUTE),
        period_number(F.max(F.greatest("started_at", "ended_at")), MINUTE),
    ).first()
    minute_spine = sessions.sparkSession.range(
        *((0, 0) if first_minute is None else (first_minute, last_minute + 1))
    )
    minute_deltas = materialize(
        union_by_name(
            minute_spine.toDF("minute"),
            channel_deltas.filter(F.col("minute") <= F.lit(last_minute)),
        )
        .groupBy("minute")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("sessions", "channels")
            )
        )
    )
    return with_window_measures(
        minute_deltas,
        [],
        ["minute"],
        sessions_before=sum_before("sessions"),
        channels_before=sum_before("channels"),
    ).selectExpr(
        f"timestamp_seconds(minute * {MINUTE}) AS minute_start",
        "sessions_before + sessions AS live_sessions",
        "channels_before + channels AS live_channels",
    )


def concurrent_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent live sessions and channels per minute, for capacity planning."""
    return count_concurrent_sessions(read_sessions(spark, data_dir))


def count_by_weekday_and_hour(messages: DataFrame, zone: str) -> DataFrame:
    """Count each channel's messages by local weekday (1 is Monday) and hour in time zone `zone`."""
    local_time = F.from_utc_timestamp("event_time", zone)
    counts = messages.groupBy(
        "channel_id",
        (F.weekday(utc_date(local_time)) + 1).alias("local_weekday"),
        F.pmod(period_number(local_time, HOUR), F.lit(24))
        .cast("int")
        .alias("local_hour"),
    ).agg(F.count("*").alias("messages"))
    channel_total = F.sum("messages").over(Window.partitionBy("channel_id"))
    return counts.withColumn("share", F.col("messages") / channel_total)


def local_activity_heatmap(
    spark: SparkSession, data_dir: str, zone: str = COLLECTOR_ZONE
) -> DataFrame:
    """Return each channel's chat activity by local weekday and hour."""
    return count_by_weekday_and_hour(read_messages(spark, data_dir), zone)

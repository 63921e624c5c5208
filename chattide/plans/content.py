"""Reports on chat message content."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattide.functions.text import normalize_message, words
from chattide.functions.times import period_number, utc_date
from chattide.operators.joins import lookup, with_group_total
from chattide.operators.ordered import bucket_activity, with_run_start
from chattide.operators.ranking import top_n_per_key
from chattide.sources.frames import parse_chat_with_emotes, deduplicate_chat
from chattide.sources.tables import read_frames, read_messages, read_texts
from chattide.workspace import materialize

TREND_MIN_MESSAGES = 5
WAVE_GAP_SECONDS = 30
WAVE_MIN_CHATTERS = 3


def count_emotes(frames: DataFrame) -> DataFrame:
    """Count uses, messages and chatters per channel and emote, with its share of channel usage."""
    counts = (
        deduplicate_chat(parse_chat_with_emotes(frames))
        .select("event_id", "channel_id", "user_id", F.inline("emotes"))
        .groupBy(
            "event_id", "channel_id", "user_id", F.col("emote.id").alias("emote_id")
        )
        .agg(F.min("text").alias("text"), F.count("*").alias("uses"))
        .groupBy("channel_id", "emote_id")
        .agg(
            F.min("text").alias("emote_text"),
            F.sum("uses").alias("uses"),
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("chatters"),
        )
    )
    totals = with_group_total(materialize(counts), ["channel_id"], "uses", "all_uses")
    return totals.selectExpr(*counts.columns, "uses / all_uses AS share")


def emote_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emote usage statistics per channel."""
    return count_emotes(read_frames(spark, data_dir))


def rank_rising_words(messages: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top words by day-over-day lift in message count, skipping the first day."""
    exploded_words = F.explode(F.array_distinct(words("text_message"))).alias("word")
    first_date = messages.select(utc_date(F.min("event_time"))).scalar()
    previous_day_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    candidates = (
        messages.select(utc_date("event_time").alias("event_date"), exploded_words)
        .groupBy("word", "event_date")
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "previous_messages",
            F.zeroifnull(F.sum("messages").over(previous_day_window)),
        )
        .filter(
            (F.col("messages") >= TREND_MIN_MESSAGES)
            & (F.col("event_date") > first_date)
        )
        .withColumn("lift", F.expr("(messages + 1) / (previous_messages + 1)"))
    )
    top_words = top_n_per_key(
        candidates, ["event_date"], [F.desc("lift"), "word"], top_n
    )
    return top_words.select(
        "event_date", "place", "word", "messages", "previous_messages", "lift"
    )


def trending_words(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return each day's top trending words across all channels."""
    return rank_rising_words(read_texts(spark, data_dir), top_n)


def find_copy_paste_waves(messages: DataFrame) -> DataFrame:
    """Sessionize messages by channel and normalized text, keeping runs with several chatters."""
    group_keys = ["channel_id", "line"]
    normalized_messages = messages.select(
        "channel_id",
        normalize_message("text_message").alias("line"),
        "event_time",
        "event_id",
        "user_id",
    ).filter("line != ''")
    buckets = bucket_activity(
        normalized_messages, group_keys, "event_time", WAVE_GAP_SECONDS
    )
    # Most texts occur only once, so drop short runs before joining back to the messages.
    run_length = F.sum("row_count").over(Window.partitionBy(*group_keys, "run_start"))
    long_runs = materialize(
        with_run_start(buckets, group_keys, WAVE_GAP_SECONDS)
        .withColumn("run_length", run_length)
        .filter(F.col("run_length") >= WAVE_MIN_CHATTERS)
        .select(*group_keys, "cell", "run_start")
    )
    bucketed_messages = normalized_messages.withColumn(
        "cell", period_number("event_time", WAVE_GAP_SECONDS)
    )
    return (
        lookup(bucketed_messages, long_runs, [*group_keys, "cell"])
        .groupBy(*group_keys, F.col("run_start").alias("wave_start"))
        .agg(
            F.min(F.struct("event_time", "event_id"))["event_id"].alias(
                "first_event_id"
            ),
            F.max("event_time").alias("wave_end"),
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("chatters"),
        )
        .filter(F.col("chatters") >= WAVE_MIN_CHATTERS)
        .select(
            "first_event_id",
            *group_keys,
            "wave_start",
            "wave_end",
            "messages",
            "chatters"
        )
    )


def copy_paste_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waves where several chatters post the same text, with each wave's first message."""
    return find_copy_paste_waves(read_messages(spark, data_dir))

"""Unsupervised bot scoring of accounts, based on three behavioural signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.text import normalize_message
from chattide.functions.times import MICROS, MINUTE, micros_between, period_start
from chattide.operators.joins import lookup
from chattide.operators.ordered import previous, with_window_measures
from chattide.sources.tables import read_messages
from chattide.workspace import materialize, materialize_with_metric

BOT_SCORE_THRESHOLD = 0.5

# The message count at which an account's signals get half weight, as small samples are unreliable.
_HALF_CONFIDENCE_COUNT = 20


def _compute_timing_features(messages: DataFrame) -> DataFrame:
    """Compute the `regularity` of message intervals: 1 if constant, near 0 for human bursts."""
    sort_keys = ["event_time", "event_id"]
    event_times = messages.select("user_id", *sort_keys)
    lagged = with_window_measures(
        event_times, ["user_id"], sort_keys, before=previous("event_time")
    )
    log_interval = F.log1p(micros_between("before", "event_time") / MICROS)
    regularity = F.zeroifnull(1 / (1 + F.var_samp(log_interval)))
    return lagged.groupBy("user_id").agg(F.round(regularity, 6).alias("regularity"))


def _compute_content_features(messages: DataFrame) -> DataFrame:
    """Compute each user's message count, channel count and `repetition`.

    `repetition` is the fraction of duplicate texts after masking URLs, mentions and numbers.
    """
    template = F.regexp_replace(
        normalize_message("text_message"), r"https?://\S+|@\S+|\d+", "_"
    )
    template_count = F.count_distinct(
        F.when(F.isnotnull("text_message"), F.xxhash64(template))
    )
    return messages.groupBy("user_id").agg(
        F.count("*").alias("messages"),
        F.count_distinct("channel_id").alias("channels"),
        F.zeroifnull(1 - F.try_divide(template_count, F.count("text_message"))).alias(
            "repetition"
        ),
    )


def score_accounts(messages: DataFrame) -> DataFrame:
    """Return each chatter's regularity, repetition and spread, all from 0 to 1, and `bot_score`.

    `spread` measures how far the account's channel count exceeds the average. The score is based on
    the geometric mean of the two strongest signals, since humans often score high on just one.
    """
    messages = messages.filter(F.isnotnull("user_id"))
    content_features, avg_channels = materialize_with_metric(
        _compute_content_features(messages), F.avg("channels")
    )
    channel_excess = F.pow(F.col("channels") / (10 * F.lit(avg_channels)), 2)
    signals = F.sort_array(F.array("regularity", "repetition", "spread"), asc=False)
    confidence = F.col("messages") / (F.col("messages") + _HALF_CONFIDENCE_COUNT)
    return (
        content_features.join(_compute_timing_features(messages), "user_id")
        .withColumn("spread", channel_excess / (1 + channel_excess))
        .withColumn("bot_score", confidence * F.sqrt(signals[0] * signals[1]))
        .withColumn("is_bot", F.col("bot_score") >= BOT_SCORE_THRESHOLD)
    )


def bot_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chatter's bot score from message timing, repetition and channel spread."""
    return score_accounts(read_messages(spark, data_dir))


def count_without_bots(messages: DataFrame, bots: DataFrame) -> DataFrame:
    """Count human and bot messages separately per channel and minute, given user ids in `bots`."""
    bot_flags = bots.select("user_id", F.lit(True).alias("by_bot"))
    return (
        lookup(messages, bot_flags, ["user_id"], "left")
        .groupBy("channel_id", period_start("event_time", MINUTE).alias("start_window"))
        .agg(
            F.count_if(F.isnull("by_bot")).alias("message_count"),
            F.count("by_bot").alias("bot_messages"),
        )
    )


def minute_rates_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-minute message rates from the log, counting suspected bots separately."""
    messages = read_messages(spark, data_dir)
    bots = materialize(score_accounts(messages).filter("is_bot").select("user_id"))
    return count_without_bots(messages, bots)

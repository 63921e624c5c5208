"""Predict the probability that a past chatter returns to a channel the next day."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import (
    DAY,
    MICROS,
    floor_div,
    micros_between,
    utc_timestamp_literal,
)
from chattide.models.linear import DEFAULT_SPLIT, fit_linear_predictor
from chattide.operators.joins import lookup, sum_by_key
from chattide.sources.tables import read_messages
from chattide.workspace import (
    materialize,
    materialize_if_large,
    materialize_with_metric,
)

# Training on a single day would overfit to the channels that happened to be live that day.
TRAINING_DAYS = 3

_PAIR_KEYS = ["channel_id", "user_id"]
_FEATURES = {
    "volume": "ln(past_messages)",
    "habit": "ln(active_days)",
    "absence": "ln(days_away)",
    "home_share": "past_messages / user_messages",
    "user_pace": "ln(user_messages / history_days)",
    "channel_habit": "channel_days / history_days",
    "channel_size": "ln(channel_chatters)",
    "short_history": "1 / history_days",
}


def _build_point_in_time_features(
    daily_counts: DataFrame, first_day: int | None, training_days: int
) -> DataFrame:
    """Build features and the `returned` label per channel-user pair and as-of day (`today`).

    Features use only earlier days. Days are relative to the split, so `today` is 0 for prediction
    and negative for training.
    """
    snapshots = daily_counts.withColumn(
        "today", F.explode(F.lit(list(range(-training_days, 1))))
    )
    is_past = F.col("day") < F.col("today")
    pair_stats = materialize(
        snapshots.groupBy("today", *_PAIR_KEYS)
        .agg(
            F.sum(F.when(is_past, F.col("count"))).alias("past_messages"),
            F.count_if(is_past).alias("active_days"),
            (F.col("today") - F.max(F.when(is_past, F.col("day")))).alias("days_away"),
            F.bool_or(F.col("day") == F.col("today")).alias("returned"),
        )
        .filter("active_days > 0")
    )
    channel_keys = ["today", "channel_id"]
    user_keys = ["today", "user_id"]
    channel_stats = sum_by_key(
        channel_keys,
        pair_stats.selectExpr(*channel_keys, "1 AS channel_chatters"),
        snapshots.filter(is_past)
        .selectExpr(*channel_keys, "day", "1 AS channel_days")
        .distinct()
        .drop("day"),
    )
    user_stats = pair_stats.groupBy(*user_keys).agg(
        F.sum("past_messages").alias("user_messages")
    )
    with_channel_stats = materialize_if_large(
        lookup(pair_stats, materialize_if_large(channel_stats), channel_keys)
    )
    return (
        lookup(with_channel_stats, user_stats, user_keys)
        .withColumn("history_days", F.col("today") - F.lit(first_day))
        .withColumns({name: F.expr(formula) for name, formula in _FEATURES.items()})
    )


def predict_returns(
    messages: DataFrame, split: str, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Predict the 24-hour return probability for each channel-user pair seen before `split`.

    Fits a logistic regression on the last `training_days` before the split and scores the first
    day after it. `training_days` limits only the labelled rows: each day's features use the full
    history before that day.
    """
    day_offset = floor_div(
        micros_between(utc_timestamp_literal(split), "event_time"), DAY * MICROS
    )
    eligible_messages = messages.filter(F.isnotnull("user_id") & (day_offset <= 0))
    daily_counts = eligible_messages.groupBy(
        *_PAIR_KEYS, day_offset.alias("day")
    ).count()
    features = _build_point_in_time_features(
        *materialize_with_metric(daily_counts, F.min("day")), training_days
    )
    training_data = features.filter("today < 0").selectExpr(
        *_FEATURES, "double(returned) AS label"
    )
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.001)
    log_odds = fit_linear_predictor(regression, training_data, list(_FEATURES))
    if log_odds is None:
        probability = F.expr("active_days / (history_days + 2)")
    else:
        probability = 1 / (1 + F.exp(-log_odds))
    predictions = features.filter("today = 0").withColumn("probability", probability)
    return predictions.select(*_PAIR_KEYS, "past_messages", "returned", "probability")


def chatter_return_prediction(
    spark: SparkSession,
    data_dir: str,
    split: str = DEFAULT_SPLIT,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Predict how likely each of a channel's past chatters is to chat there the next day."""
    return predict_returns(read_messages(spark, data_dir), split, training_days)

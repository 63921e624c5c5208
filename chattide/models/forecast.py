"""Forecast each active channel's message count for the next minute from its recent rates."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    add_seconds,
    utc_timestamp_literal,
)
from chattide.models.linear import DEFAULT_SPLIT, fit_linear_predictor
from chattide.operators.ordered import with_range_totals
from chattide.sources.tables import read_table

# Window bounds in seconds, relative to the start of the current minute. The end is exclusive.
_LOOKBACK_WINDOWS = {
    "minute_before": (-MINUTE, 0),
    "five_before": (-5 * MINUTE, 0),
    "twenty_before": (-20 * MINUTE, 0),
}
_TARGET_WINDOW = {"next_count": (MINUTE, MINUTE + 1 / MICROS)}


def forecast_minutes(minute_rates: DataFrame, split: str) -> DataFrame:
    """Return the actual and predicted next-minute count for each minute from `split` onwards.

    The model regresses on the current count and lookback totals, so it learns that bursts decay.
    Busy minutes have higher variance and are downweighted so that a few do not dominate the fit.
    """
    windowed_rates = with_range_totals(
        minute_rates.select("channel_id", "start_window", "message_count"),
        ["channel_id"],
        "start_window",
        {**_LOOKBACK_WINDOWS, **_TARGET_WINDOW},
        slice_seconds=6 * HOUR,
        weight="message_count",
    )
    # Exclude the last minute before the split, as its label would leak from the test period.
    train_df = windowed_rates.filter(
        F.col("start_window") < add_seconds(utc_timestamp_literal(split), -MINUTE)
    )
    train_df = train_df.withColumns(
        {
            "label": F.col("next_count"),
            "weight": F.expr("1 / greatest(message_count, 1)"),
        }
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.01, solver="normal")
    forecast = fit_linear_predictor(
        estimator, train_df, ["message_count", *_LOOKBACK_WINDOWS]
    )
    if forecast is None:
        forecast = F.expr("(message_count + five_before / 5) / 2")
    return (
        windowed_rates.filter(F.col("start_window") >= utc_timestamp_literal(split))
        .withColumn("predicted_count", F.greatest(forecast, F.lit(0.0)))
        .drop(*_LOOKBACK_WINDOWS)
    )


def next_minute_forecast(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Train a model and forecast each active channel's message count for the next minute."""
    return forecast_minutes(read_table(spark, data_dir, schemas.MINUTE_RATES), split)

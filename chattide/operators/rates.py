"""Message counts in tumbling event-time windows, for both batch and streaming queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import period_number, period_start, add_seconds


@dataclass(frozen=True)
class Grain:
    """The window duration, watermark delay and output table of a rate aggregation."""

    seconds: int
    watermark: str
    table: str


PER_MINUTE = Grain(60, "2 minutes", schemas.MINUTE_RATES)
PER_FIVE_SECONDS = Grain(5, "30 seconds", schemas.FIVE_SECOND_RATES)
GRAINS = (PER_MINUTE, PER_FIVE_SECONDS)

RATE_KEY = ("channel_id", "start_window")
CHAT_GROUP_KEY = ("channel_id", "channel_name", "stream_id")


def with_window(
    events: DataFrame, grain: Grain, duration_seconds: int | None = None
) -> DataFrame:
    """Add `start_window` and the watermarked `window` used for streaming state eviction.

    A window starts every `grain.seconds`. A longer `duration_seconds` produces sliding windows,
    and each event is repeated for every window that contains it.

    The initial watermark is the Unix epoch, which would drop earlier events even in the first
    micro-batch, so their timestamps are clamped to the epoch for watermarking.
    """
    duration = duration_seconds or grain.seconds
    window = F.window("_clock", f"{duration} seconds", f"{grain.seconds} seconds")
    clamped_time = F.greatest("event_time", F.timestamp_seconds(F.lit(0)))
    pre_epoch_offset = (
        F.least(period_number("event_time", grain.seconds), F.lit(0)) * grain.seconds
    )
    return (
        events.withColumn("_clock", clamped_time)
        .withWatermark("_clock", grain.watermark)
        .select(*events.columns, window)
        .withColumn("start_window", add_seconds("window.start", pre_epoch_offset))
    )


def count_by_window(
    windowed: DataFrame, grain: Grain, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the rows from `with_window` per window and key, along with any extra aggregates."""
    watermark_cols = ["window"] if windowed.isStreaming else []
    return (
        windowed.groupBy(*watermark_cols, "start_window", *keys)
        .agg(F.count("*").alias("message_count"), *extra_aggs)
        .withColumn("end_window", add_seconds("start_window", grain.seconds))
        .drop("window")
    )


def count_by_chat_group(events: DataFrame, grain: Grain) -> DataFrame:
    """Count events per window, channel, channel name and session, including null keys."""
    counts = count_by_window(with_window(events, grain), grain, CHAT_GROUP_KEY)
    return counts.select("start_window", "end_window", *CHAT_GROUP_KEY, "message_count")


def compute_channel_rates(
    events: DataFrame, grain: Grain, order: Sequence[str]
) -> DataFrame:
    """Count events per channel and window for the rate table.

    The channel name and session come from the first event by `order`. Grouping by them instead
    would split a window in which either changes, and one row would overwrite the other in the
    table.
    """
    first_event = F.min(F.struct(*order, "channel_name", "stream_id")).alias("first")
    return count_by_window(
        with_window(events, grain), grain, ["channel_id"], first_event
    ).select(
        "channel_id",
        "first.channel_name",
        "first.stream_id",
        "start_window",
        "end_window",
        "message_count",
    )


def explode_by_grain(events: DataFrame) -> DataFrame:
    """Explode each event into one row per grain, so one aggregation can count all grains.

    Adds the `window_seconds` and `start_window` columns.
    """
    windows = [
        F.struct(
            F.lit(grain.seconds).alias("window_seconds"),
            period_start("event_time", grain.seconds).alias("start_window"),
        )
        for grain in GRAINS
    ]
    return events.select("*", F.inline(F.array(*windows)))

"""Find the peak activity window of a session or chatter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.functions.times import period_number, add_seconds
from chattide.operators.joins import lookup
from chattide.operators.ordered import with_range_totals
from chattide.operators.skew import estimate_splits_per_key


def find_peak_windows(
    messages: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Find the window with the most messages for each key, breaking ties by earliest start.

    Windows start at a message timestamp. Returns the window's `peak_start` and `peak_messages`,
    along with the key's `total_messages`.
    """
    slice_seconds = 4 * window_seconds
    event_counts = messages.select(*keys, "event_time", F.lit(1).alias("count"))
    if (
        estimate_splits_per_key(
            event_counts, [*keys, period_number("event_time", slice_seconds)]
        )
        is not None
    ):
        # Pre-aggregate by timestamp so that a skewed slice's row count is bounded by its duration.
        event_counts = event_counts.groupBy(*keys, "event_time").count()
    ranges = {"held": (0, window_seconds)}
    window_counts = with_range_totals(
        event_counts,
        keys,
        "event_time",
        ranges,
        slice_seconds=slice_seconds,
        weight="count",
    )
    return window_counts.groupBy(*keys).agg(
        F.min(F.struct(-F.col("held"), "event_time"))["event_time"].alias("peak_start"),
        F.max("held").alias("peak_messages"),
        F.sum("count").alias("total_messages"),
    )


def join_messages_to_windows(
    messages: DataFrame,
    peak_windows: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
) -> DataFrame:
    """Join messages to their key's peak window, keeping only those that fall within it."""
    event_time = F.col("event_time")
    in_window = (event_time >= F.col("peak_start")) & (
        event_time < add_seconds("peak_start", window_seconds)
    )
    return lookup(messages, peak_windows, keys).filter(in_window)

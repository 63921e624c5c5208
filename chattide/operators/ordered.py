"""Skew-resistant window calculations over ordered rows.

A window partitioned by channel sends all rows of the busiest channel to one task. These operators
split hot keys into range slices that are processed in parallel, and exchange only one summary row
per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chattide.functions.times import MICROS, floor_div, micros_between, period_number
from chattide.operators.joins import salted_join, union_by_name
from chattide.operators.skew import estimate_splits_by_weight, skimmed, range_slice_id
from chattide.sizes import is_small


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over the rows preceding (or, if `ahead`, following) the current row.

    `fold` aggregates `value` over a window frame, and `summarize` aggregates it over a whole slice
    given the sort key. `combine` merges the result from the row's own slice with the result from
    the other slices.
    """

    value: Column | str
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def previous(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return _nearest_non_null_measure(value, F.max_by, ahead=False)


def following(value: Column | str) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return _nearest_non_null_measure(value, F.min_by, ahead=True)


def _nearest_non_null_measure(
    value: Column | str, agg_func, ahead: bool
) -> WindowMeasure:
    return WindowMeasure(
        value,
        fold=lambda column: F.last(column, ignorenulls=True),
        summarize=lambda column, order: agg_func(
            column, F.when(column.isNotNull(), order)
        ),
        combine=F.coalesce,
        ahead=ahead,
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows."""
    return WindowMeasure(value, F.max, lambda column, _: F.max(column), F.greatest)


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows (0 for the first row)."""
    return _running_sum_measure(value, ahead=False)


def sum_after(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the following rows (0 for the last row)."""
    return _running_sum_measure(value, ahead=True)


def _running_sum_measure(value: Column | str, ahead: bool) -> WindowMeasure:
    return WindowMeasure(
        value,
        fold=F.sum,
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        ahead=ahead,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, computed over the key's other rows sorted by `order`.

    Keys must not be null. If `rows` is large or `keys` is empty, the input is sampled for planning.
    It is scanned again if there is a hot key, so materialize expensive inputs.
    """
    if keys and is_small(rows):
        return _compute_running_aggregates(rows, keys, order, None, measures)
    with skimmed(
        rows.select(*{name.partition(".")[0] for name in (*keys, *order)})
    ) as sample:
        return _compute_running_aggregates(
            rows, keys, order, _slice_hot_keys(sample, keys, order), measures
        )


def _slice_hot_keys(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return a slice ID expression for hot-key rows, or None if there are no hot keys."""
    num_splits = estimate_splits_by_weight(sample, keys, F.col("_weight"))
    return (
        None
        if num_splits is None
        else range_slice_id(sample, [*keys, *order], num_splits > 1)
    )


def _compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column | None,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    sort_key = F.struct(*order)
    value_cols = {}
    local_cols = {}
    slice_aggs = []
    carry_cols = []
    result_cols = []
    for name, measure in measures.items():
        value_name = f"_value_{name}"
        local_name = f"_near_{name}"
        carry_name = f"_far_{name}"
        window_agg = measure.fold(F.col(value_name))
        value_cols[value_name] = _to_column(measure.value)
        local_cols[local_name] = window_agg.over(
            _preceding_rows_window(slice_keys, order, measure.ahead)
        )
        slice_aggs.append(
            measure.summarize(F.col(value_name), sort_key).alias(value_name)
        )
        carry_cols.append(
            window_agg.over(
                _preceding_rows_window(keys, ["_slice"], measure.ahead)
            ).alias(carry_name)
        )
        result_cols.append(
            measure.combine(F.col(local_name), F.col(carry_name)).alias(name)
        )

    if slice_id is None:
        unsliced = rows.withColumns({"_slice": F.lit(0), **value_cols}).withColumns(
            local_cols
        )
        null_carry_cols = {f"_far_{name}": F.lit(None) for name in measures}
        return unsliced.withColumns(null_carry_cols).select(*rows.columns, *result_cols)

    sliced = rows.withColumns({"_slice": slice_id, **value_cols})
    hot_key_rows = sliced.filter(F.isnotnull("_slice"))
    carry_by_slice = (
        hot_key_rows.groupBy(*slice_keys)
        .agg(*slice_aggs)
        .select(*slice_keys, *carry_cols)
    )
    return (
        sliced.withColumns(local_cols)
        .join(carry_by_slice, slice_keys, "left")
        .select(*rows.columns, *result_cols)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str], ahead: bool
) -> WindowSpec:
    # Reverse the sort to look ahead: a growing frame costs O(1) per row, a shrinking one O(n).
    direction = F.desc if ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_order: Sequence[str],
    *,
    strict: bool = False,
    ahead: bool = False,
) -> DataFrame:
    """Add a `match` struct holding the key's latest `history` row at or before `time_col`.

    `history_order` lists the history's timestamp column followed by its tie-breakers. With `ahead`,
    match the first row at or after that time instead. With `strict`, exclude equal timestamps.
    Both sides are unioned into one timeline, so the cost is linear in their sizes. Timestamps and
    the history's keys must not be null.
    """
    history_cols = [name for name in history.columns if name not in keys]
    history_first = strict == ahead
    history_entries = history.select(
        *keys,
        F.col(history_order[0]).alias("_time"),
        F.lit(-1 if history_first else 1).alias("_side"),
        F.struct(*dict.fromkeys([*history_order, *history_cols])).alias("_entry"),
    )
    order = ["_time", "_side", *(f"_entry.{name}" for name in history_order[1:])]

    def union_with_history(left: DataFrame) -> DataFrame:
        return union_by_name(
            left.withColumns({"_time": F.col(time_col), "_side": F.lit(0)}),
            history_entries,
        )

    def with_match(left: DataFrame, slice_id: Column | None) -> DataFrame:
        measures = {"match": (following if ahead else previous)("_entry")}
        matched = _compute_running_aggregates(
            union_with_history(left), keys, order, slice_id, measures
        )
        return matched.filter(F.col("_side") == 0).select(*left.columns, "match")

    if keys and is_small(union_with_history(rows)):
        return with_match(rows, None)
    join_keys = [*keys, time_col]
    with skimmed(union_with_history(rows.select(*join_keys))) as sample:
        slice_id = _slice_hot_keys(sample, keys, order)
        num_salts = estimate_splits_by_weight(
            sample.filter("_side = 0"), join_keys, F.col("_weight")
        )
    if num_salts is None:
        return with_match(rows, slice_id)
    # Rows with the same key and timestamp, such as duplicates, cannot be split by range.
    # Match each distinct (key, timestamp) once and join the results back.
    matches = with_match(rows.select(*join_keys).distinct(), slice_id)
    return salted_join(rows, matches, join_keys, num_salts, "left").select(
        *rows.columns, "match"
    )


def with_range_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ranges: Mapping[str, tuple[float, float]],
    *,
    slice_seconds: int,
    weight: str | None = None,
) -> DataFrame:
    """Add a column per time range with the count (or total `weight`) of the key's rows in it.

    Each range is a half-open [start, end) interval in seconds relative to the row's timestamp. Rows
    near a slice boundary are replicated into the adjacent slice. Each total is the difference of
    two running sums, so the cost per row does not depend on event density.
    """
    offsets = [
        round(seconds * MICROS) for bounds in ranges.values() for seconds in bounds
    ]
    micros = F.col("_micros")
    slice_micros = slice_seconds * MICROS
    target_slices = F.sequence(
        floor_div(micros - max(max(offsets) - 1, 0), slice_micros),
        floor_div(micros - min(*offsets, 0), slice_micros),
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("_micros")

    def total_before(seconds: float) -> Column:
        frame = window.rangeBetween(
            Window.unboundedPreceding, round(seconds * MICROS) - 1
        )
        return F.zeroifnull(F.sum(weight or F.lit(1)).over(frame))

    totals = {
        name: total_before(end) - total_before(start)
        for name, (start, end) in ranges.items()
    }
    return (
        rows.withColumn("_micros", F.unix_micros(time_col))
        .withColumn("_slice", F.explode(target_slices))
        .withColumns(totals)
        .filter(F.col("_slice") == floor_div(micros, slice_micros))
        .drop("_micros", "_slice")
    )


def bucket_activity(
    rows: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate `first_time`, `last_time` and `row_count` per key and time bucket (`cell`).

    Buckets are `gap_seconds` wide, so no gap within a bucket can exceed that threshold. This lets
    `with_run_start` sessionize buckets instead of individual rows.
    """
    return rows.groupBy(*keys, period_number(time_col, gap_seconds).alias("cell")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.count("*").alias("row_count"),
    )


def with_run_start(
    buckets: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Sessionize activity buckets into runs and add each run's start time as `run_start`.

    A gap longer than `gap_seconds` starts a new run. A key has at most one bucket per `gap_seconds`
    of elapsed time, regardless of its row count.
    """
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_run = micros_between(previous_end, "first_time") <= gap_seconds * MICROS
    run_starts = buckets.withColumn(
        "run_start", F.when(is_same_run, None).otherwise(F.col("first_time"))
    )
    return run_starts.withColumn("run_start", F.max("run_start").over(window))


def get_time_bounds(rows: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of `time_col` as literals, so that filters on them can skip files."""
    micros = F.unix_micros(time_col)
    bounds = rows.agg(F.min(micros), F.max(micros)).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return min_time, max_time

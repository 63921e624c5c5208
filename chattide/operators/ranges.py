"""Exact distinct counts over time ranges, without joining each row to every range containing it.

A range's distinct count is its row count minus the repeats whose previous occurrence is also in the
range. The row count is the difference of two running counts. A repeat must meet two conditions: its
previous occurrence is at or after the range start, and the repeat itself is before the range end.
A number greater than a bound shares its binary prefix up to a bit where the number has a 1 and the
bound a 0. The first condition therefore selects one group per bit, and the second becomes a running
count within each group (Bentley, 1980).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.functions.times import micros_between
from chattide.operators.joins import lookup, union_by_name
from chattide.operators.ordered import previous, with_window_measures, sum_before
from chattide.workspace import materialize


def count_distinct_in_ranges(
    df: DataFrame, ranges: DataFrame, key: str, value_col: str, time_col: str
) -> DataFrame:
    """Add `distinct_values` to each range: the key's distinct count of `value_col` within it.

    Rows of `ranges` must be unique. Ranges are half-open, [`begin`, `end`), and those without a
    positive duration are dropped.
    """
    ranges = ranges.filter(F.col("begin") < F.col("end"))
    key_bounds = materialize(
        ranges.groupBy(key).agg(
            F.min("begin").alias("origin"), F.max("end").alias("horizon")
        )
    )
    # Use a plain join and let Spark handle any skew, so that an expensive input is read only once.
    in_bounds = (F.col("origin") <= F.col(time_col)) & (
        F.col(time_col) < F.col("horizon")
    )
    events = materialize(
        df.select(key, value_col, time_col).join(key_bounds, key).filter(in_bounds)
    ).distinct()
    repeated_values = events.groupBy(key, value_col).count().filter("count > 1")
    repeated_events = materialize(
        events.join(repeated_values, [key, value_col], "left_semi")
    )
    repeated_events = with_window_measures(
        repeated_events, [key, value_col], [time_col], former=previous(time_col)
    )
    query_ranges = lookup(
        ranges.withColumn("range", F.struct(*ranges.columns)), key_bounds, [key]
    )

    # The total row count uses its own group, with -1 as a sentinel bit position.
    row_count_group = F.expr("array(struct(-1 AS bit, 0L AS prefix))")
    repeat_prefixes = _bit_prefixes(micros_between("origin", "former") + 1, digit=1)
    begin_prefixes = _bit_prefixes(micros_between("origin", "begin"), digit=0)

    def build_boundary_rows(boundary_col: str, groups: Column, sign: int) -> DataFrame:
        signed = query_ranges.withColumns(
            {time_col: F.col(boundary_col), "sign": F.lit(sign)}
        )
        return signed.select(key, time_col, F.inline(groups), "range", "sign")

    timeline = materialize(
        union_by_name(
            events.select(key, time_col, F.inline(row_count_group)),
            repeated_events.select(key, time_col, F.inline(repeat_prefixes)),
            build_boundary_rows("begin", row_count_group, -1),
            build_boundary_rows("end", F.concat(row_count_group, begin_prefixes), 1),
        ).withColumn("is_row", F.isnull("range"))
    )
    weight = F.when(F.col("is_row"), F.when(F.col("bit") < 0, 1).otherwise(-1))
    running_counts = with_window_measures(
        timeline,
        [key, "bit", "prefix"],
        [time_col, "is_row"],
        so_far=sum_before(weight),
    )
    return (
        running_counts.filter(~F.col("is_row"))
        .groupBy("range")
        .agg(F.sum(F.col("sign") * F.col("so_far")).alias("distinct_values"))
        .select("range.*", "distinct_values")
    )


def _bit_prefixes(number: Column, digit: int) -> Column:
    """Return a (`bit`, `prefix`) struct for each bit of `number` that equals `digit`.

    `prefix` holds the higher-order bits. A null `number` yields an empty array.
    """
    top_bit = F.ceil(F.log2(micros_between("origin", "horizon") + 1)).cast("int")
    bits = F.filter(
        F.sequence(F.lit(0), top_bit), lambda bit: F.bit_get(number, bit) == digit
    )
    return F.transform(
        bits,
        lambda bit: F.struct(
            bit.alias("bit"),
            F.call_function("shiftright", number, bit + 1).alias("prefix"),
        ),
    )

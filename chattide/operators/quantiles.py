"""Exact percentiles for large groups, without sorting or collecting a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattide.functions.times import floor_div
from chattide.operators.joins import lookup
from chattide.workspace import materialize

# Values are bucketed by this many leading bits, giving a relative bucket width of about 0.1%.
_BUCKET_BITS = 11


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the integer `value_col` at rank ceil(percent * n / 100) per key and `percent`.

    The first pass builds a histogram to find the bucket containing each target rank. The second
    pass counts the rows per distinct value in only those buckets.
    """
    bucketed = df.select(
        *keys, value_col, _value_bucket(F.col(value_col)).alias("band")
    )
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    target_buckets = (
        _with_preceding_count(bucketed.groupBy(*keys, "band").count(), keys, "band")
        .withColumn("size", group_size)
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn(
            "rank",
            floor_div(F.col("percent") * F.col("size") + 99, 100) - F.col("below"),
        )
        .filter("rank BETWEEN 1 AND count")
        .select(*keys, "band", "percent", "rank")
    )
    group_keys = [*keys, "percent", "rank"]
    value_counts = (
        lookup(bucketed, materialize(target_buckets), [*keys, "band"])
        .groupBy(*group_keys, value_col)
        .count()
    )
    matches = _with_preceding_count(value_counts, group_keys, value_col).filter(
        "rank - below BETWEEN 1 AND count"
    )
    return matches.select(*keys, "percent", value_col)


def _value_bucket(value: Column) -> Column:
    bit_length = F.floor(F.log2(F.abs(value))) + 1
    shift = F.greatest(bit_length - _BUCKET_BITS, F.lit(0)).cast("int")
    return F.call_function(
        "shiftleft", F.call_function("shiftright", value, shift), shift
    )


def _with_preceding_count(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(order_col))
    return counts.withColumn("below", cumulative_count - F.col("count"))

"""Detect hot keys and compute range boundaries for splitting them across tasks."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chattide.sizes import is_small
from chattide.workspace import cached

# Keys are counted in this many hash buckets, which bounds the cost of hot key detection.
_KEY_BUCKETS = 65_536
# A key is hot if it would fill more than this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.5
# Slices vary in size and are hash partitioned, so each partition needs several to balance the load.
_SLICES_PER_PARTITION = 16
# Sampling keeps this many rows from the start of each partition, then a decreasing fraction.
_SAMPLE_ROWS = 1024


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_splits_per_key(
    rows: DataFrame, keys: Sequence[Column | str]
) -> Column | None:
    """Return an expression for the number of splits per key, which is 1 unless the key is hot.

    Returns None if no key needs splitting. Scans the key columns once unless `rows` is small.
    If `keys` is empty, all rows form a single group, which is always split.
    """
    return (
        None
        if keys and is_small(rows)
        else estimate_splits_by_weight(rows, keys, F.lit(1))
    )


@contextmanager
def skimmed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a small, single-pass sample for planning, in which each row represents `_weight` rows.

    No sampling fraction is needed up front, because a row's sampling probability decreases with
    its index in the partition.
    """
    row_index = F.monotonically_increasing_id() % 2**33
    weighted = rows.withColumn(
        "_weight", F.greatest(row_index / _SAMPLE_ROWS, F.lit(1.0))
    )
    with cached(weighted.filter(F.rand(0) * F.col("_weight") < 1)) as sample:
        yield sample


def estimate_splits_by_weight(
    rows: DataFrame, keys: Sequence[Column | str], weight: Column
) -> Column | None:
    """Like `estimate_splits_per_key`, but each input row represents `weight` rows."""
    max_splits = math.ceil(_get_shuffle_partitions(rows) / _HOT_KEY_PARTITION_FRACTION)
    if not keys:
        return F.lit(max_splits)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS)).cast("int")
    buckets_by_size = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    )
    total, largest_buckets = (
        rows.groupBy(bucket.alias("bucket"))
        .agg(F.sum(weight).alias("count"))
        .agg(F.sum("count"), F.slice(buckets_by_size, 1, max_splits))
        .first()
    )
    hot_buckets = {
        key: math.ceil(max_splits * size / total)
        for size, key in largest_buckets
        if max_splits * size > total
    }
    if not hot_buckets:
        return None
    # Spark map lookups are linear, so put the largest buckets first and guard with a set check.
    splits_by_bucket = F.expr(
        f"map({', '.join(f'{key}, {count}' for key, count in hot_buckets.items())})"
    )
    return F.when(bucket.isin(*hot_buckets), splits_by_bucket[bucket]).otherwise(1)


def range_slice_id(
    sample: DataFrame, order: Sequence[str], is_hot_key: Column
) -> Column:
    """Return a slice ID expression that range-partitions hot-key rows, non-decreasing in `order`.

    Boundaries are drawn from the sample produced by `skimmed`, so they follow the row density, even
    within one timestamp. Their number depends on the shuffle partition count, not the data size.
    Each row's slice is found by binary search over the boundaries.
    """
    sort_cols = [
        F.unix_micros(name) if dtype == "timestamp" else F.col(name)
        for name, (_, dtype) in zip(order, sample.select(*order).dtypes)
    ]
    sort_key = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(sort_cols)))
    total_weight = sample.agg(F.sum("_weight")).first()[0] or 1
    probability = F.col("_weight") * (
        _SLICES_PER_PARTITION * _get_shuffle_partitions(sample) / total_weight
    )
    sampled_bounds = sample.filter(is_hot_key & (F.rand(2**32) < probability)).select(
        sort_key.alias("cut")
    )
    sorted_bounds = F.sort_array(F.collect_set("cut"))
    bounds_json, num_bounds = sampled_bounds.agg(
        F.to_json(sorted_bounds), F.size(sorted_bounds)
    ).first()
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(sampled_bounds.schema["cut"].dataType)
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [2**bit for bit in range(num_bounds.bit_length(), -1, -1)]
    return F.when(is_hot_key, F.aggregate(F.lit(steps), F.lit(0), advance_search))

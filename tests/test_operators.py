"""Test the skew-resistant operators against brute force, using small- and large-table plans."""

import math
import random

import pytest
from pyspark.sql import functions as F

from chattide.operators.joins import anti_join_history, lookup, tiled_join
from chattide.operators.ordered import (
    as_of_join,
    following,
    max_before,
    previous,
    with_window_measures,
    sum_after,
    sum_before,
    with_range_totals,
)
from chattide.operators.quantiles import exact_percentiles
from chattide.operators.ranges import count_distinct_in_ranges
from tests.compare import assert_same_table, get_physical_plan, values
from tests.made_up import at

TIMELINE_SCHEMA = "id long, key string, time timestamp, value long"


def generate_timeline_rows(row_count: int, seed: int) -> list[tuple]:
    """Generate `TIMELINE_SCHEMA` rows (times in seconds) with many ties, nulls and one hot key."""
    rng = random.Random(seed)
    keys = ["busy"] * 20 + list("abcdefghijklmnopqrst")
    return [
        (n, rng.choice(keys), rng.randrange(-40, 40) / 4, rng.choice([None, *range(9)]))
        for n in range(row_count)
    ]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(n, key, at(time), v) for n, key, time, v in rows], TIMELINE_SCHEMA
    )


def stored(spark, df, path):
    """Round-trip a DataFrame through Parquet so that Spark has size statistics for it."""
    df.write.parquet(str(path))
    return spark.read.parquet(str(path))


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_brute_force(either_spark, tmp_path, keys):
    rows = generate_timeline_rows(300, seed=1)
    expected = []
    for row_id, key, time, _ in rows:
        partition_rows = sorted(
            (t, n, v) for n, k, t, v in rows if v is not None and (k == key or not keys)
        )
        before = [v for t, n, v in partition_rows if (t, n) < (time, row_id)]
        after = [v for t, n, v in partition_rows if (t, n) > (time, row_id)]
        nearest = (before[-1] if before else None, after[0] if after else None)
        expected.append(
            (row_id, *nearest, max(before, default=None), sum(before), sum(after))
        )
    measures = {
        "previous": previous("value"),
        "following": following("value"),
        "greatest": max_before("value"),
        "before": sum_before("value"),
        "after": sum_after("value"),
    }
    df = stored(either_spark, frame(either_spark, rows), tmp_path / "rows")
    assert (
        values(
            with_window_measures(df, keys, ["time", "id"], **measures), "id", *measures
        )
        == expected
    )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_join_matches_brute_force(spark_at_scale, strict, ahead):
    rows = generate_timeline_rows(200, seed=2)
    history = generate_timeline_rows(100, seed=3)
    expected = []
    for row_id, key, time, _ in rows:
        candidates = [
            (t, n)
            for n, k, t, _ in history
            if k == key and ((t > time) == ahead if t != time else not strict)
        ]
        expected.append(
            (row_id, (min if ahead else max)(candidates, default=(0, None))[1])
        )
    inputs = frame(spark_at_scale, rows), frame(spark_at_scale, history)
    joined_df = as_of_join(
        *inputs, ["key"], "time", ["time", "id"], strict=strict, ahead=ahead
    )
    assert values(joined_df.select("id", F.col("match.id").alias("match"))) == expected


def test_range_totals_match_brute_force(spark):
    rows = generate_timeline_rows(300, seed=4)
    ranges = {"ahead": (0, 3), "behind": (-5, 0), "later": (2, 2.25)}

    def sum_in_range(key: str, begin: float, end: float) -> int:
        return sum(v or 0 for _, k, t, v in rows if k == key and begin <= t < end)

    expected = [
        (
            row_id,
            *(
                sum_in_range(key, time + begin, time + end)
                for begin, end in ranges.values()
            ),
        )
        for row_id, key, time, _ in rows
    ]
    df = frame(spark, rows)
    totals_df = with_range_totals(
        df, ["key"], "time", ranges, slice_seconds=2, weight="value"
    )
    assert values(totals_df, "id", *ranges) == expected


def test_counts_distinct_values_in_nested_and_overlapping_ranges(either_spark):
    rows = [
        (n, key, time, n % 40)
        for n, key, time, _ in generate_timeline_rows(400, seed=5)
    ]
    ranges = [
        (n, key, time, time + (v or 0) ** 2 / 4)
        for n, key, time, v in generate_timeline_rows(150, seed=6)
    ]
    ranges.append((150, "a", -1e9, 1e9))
    expected = [
        (range_id, len({v for _, k, t, v in rows if k == key and begin <= t < end}))
        for range_id, key, begin, end in ranges
        if begin < end
    ]
    ranges_df = either_spark.createDataFrame(
        [(range_id, key, at(begin), at(end)) for range_id, key, begin, end in ranges],
        "id long, key string, begin timestamp, end timestamp",
    )
    counts_df = count_distinct_in_ranges(
        frame(either_spark, rows), ranges_df, "key", "value", "time"
    )
    assert values(counts_df, "id", "distinct_values") == expected


def test_exact_percentiles(either_spark):
    rng = random.Random(7)
    groups = {
        "single": [5],
        "ties": [0] * 70 + [1] * 30,
        "dense": [2_000_000 + rng.randrange(3000) for _ in range(999)],
        "wide": [
            rng.randrange(-(2**40), 2**40) >> rng.randrange(40) for _ in range(500)
        ],
    }
    expected = sorted(
        (
            key,
            percentile,
            sorted(samples)[math.ceil(percentile * len(samples) / 100) - 1],
        )
        for key, samples in groups.items()
        for percentile in (1, 50, 70, 99)
    )
    rows = [(key, value) for key, samples in groups.items() for value in samples]
    df = either_spark.createDataFrame(rows, "key string, value long")
    assert values(exact_percentiles(df, ["key"], "value", [1, 50, 70, 99])) == expected


def skewed_df(spark):
    """Return a DataFrame in which half of the rows share one key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    return spark.range(0, 20_000, numPartitions=8).selectExpr(key_expr)


def get_largest_partition_fraction(df) -> float:
    sizes = [
        size for (size,) in values(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark_at_scale, how):
    df = skewed_df(spark_at_scale)
    dimension_df = spark_at_scale.range(0, 20_000, 3).selectExpr(
        "id AS key", "explode(array(1, 2))"
    )
    assert_same_table(
        lookup(df, dimension_df, ["key"], how), df.join(dimension_df, "key", how)
    )


@pytest.fixture
def sixteen_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def test_lookup_avoids_skew_from_duplicate_rows(sixteen_tasks):
    df = skewed_df(sixteen_tasks)
    dimension_df = sixteen_tasks.range(20_000).toDF("key")
    assert get_largest_partition_fraction(df.join(dimension_df, "key", "left")) > 0.5
    assert (
        get_largest_partition_fraction(lookup(df, dimension_df, ["key"], "left")) < 0.25
    )


def test_lookup_avoids_skew_from_hot_key_in_one_input_partition(sixteen_tasks):
    df = sixteen_tasks.range(0, 20_000, numPartitions=2).selectExpr(
        "id", "least(id, 10000) key"
    )
    assert (
        get_largest_partition_fraction(
            lookup(df, sixteen_tasks.range(20_000).toDF("key"), ["key"])
        )
        < 0.25
    )


def test_tiled_join_avoids_skew_from_hot_key(sixteen_tasks):
    inputs = (
        sixteen_tasks.range(1500).selectExpr(f"id {alias}", "least(id, 900) key")
        for alias in "ab"
    )
    pairs_df = tiled_join(*inputs, ["key"])
    assert pairs_df.distinct().count() == pairs_df.count() == 900 + 600**2
    assert get_largest_partition_fraction(pairs_df) < 0.4


def test_time_slice_planning_scans_input_once(sixteen_tasks):
    rows_read = sixteen_tasks.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda row_id: rows_read.add(1) or row_id % 2 * row_id, "long")
    df = sixteen_tasks.range(9000).select(
        counting_udf("id").alias("key"), F.lit(at(0)).alias("time")
    )
    with_window_measures(df, ["key"], ["time"], number=sum_before(F.lit(1)))
    assert rows_read.value == 9000
    history_df = sixteen_tasks.range(9).toDF("key").withColumn("since", F.lit(at(0)))
    as_of_join(df, history_df, ["key"], "time", ["since"])
    assert rows_read.value == 2 * 9000


def test_window_measures_avoid_skew_from_hot_key(sixteen_tasks):
    df = sixteen_tasks.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "timestamp_millis(id * 10) AS time"
    )
    numbered_df = with_window_measures(
        df, ["key"], ["time"], number=sum_before(F.lit(1))
    )
    assert get_largest_partition_fraction(numbered_df.filter("number >= 0")) < 0.15


def test_window_measures_avoid_skew_from_tied_timestamps(sixteen_tasks):
    df = sixteen_tasks.range(20_000).selectExpr(
        "id", "timestamp_micros(least(id, 777)) AS time"
    )
    numbered_df = with_window_measures(
        df, [], ["time", "id"], number=sum_before(F.lit(1))
    ).filter("number = id")
    assert numbered_df.count() == 20_000
    assert get_largest_partition_fraction(numbered_df) < 0.15
    assert "from_json" not in get_physical_plan(
        numbered_df
    ), "the cuts must be decoded once, not for each row"


def test_as_of_join_avoids_skew_from_duplicate_rows(sixteen_tasks):
    df = skewed_df(sixteen_tasks).withColumn("time", F.lit(at(5)))
    history_df = (
        sixteen_tasks.range(20_000).toDF("key").withColumn("since", F.lit(at(5)))
    )
    joined_df = as_of_join(df, history_df, ["key"], "time", ["since"])
    assert get_largest_partition_fraction(joined_df.filter(F.isnotnull("match"))) < 0.25
    expected_df = df.withColumn("since", F.when(F.isnotnull("key"), F.col("time")))
    assert_same_table(joined_df.select("key", "time", "match.since"), expected_df)


def test_anti_join_of_small_batch_does_not_shuffle_history(spark, tmp_path):
    history_df = spark.range(10**7).selectExpr("id AS key", "id AS other")
    incoming_df = stored(
        spark, spark.range(10**7 - 2, 10**7 + 2).toDF("key"), tmp_path / "rows"
    )
    unmatched_df = anti_join_history(incoming_df, history_df, ["key"])
    assert values(unmatched_df) == [(10**7,), (10**7 + 1,)]
    assert "LeftSemi, BuildRight" in get_physical_plan(unmatched_df)

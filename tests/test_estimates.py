"""Test that the approximate jobs stay within their documented error bounds."""

import bisect
import itertools
import random

import pytest

from chattide import schemas
from chattide.plans.audiences import estimate_audience_similarity
from chattide.plans.estimates import (
    approx_unique_chatters,
    combine_sketches,
    build_daily_sketches,
)
from chattide.sql_text import with_shared_ctes
from tests.compare import assert_same_table, fetch_sql_rows, values
from tests.made_up import make_dataframe, message


def assert_close_counts(estimates: dict, exact: dict) -> None:
    """Assert exact message counts, and distinct chatters within 5% or 2, whichever is larger."""
    assert estimates.keys() == exact.keys()
    for key, (message_count, chatter_count) in exact.items():
        assert estimates[key][0] == message_count
        assert abs(estimates[key][1] - chatter_count) <= max(0.05 * chatter_count, 2)


def test_unique_chatters_are_within_tolerance(results):
    exact = fetch_sql_rows(
        results.data_dir,
        """SELECT channel_id, timezone('UTC', event_time)::DATE AS day, count(*) AS messages,
            count(DISTINCT user_id)
        FROM chat_messages WHERE user_id IS NOT NULL GROUP BY CUBE (channel_id, day)""",
    )
    estimates = [tuple(row.values()) for row in results.rows("approx_unique_chatters")]
    assert len(estimates) == len(exact)
    assert_close_counts(
        {row[:2]: row[2:] for row in estimates}, {row[:2]: row[2:] for row in exact}
    )


def test_persisted_sketches_reproduce_totals(spark, sample_dir, tmp_path):
    totals_df = approx_unique_chatters(spark, sample_dir, str(tmp_path))
    sketches_df = spark.read.parquet(f"{tmp_path}/chatter_sketches.parquet")
    assert_same_table(combine_sketches(sketches_df), totals_df)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    messages_df = spark.range(300_000).selectExpr(
        "'42' AS channel_id", "string(id % 200000) AS user_id", "now() AS event_time"
    )
    sketches_df = build_daily_sketches(messages_df)
    assert len(sketches_df.first()["sketch"]) < 10_000
    assert (
        values(combine_sketches(sketches_df), "chatters")
        == [pytest.approx((200_000,), 0.05)] * 4
    )


def test_active_chatters_are_within_tolerance(results):
    statement = """SELECT channel_id, time_bucket(to_minutes(1), event_time) AS start_window,
        count(*) AS messages, count(DISTINCT user_id) FROM shared_events GROUP BY ALL"""
    exact = fetch_sql_rows(results.data_dir, with_shared_ctes(statement))
    estimates = [
        tuple(row.values()) for row in results.rows("stream_approx_active_chatters")
    ]
    assert_close_counts(
        {row[:2]: row[2:] for row in estimates}, {row[:2]: row[2:] for row in exact}
    )


def test_lag_quantiles_are_within_rank_tolerance(results):
    statement = """SELECT channel_id, list_sort(list(epoch_us(ingested_at) - epoch_us(event_time)))
        FROM chat_messages GROUP BY ROLLUP (channel_id)"""
    lags_by_channel = {
        channel: lags or []
        for channel, lags in fetch_sql_rows(results.data_dir, statement)
    }
    rows = results.rows("approx_ingest_lag_quantiles")
    assert {row["channel_id"]: row["messages"] for row in rows} == {
        channel: len(lags) for channel, lags in lags_by_channel.items()
    }
    for row in (row for row in rows if row["messages"]):
        sorted_lags = lags_by_channel[row["channel_id"]]
        count = row["messages"]
        for percentile in (50, 95, 99):
            lag = row[f"p{percentile}_micros"]
            min_rank = bisect.bisect_left(sorted_lags, lag) + 1
            max_rank = bisect.bisect_right(sorted_lags, lag)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * count / 100
                <= max_rank + tolerance
            )


def test_frequent_lines_match_exact_counts(results):
    statement = """SELECT text_message, count(*) AS n FROM chat_messages
        WHERE text_message IS NOT NULL GROUP BY text_message QUALIFY 500 * n >= sum(n) OVER ()"""
    actual = [tuple(row.values()) for row in results.rows("approx_frequent_lines")]
    assert sorted(actual) == sorted(fetch_sql_rows(results.data_dir, statement))


def assert_close_similarities(estimates: dict, exact: dict) -> None:
    similar_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.2}
    assert len(similar_pairs - estimates.keys()) <= len(similar_pairs) // 20
    for pair, similarity in estimates.items():
        assert exact[pair] >= 0.1 and abs(similarity - exact[pair]) <= 0.05


def test_channel_similarities_are_within_tolerance(results):
    statement = """SELECT channel_a, channel_b, shared / (chatters_a + chatters_b - shared)
        FROM shared_overlaps WHERE least(chatters_a, chatters_b) >= 10"""
    exact = {
        (a, b): jaccard
        for a, b, jaccard in fetch_sql_rows(
            results.data_dir, with_shared_ctes(statement)
        )
    }
    estimates = [tuple(row.values()) for row in results.rows("approx_similar_channels")]
    assert_close_similarities({(a, b): jaccard for a, b, jaccard in estimates}, exact)


def test_similar_channels_with_subset_audiences(spark):
    """Each small audience is a 20% subset of a large one, active in more channels than the rest."""
    users_df = spark.range(100 * 500).selectExpr(
        "id", "id div 500 AS family", "id % 500 AS n"
    )
    memberships_df = users_df.selectExpr(
        "*", "explode(slice(array('a', 'b', 'c'), 1, if(n < 100, 3, 2))) c"
    )
    similarities_df = estimate_audience_similarity(
        memberships_df.selectExpr("family || c AS channel_id", "string(id) user_id")
    )
    assert dict(values(similarities_df.groupBy("similarity").count())) == {
        0.2: 200,
        1: 100,
    }


def test_similar_channels_with_audiences_exceeding_sketch_size(spark):
    rng = random.Random(3)
    audiences = {
        f"c{i}": {"bot", *map(str, rng.sample(range(population_size), 3000))}
        for i, population_size in enumerate([4000, 5000, 7000, 9000, 9000, 40_000])
    }
    rows = [
        message(f"{channel}-{user}", 0, channel_id=channel, user_id=user)
        for channel, users in audiences.items()
        for user in users
    ]
    exact = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in itertools.combinations(audiences, 2)
    }
    estimates = values(
        estimate_audience_similarity(make_dataframe(spark, schemas.MESSAGES, rows))
    )
    assert_close_similarities({(a, b): jaccard for a, b, jaccard in estimates}, exact)

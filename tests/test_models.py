"""Tests that models beat simple baselines on held-out data, avoid leakage and are deterministic.

The chat messages in this file are synthetic.
"""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import utc_timestamp_literal
from chattide.models import recommendations
from chattide.models.bots import count_without_bots, score_accounts
from chattide.models.forecast import forecast_minutes
from chattide.models.learned_bots import learned_bot_scores
from chattide.models.linear import DEFAULT_SPLIT
from chattide.models.recommendations import channel_recommendations, recommend_channels
from chattide.models.returns import predict_returns
from chattide.models.shapes import cluster_shapes, session_shapes
from chattide.models.themes import compute_theme_distributions
from chattide.operators import joins
from chattide.sources.tables import read_messages, read_sessions, read_table
from tests.compare import assert_same_table, run_sql, fetch_sql_rows, values
from tests.made_up import make_dataframe, message, make_rate_row, session
from tests.odd_tables import BOT_USER_ID, SECONDS_PER_DAY

SPLIT_TIMESTAMP_SQL = f"TIMESTAMPTZ '{DEFAULT_SPLIT}+00'"
AUDIENCES_SQL = f"""SELECT user_id, list(DISTINCT channel_id) FILTER (event_time < {SPLIT_TIMESTAMP_SQL}) AS before,
    list(DISTINCT channel_id) FILTER (event_time >= {SPLIT_TIMESTAMP_SQL}) AS after
    FROM chat_messages WHERE user_id IS NOT NULL GROUP BY user_id HAVING len(before) > 0"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_forecast_rows_match_reference_sql(results):
    expected_sql = f"""SELECT a.channel_id, a.start_window, a.message_count,
            coalesce(b.message_count, 0) AS next_count
        FROM messages_per_minute a LEFT JOIN messages_per_minute b
            ON a.channel_id = b.channel_id AND b.start_window = a.start_window + to_minutes(1)
        WHERE a.start_window >= {SPLIT_TIMESTAMP_SQL}"""
    table = results.table("next_minute_forecast")
    assert_same_table(
        table.drop_columns("predicted_count"), run_sql(results.data_dir, expected_sql)
    )
    assert all(0 <= count < math.inf for count in table["predicted_count"].to_pylist())


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_persistence_baseline(spark, request, folder):
    rates_df = read_table(spark, request.getfixturevalue(folder), schemas.MINUTE_RATES)
    predictions = forecast_minutes(rates_df, DEFAULT_SPLIT).toPandas()
    model_mse, baseline_mse = (
        np.square(predictions[column] - predictions["next_count"]).mean()
        for column in ("predicted_count", "message_count")
    )
    assert model_mse < baseline_mse


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    rates_df = read_table(spark, sample_dir, schemas.MINUTE_RATES)
    before_cutoff = F.col("start_window") < utc_timestamp_literal("2025-03-09 12:00:00")
    full_df, truncated_df = (
        forecast_minutes(df, DEFAULT_SPLIT)
        for df in (rates_df, rates_df.where(before_cutoff))
    )
    assert_same_table(
        full_df.where(before_cutoff).drop("next_count"), truncated_df.drop("next_count")
    )


def test_return_prediction_rows_match_reference_sql(results):
    expected_sql = f"""SELECT channel_id, user_id,
            count(*) FILTER (event_time < {SPLIT_TIMESTAMP_SQL}) AS past_messages,
            bool_or(timezone('UTC', event_time)::DATE = DATE '2025-03-09') AS returned
        FROM chat_messages WHERE user_id IS NOT NULL GROUP BY ALL HAVING past_messages > 0"""
    table = results.table("chatter_return_prediction")
    assert_same_table(
        table.drop_columns("probability"), run_sql(results.data_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in table["probability"].to_pylist()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_return_prediction_beats_message_count_and_constant_baselines(
    spark, request, folder
):
    messages_df = read_messages(spark, request.getfixturevalue(folder))
    predictions = predict_returns(messages_df, DEFAULT_SPLIT).toPandas()
    labels = predictions["returned"]
    assert area_under_roc(predictions["probability"], labels) > area_under_roc(
        predictions["past_messages"], labels
    )
    assert np.square(predictions["probability"] - labels).mean() < labels.var(ddof=0)


def test_return_prediction_does_not_leak_future_data(spark, sample_dir):
    messages_df = read_messages(spark, sample_dir)
    history_df = messages_df.where(
        F.col("event_time") < utc_timestamp_literal(DEFAULT_SPLIT)
    ).repartition(3)
    full_df, truncated_df = (
        predict_returns(df, DEFAULT_SPLIT).drop("returned")
        for df in (messages_df, history_df)
    )
    assert_same_table(full_df, truncated_df)


def test_models_learn_from_ten_training_examples(spark):
    # Activity drops off right after each burst, and only chatters with a single message return.
    bursts = [
        make_rate_row(-SECONDS_PER_DAY + 3600 * n, 10)
        for n in (-9, -8, -7, -6, -5, -4, -3, -2, -1, 20)
    ]
    rates_df = make_dataframe(
        spark,
        schemas.MINUTE_RATES,
        [*bursts, make_rate_row(-SECONDS_PER_DAY - 3540, 1)],
    )
    ((forecast,),) = values(
        forecast_minutes(rates_df, DEFAULT_SPLIT), "predicted_count"
    )
    assert forecast < 1

    days_by_user = {f"brief{n}": [-2, -1] for n in range(5)} | {
        f"wordy{n}": [-2] * 9 for n in range(5)
    }
    days_by_user |= {"new brief": [-1], "new wordy": [-1] * 9}
    messages = [
        message("e", day * SECONDS_PER_DAY, user_id=user)
        for user, days in days_by_user.items()
        for day in days
    ]
    predictions_df = predict_returns(
        make_dataframe(spark, schemas.MESSAGES, messages), DEFAULT_SPLIT, 1
    )
    probabilities = dict(values(predictions_df, "user_id", "probability"))
    assert probabilities["new brief"] > 0.5 > probabilities["new wordy"]


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    visits = {
        f"u{n}": rng.sample(range(10, 130), rng.randint(1, 4)) for n in range(150)
    }
    visits |= {f"fan{n}": [10, 11 + n] for n in range(110)} | {
        "bot": list(range(12, 130))
    }
    visits = {
        user: [str(channel) for channel in visited] for user, visited in visits.items()
    }
    audience_sizes = Counter(itertools.chain(*visits.values()))
    cooccurrences = Counter(
        frozenset([visited[0], other])
        for visited in visits.values()
        for other in visited[1:]
    )

    def get_top_channels(visited: list[str]) -> list[str]:
        def score(channel: str) -> float:
            affinity = cooccurrences[frozenset([visited[0], channel])] / (
                audience_sizes[visited[0]] + 10
            )
            return affinity + audience_sizes[channel] / audience_sizes.total()

        return sorted(
            audience_sizes.keys() - visited,
            key=lambda channel: (-score(channel), channel),
        )[:5]

    rows = [
        (user, channel)
        for user, visited in visits.items()
        for channel in (visited[0], *visited)
    ]
    actual_df = recommend_channels(
        spark.createDataFrame(rows, ["user_id", "channel_id"]), 5
    )
    expected = [
        (user, *rec)
        for user, visited in visits.items()
        for rec in enumerate(get_top_channels(visited), 1)
    ]
    assert values(actual_df, "user_id", "place", "channel_id") == sorted(expected)


def test_recommendation_partition_size_stays_bounded_as_chatter_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_TASK_CANDIDATES", 2000, raising=False)

    def get_max_partition_size(chatter_count: int) -> int:
        history_df = spark.range(chatter_count).selectExpr(
            "string(id)", "string(id % 9)"
        )
        recs_df = recommend_channels(history_df.toDF("user_id", "channel_id"), 5)
        partition_sizes = Counter(values(recs_df.select(F.spark_partition_id())))
        assert partition_sizes.total() == 5 * chatter_count
        return max(partition_sizes.values())

    base_count = 200 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(6 * base_count) < 1.5 * get_max_partition_size(
        base_count
    )


def test_per_chatter_candidate_ranks_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    history_df = spark.range(3000).selectExpr(
        "string(id % 2) AS user_id", "string(id) AS channel_id"
    )
    recommend_channels(history_df, 5).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "BuildLeft" not in plan


def test_recommendations_fill_every_rank_with_an_unvisited_channel(results):
    visits = {
        user: set(before)
        for user, before, _ in fetch_sql_rows(results.data_dir, AUDIENCES_SQL)
    }
    channels = set().union(*visits.values())
    recs_by_user = defaultdict(list)
    for row in sorted(
        results.rows("channel_recommendations"), key=lambda row: row["place"]
    ):
        recs_by_user[row["user_id"]].append(row)
    assert recs_by_user.keys() <= visits.keys()
    for user, visited in visits.items():
        recommended, scores = (
            [row[name] for row in recs_by_user[user]]
            for name in ("channel_id", "score")
        )
        assert (
            len(set(recommended)) == len(recommended) == min(5, len(channels - visited))
        )
        assert set(recommended) <= channels - visited
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recommendations_beat_popularity_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audiences = fetch_sql_rows(data_dir, AUDIENCES_SQL)
    audience_sizes = Counter(
        channel for _, before, _ in audiences for channel in before
    )
    popular = sorted(
        audience_sizes, key=lambda channel: (-audience_sizes[channel], channel)
    )
    recs_by_user = defaultdict(set)
    for user, channel in values(
        channel_recommendations(spark, data_dir), "user_id", "channel_id"
    ):
        recs_by_user[user].add(channel)
    model_hits = baseline_hits = 0
    for user, before, after in audiences:
        model_hits += bool(recs_by_user[user] & set(after or ()))
        baseline_recs = [
            channel for channel in popular[: len(before) + 5] if channel not in before
        ]
        baseline_hits += bool(set(baseline_recs[:5]) & set(after or ()))
    assert model_hits > baseline_hits


def test_shapes_are_message_fractions_per_tenth_of_session(results):
    fractions_sql = ", ".join(
        f"count(*) FILTER (span = {bucket}) / count(*)" for bucket in range(10)
    )
    expected_sql = f"""SELECT stream_id, count(*) AS messages, [{fractions_sql}] AS shape FROM (
            SELECT stream_id, 10 * (epoch_us(event_time) - epoch_us(started_at))
                // (epoch_us(ended_at) - epoch_us(started_at)) AS span
            FROM chat_messages JOIN stream_sessions USING (stream_id)
            WHERE started_at <= event_time AND event_time < ended_at
        ) GROUP BY stream_id HAVING messages >= 20"""
    table = results.table("session_shape_clusters").select(
        ["stream_id", "messages", "shape"]
    )
    actual = [tuple(row.values()) for row in table.to_pylist()]
    assert sorted(actual) == sorted(fetch_sql_rows(results.data_dir, expected_sql))


def test_sessions_are_assigned_to_nearest_centroid(results):
    rows = results.rows("session_shape_clusters")
    shapes = np.array([row["shape"] for row in rows]).reshape(-1, 10)
    cluster_ids = np.array([row["cluster_id"] for row in rows], dtype=int)
    assert set(cluster_ids) == set(range(min(4, len(np.unique(shapes, axis=0)))))
    if rows:
        centroids = np.array(
            [shapes[cluster_ids == i].mean(axis=0) for i in sorted(set(cluster_ids))]
        )
        distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), cluster_ids]
        assert [row["distance"] for row in rows] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    shapes_df = session_shapes(
        read_sessions(spark, sample_dir), read_messages(spark, sample_dir)
    )
    assert_same_table(
        cluster_shapes(shapes_df, 4), cluster_shapes(shapes_df.repartition(5), 4)
    )


def test_theme_weights_sum_to_one_per_session(results):
    totals = Counter()
    for row in results.rows("session_chat_topics"):
        totals[row["stream_id"]] += row["weight"]
    assert all(total == pytest.approx(1) for total in totals.values())
    sessions = fetch_sql_rows(results.data_dir, "SELECT stream_id FROM stream_sessions")
    assert totals.keys() == {stream_id for (stream_id,) in sessions}


def test_rarest_word_in_large_vocabulary_affects_theme_weights(spark):
    common_text = " ".join(f"w{i}" for i in range(12_000))
    texts = {"1": common_text, "2": common_text, "rare": "zzz", "wordless": "!!!"}
    sessions = [session(stream_id, 0) for stream_id in (*texts, "silent")]
    messages = [
        message(key, 0, stream_id=key, text_message=text) for key, text in texts.items()
    ]
    inputs = make_dataframe(spark, schemas.SESSIONS, sessions), make_dataframe(
        spark, schemas.MESSAGES, messages
    )
    weights = dict(
        values(
            compute_theme_distributions(*inputs, 2).where("topic_id = 0"),
            "stream_id",
            "weight",
        )
    )
    assert weights["wordless"] == weights["silent"] != weights["rare"]


def test_themes_recover_synthetic_vocabularies(spark):
    rng = random.Random(5)
    sessions = [session(str(session_index), 0) for session_index in range(90)]
    messages = [
        message(
            f"{session_index}-{message_index}",
            message_index,
            stream_id=str(session_index),
            text_message=" ".join(
                f"{'abc'[session_index % 3]}{rng.randrange(120)}" for _ in range(4)
            ),
        )
        for session_index in range(90)
        for message_index in range(15)
    ]
    inputs = make_dataframe(spark, schemas.SESSIONS, sessions), make_dataframe(
        spark, schemas.MESSAGES, messages
    )
    distributions_df = compute_theme_distributions(*inputs, themes=3)
    dominant_themes = values(
        distributions_df.where("weight > 0.8"), "stream_id", "top_words"
    )
    assert len(dominant_themes) == 90
    for stream_id, top_words in dominant_themes:
        assert {word[0] for word in top_words} == {"abc"[int(stream_id) % 3]}


def test_account_scoring_separates_bots_from_humans(either_spark):
    rng = random.Random(9)

    def generate_messages(user: str, delay_fn, channel_fn, text_fn) -> list[dict]:
        times = itertools.accumulate(delay_fn() for _ in range(120))
        return [
            message(
                f"{user}-{i}",
                time,
                user_id=user,
                channel_id=channel_fn(),
                text_message=text_fn(),
            )
            for i, time in enumerate(times)
        ]

    def sample_delay() -> float:
        return rng.lognormvariate(4, 2.5)

    def generate_text() -> str:
        return " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))

    def generate_spam() -> str:
        return f"visit https://shop.example/{rng.random()}"

    rows = [
        *generate_messages("timer", lambda: 300, lambda: "1", generate_spam),
        *generate_messages(
            "roamer", sample_delay, lambda: str(rng.randrange(500)), generate_spam
        ),
        *generate_messages(
            "fan",
            sample_delay,
            lambda: "1",
            lambda: rng.choice(["gg", "lol", generate_text()]),
        ),
        *(
            row
            for n in range(40)
            for row in generate_messages(
                f"person{n}", sample_delay, lambda: "2", generate_text
            )
        ),
        message("once", 0, user_id="newcomer"),
        message("nobody", 0),
    ]
    messages_df = make_dataframe(either_spark, schemas.MESSAGES, rows)
    bots_df = score_accounts(messages_df).where("is_bot")
    assert values(bots_df, "user_id") == [("roamer",), ("timer",)]
    totals_df = (
        count_without_bots(messages_df, bots_df)
        .groupBy()
        .sum("message_count", "bot_messages")
    )
    assert values(totals_df) == [(len(rows) - 240, 240)]


@pytest.mark.parametrize("results", ["sample"], indirect=True)
def test_known_bot_is_flagged(results):
    assert [
        row["user_id"] for row in results.rows("bot_account_scores") if row["is_bot"]
    ] == [BOT_USER_ID]


def test_learned_bot_scores_predict_held_out_labels(spark, large_sample_dir):
    holdout_sql = f"""SELECT user_id, last(is_bot ORDER BY labelled_at) AS judged FROM chatter_labels
        GROUP BY user_id HAVING min(labelled_at) >= {SPLIT_TIMESTAMP_SQL}"""
    scores = learned_bot_scores(spark, large_sample_dir).toPandas()
    holdout = scores.merge(run_sql(large_sample_dir, holdout_sql).to_pandas())
    assert holdout["labelled_bot"].isna().all()
    assert area_under_roc(holdout["bot_probability"], holdout["judged"]) > 0.85
    assert (holdout["is_bot"] != holdout["judged"]).mean() < 0.7 * holdout[
        "judged"
    ].mean()


def test_human_and_bot_counts_reconcile_with_message_log(results):
    bot_ids = {
        row["user_id"] for row in results.rows("bot_account_scores") if row["is_bot"]
    }
    query = "FROM chat_messages SELECT channel_id, date_trunc('minute', event_time), user_id"
    expected = Counter(
        (channel, minute, user in bot_ids)
        for channel, minute, user in fetch_sql_rows(results.data_dir, query)
    )
    actual = Counter()
    for row in results.rows("minute_rates_without_bots"):
        actual[row["channel_id"], row["start_window"], False] = row["message_count"]
        actual[row["channel_id"], row["start_window"], True] = row["bot_messages"]
    assert actual == expected

"""Tests for batch job outputs and idempotency."""

from pathlib import Path

import pytest

from chattide import schemas
from chattide.jobs import discover_jobs
from chattide.plans import maintenance
from chattide.plans.collectors import channel_directory
from chattide.plans.erasure import chatter_erasure
from chattide.plans.maintenance import (
    log_replay_to_topic,
    message_log_archive,
    message_restamp,
    rate_rollup,
    rate_table_backfill,
    stale_session_repair,
)
from chattide.sources.tables import read_table
from tests.compare import assert_same_table, values
from tests.made_up import (
    make_chat_frame,
    collector,
    append_table_file,
    message,
    make_rate_row,
    make_raw_record,
    write_tables,
)


def link_remaining_input_tables(data_dir: str, output_dir: Path) -> str:
    """Symlink input tables missing from `output_dir` so it can be used as a data directory."""
    for table in Path(data_dir).iterdir():
        if not (output_dir / table.name).exists():
            (output_dir / table.name).symlink_to(table)
    return str(output_dir)


def count_rows_by_table(spark, folder: Path) -> dict[str, int]:
    return {
        path.name: spark.read.parquet(str(path)).count()
        for path in folder.glob("*.parquet")
    }


@pytest.mark.parametrize(
    "name",
    [
        "event_rejects",
        "log_replay_to_topic",
        "message_log_archive",
        "rate_rollup",
        "rate_table_backfill",
        "session_activity_all_channels",
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    job = discover_jobs()[name]
    first_result = job(spark, odd_dir, output_dir=str(tmp_path)).toArrow()
    first_row_counts = count_rows_by_table(spark, tmp_path)
    assert_same_table(job(spark, odd_dir, output_dir=str(tmp_path)), first_result)
    assert count_rows_by_table(spark, tmp_path) == first_row_counts


def test_retry_after_crash_between_writes_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_publish = maintenance.publish

    def publish_and_crash(*args, **kwargs) -> None:
        original_publish(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(maintenance, "publish", publish_and_crash)
        message_log_archive(spark, odd_dir, str(tmp_path))
    message_log_archive(spark, odd_dir, str(tmp_path))
    log_df = read_table(spark, odd_dir, schemas.MESSAGES)
    assert sum(count_rows_by_table(spark, tmp_path).values()) == log_df.count()


def test_incremental_log_replay_publishes_new_rows_once(spark, tmp_path):
    for event_ids in ("ab", "c", ""):
        append_table_file(
            tmp_path, schemas.MESSAGES, [message(event_id, 0) for event_id in event_ids]
        )
        published_df = log_replay_to_topic(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert values(published_df, "event_id") == [("a",), ("b",), ("c",)]


def test_erasure_matches_on_author_and_retains_mentions(spark, tmp_path):
    # Synthetic records, some of them deliberately malformed.
    erased = [
        b'{"user_id": "7"}',
        b'{"user_id": 7}',
        b'{"user_id": "\\u0038"} ',
        b'\xff "7" {',
    ]
    retained = [
        None,
        b'{"user_id": "77"}',
        b'{"user_id": 7.0}',
        b'{"text": "7"}',
        b'{"user_id": 7',
    ]
    mention = {"fragments": [{"mention": {"user_id": "7"}}]}
    frames = [
        make_chat_frame(1, "a", 0, chatter_user_id=user, message=mention)
        for user in "779"
    ]
    data_dir = write_tables(
        tmp_path / "data",
        chat_topic=[
            make_raw_record(offset, value)
            for offset, value in enumerate(retained + erased)
        ],
        chat_frames=frames,
        chat_messages=[
            message(str(user), 0, user_id=user) for user in ("7", "07", None)
        ],
    )
    report_df = chatter_erasure(spark, data_dir, str(tmp_path), user_ids=["7", "8"])
    expected = [("chat_frames", 2, 1), ("chat_messages", 1, 2), ("chat_topic", 4, 5)]
    assert values(report_df, "table_name", "erased", "kept") == expected
    topic_df = read_table(spark, str(tmp_path), schemas.TOPIC)
    assert values(topic_df, "record_offset", "record_value") == list(
        enumerate(retained)
    )
    rerun_df = chatter_erasure(spark, str(tmp_path), user_ids=["7", "8"])
    assert values(rerun_df, "table_name", "erased", "kept") == [
        (name, 0, n) for name, _, n in expected
    ]


def test_backfill_preserves_existing_rows_and_fills_all_gaps(spark, odd_dir, tmp_path):
    table_names = (schemas.MINUTE_RATES, schemas.FIVE_SECOND_RATES)
    inserted_count = rate_table_backfill(spark, odd_dir, str(tmp_path)).count()
    backfilled_dir = link_remaining_input_tables(odd_dir, tmp_path)
    for name in table_names:
        original_df = read_table(spark, odd_dir, name)
        backfilled_df = read_table(spark, backfilled_dir, name)
        assert original_df.exceptAll(backfilled_df).isEmpty()
        inserted_count -= backfilled_df.count() - original_df.count()
    assert inserted_count == 0
    assert rate_table_backfill(spark, backfilled_dir).isEmpty()


@pytest.mark.parametrize(
    "repair, name, key, column",
    [
        (message_restamp, schemas.MESSAGES, "event_id", "stream_id"),
        (stale_session_repair, schemas.SESSIONS, "stream_id", "ended_at"),
    ],
)
def test_repair_updates_only_target_column_and_is_idempotent(
    spark, odd_dir, tmp_path, repair, name, key, column
):
    repairs = dict(values(repair(spark, odd_dir, str(tmp_path)), key, column))
    repaired_dir = link_remaining_input_tables(odd_dir, tmp_path)
    before_df = read_table(spark, odd_dir, name)
    after_df = read_table(spark, repaired_dir, name)
    assert_same_table(after_df.drop(column), before_df.drop(column))
    assert (
        dict(values(after_df, key, column))
        == dict(values(before_df, key, column)) | repairs
    )
    assert repairs and repair(spark, repaired_dir).isEmpty()


def test_union_of_archive_and_live_log_equals_original_log(spark, odd_dir, tmp_path):
    message_log_archive(spark, odd_dir, str(tmp_path), cutoff_date="2025-03-09")
    partitions = sorted(
        folder.name for folder in tmp_path.glob("archive.parquet/event_date=*")
    )
    assert partitions == ["event_date=2025-03-07", "event_date=2025-03-08"]
    archive_df = spark.read.parquet(f"{tmp_path}/archive.parquet").drop("event_date")
    live_df = read_table(spark, str(tmp_path), schemas.MESSAGES)
    assert_same_table(
        archive_df.unionByName(live_df), read_table(spark, odd_dir, schemas.MESSAGES)
    )


def test_rollup_overwrites_only_affected_periods(spark, tmp_path):
    runs = {
        "old": [make_rate_row(0, 5), make_rate_row(3600, 1)],
        "new": [make_rate_row(3600, 7), make_rate_row(3660, 7)],
    }
    for name, minute_rates in runs.items():
        data_dir = write_tables(tmp_path / name, messages_per_minute=minute_rates)
        rollup_df = rate_rollup(spark, data_dir, str(tmp_path / "output"))
    assert values(rollup_df, "grain", "message_count", "peak_minute") == [
        ("day", 19, 3600),
        ("hour", 5, 0),
        ("hour", 14, 3600),
    ]


def test_failed_lookups_are_reported(spark, tmp_path, caplog):
    unauthorized = {**collector(2, "43"), "http_status": 401}
    truncated = {**collector(3, "44"), "body": '{"data": ['}
    data_dir = write_tables(
        tmp_path, collectors=[collector(1, "42"), unauthorized, truncated]
    )
    assert values(channel_directory(spark, data_dir, str(tmp_path))) == [
        (1, "login42", "42")
    ]
    assert values(spark.read.parquet(f"{tmp_path}/failed_lookups.parquet")) == [
        (2, 401),
        (3, 200),
    ]
    assert "lookup failed" in caplog.text

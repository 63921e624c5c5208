"""Tests that streams restart after stops and post-commit crashes with no data loss or duplicates."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from chattide import schemas
from chattide.jobs import discover_jobs
from chattide.sinks.folders import BatchFolder
from chattide.sql_text import build_job_statements
from tests.compare import assert_same_table, run_sql
from tests.made_up import append_table_file, make_topic_record, write_tables
from tests.odd_tables import CHANNELS, NAMES, SESSIONS, USERS, generate_edge_case_tables

ARRIVAL_SORT_KEYS = {
    schemas.TOPIC: itemgetter("appended_at", "topic_partition", "record_offset"),
    schemas.FRAMES: itemgetter("received_at", "frame_id"),
    schemas.POLLS: itemgetter("polled_at", "poll_id"),
}
# Jobs that never drop late data, mapped to their streaming source table.
UNWATERMARKED_JOBS = {
    "session_tracker": schemas.POLLS,
    "collector_publish": schemas.FRAMES,
    "stream_mention_replies": schemas.FRAMES,
    "message_log_ingest": schemas.TOPIC,
    "stream_first_time_chatters": schemas.TOPIC,
    "stream_latest_messages": schemas.TOPIC,
    "stream_session_activity": schemas.TOPIC,
    "stream_chatter_visits": schemas.TOPIC,
}
WATERMARKED_JOBS = (
    "minute_rate_upsert",
    "five_second_rate_upsert",
    "minute_counts_console",
    "stream_deduplicated_rate",
    "stream_sliding_rate",
    "stream_approx_active_chatters",
    "stream_rate_alerts",
)
DELIVERY_COUNT = 3
SIMULATED_CRASH_MESSAGE = "made-up crash"


def generate_on_time_records() -> list[dict]:
    """Generate bursty, out-of-order records with redeliveries, none behind the watermark."""
    rng = random.Random(3)
    offsets = [
        n for n in range(1500) if rng.random() < (0.9, 0.3, 0.9, 0.05)[n // 90 % 4]
    ]
    return [
        make_topic_record(
            offset,
            f"e{offset // 2}",
            offset - rng.randrange(25),
            channel_id=rng.choice(CHANNELS[:6]),
            channel_name=rng.choice(NAMES),
            stream_id=rng.choice([None, "unknown", *SESSIONS[:2]]),
            user_id=rng.choice(USERS),
        )
        for offset in offsets
    ]


def run_in_pieces(spark, folder, name: str) -> tuple[pa.Table, str, int]:
    """Append input in batches and run the job after each, retrying and counting simulated crashes."""
    tables = generate_edge_case_tables(seed=11)
    source_table = UNWATERMARKED_JOBS.get(name, schemas.TOPIC)
    rows = sorted(tables.pop(source_table), key=ARRIVAL_SORT_KEYS[source_table])
    if name in WATERMARKED_JOBS:
        rows = generate_on_time_records()
    data_dir = write_tables(folder, **tables)
    crash_count = 0
    batch_size = len(rows) // DELIVERY_COUNT + 1
    for start in range(0, len(rows), batch_size):
        append_table_file(data_dir, source_table, rows[start : start + batch_size])
        result_df = None
        while result_df is None:
            try:
                result_df = discover_jobs()[name](
                    spark, data_dir, output_dir=str(folder / "output")
                )
            except StreamingQueryException as error:
                if SIMULATED_CRASH_MESSAGE not in str(error):
                    raise
                crash_count += 1
    return result_df.toArrow(), data_dir, crash_count


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory) -> dict[str, Future]:
    original_commit = BatchFolder.commit
    crashed_paths = set()

    def commit_and_crash(
        folder: BatchFolder, df, batch_id: int, *args, **kwargs
    ) -> None:
        original_commit(folder, df, batch_id, *args, **kwargs)
        if batch_id > 0 and folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise OSError(SIMULATED_CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        patch.setattr(BatchFolder, "commit", commit_and_crash)
        return {
            name: pool.submit(run_in_pieces, spark, tmp_path_factory.mktemp(name), name)
            for name in (*UNWATERMARKED_JOBS, *WATERMARKED_JOBS)
        }


@pytest.mark.parametrize("name", [*UNWATERMARKED_JOBS, *WATERMARKED_JOBS])
def test_incremental_runs_with_crashes_match_single_run(spark, runs, name):
    result, data_dir, crash_count = runs[name].result()
    assert crash_count > 0
    statements = build_job_statements()
    if name == "message_log_ingest":
        result = result.drop_columns("ingested_at")
        name = "logged_messages"
    if name in statements:
        assert_same_table(result, run_sql(data_dir, statements[name]))
    else:
        assert_same_table(result, discover_jobs()[name](spark, data_dir))

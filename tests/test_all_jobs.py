"""Test every job against the sample data, edge-case data and empty tables."""

import pyarrow.compute as pc
import pytest

from chattide.jobs import discover_jobs
from chattide.sql_text import build_job_statements
from tests.compare import assert_same_table, run_sql

STATEMENTS = build_job_statements()


@pytest.mark.parametrize(
    "job", [name for name in discover_jobs() if name in STATEMENTS]
)
def test_job_matches_reference_sql(results, job):
    assert_same_table(results.table(job), run_sql(results.data_dir, STATEMENTS[job]))


@pytest.mark.parametrize("job", discover_jobs())
def test_job_returns_rows_for_non_empty_input(results, empty_dir, job):
    assert results.table(job).num_rows > 0 or results.data_dir == empty_dir


def test_message_log_keeps_first_occurrence_of_each_event(results):
    message_log = results.table("message_log_ingest")
    expected = run_sql(results.data_dir, STATEMENTS["logged_messages"])
    assert_same_table(message_log.drop_columns("ingested_at"), expected)
    assert message_log["ingested_at"].null_count == 0


@pytest.mark.parametrize(
    "job, column, order",
    [
        ("session_activity", "stream_minute", "ascending"),
        ("minute_series", "time", "ascending"),
        ("five_second_series", "time", "ascending"),
        ("latest_messages", "event_time", "descending"),
    ],
)
def test_panel_rows_are_sorted(results, job, column, order):
    values = results.table(job)[column]
    assert values.equals(values.take(pc.sort_indices(values, [(column, order)])))


def test_every_statement_belongs_to_a_job():
    assert STATEMENTS.keys() - discover_jobs().keys() == {"logged_messages"}

"""End-to-end CLI tests, from raw input to dashboard panels."""

import pytest

from chattide import schemas
from chattide.cli import main
from chattide.jobs import discover_jobs
from chattide.panels import PANEL_NAMES, Panels
from chattide.sinks.store import ParquetStore
from tests.compare import assert_same_table, values
from tests.made_up import (
    make_chat_frame,
    collector,
    append_table_file,
    message,
    make_poll,
    make_topic_record,
    session,
    write_tables,
)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args: str) -> list[tuple]:
        output_path = str(tmp_path_factory.mktemp("saved") / "result")
        main([*args, "--save", output_path])
        return values(spark.read.parquet(output_path))

    return run_cli


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_set_passes_typed_parameters_to_job(tmp_path, result_of):
    sessions = [
        session("1", 10, channel_name="o'x"),
        session("2", 20, channel_name="O'X"),
    ]
    messages = [message("a", 1), message("b", 2)]
    data_dir = write_tables(tmp_path, stream_sessions=sessions, chat_messages=messages)
    options = ["--data-dir", data_dir, "--set"]
    assert result_of("run", "session_start_options", *options, "channel_name=o'x") == [
        (10,)
    ]
    assert result_of("run", "latest_messages", *options, "limit=1") == [
        (None, None, None, 2, 4)
    ]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["nothing"], "no job nothing"),
        (["latest_messages", "--set", "rows=3"], "takes limit"),
    ],
)
def test_invalid_arguments_exit_with_error_message(empty_dir, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *arguments, "--data-dir", empty_dir])


def test_pipeline_runs_end_to_end_from_frames_to_panels(tmp_path, result_of):
    """The data directory has no topic, and the message log is its only stored table."""
    data_dir = str(tmp_path / "data")
    frames = [
        make_chat_frame(1, "a", 61),
        make_chat_frame(2, "a", 61),
        make_chat_frame(3, "b", 95),
    ]
    append_table_file(data_dir, schemas.COLLECTORS, [collector(1, "42")])
    append_table_file(data_dir, schemas.POLLS, [make_poll(1, "99")])
    append_table_file(data_dir, schemas.FRAMES, frames)
    append_table_file(data_dir, schemas.MESSAGES, [message("stored", -500)])
    dir_options = ["--data-dir", data_dir, "--output-dir", str(tmp_path / "output")]
    main(["application", *dir_options])
    main(["compact", *dir_options])

    panel_rows = result_of(
        "panel", "session_activity", *dir_options, "--set", "channel_name=Channel"
    )
    assert panel_rows == [("Channel", -30, 1, 1), ("Channel", -30, 2, 1)]
    statement = "SELECT sum(message_count) AS total FROM messages_per_minute WHERE channel_id = :id"
    assert result_of("sql", statement, *dir_options, "--set", "id=42") == [(3,)]

    main(["export", *dir_options, "--to", str(tmp_path / "exported")])
    assert result_of(
        "run", "total_messages", "--data-dir", str(tmp_path / "exported")
    ) == [(3,)]


def test_consumer_runs_standalone(tmp_path, result_of, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        chat_topic=[make_topic_record(0, "a", 7, channel_name="Solo")],
    )
    dir_options = ["--data-dir", data_dir, "--output-dir", str(tmp_path / "output")]
    main(["consume", *dir_options])
    assert "|Solo" in capsys.readouterr().out
    assert result_of("panel", "five_second_series", *dir_options) == [(1, 5, "Solo")]


@pytest.mark.parametrize("name", PANEL_NAMES)
def test_live_panel_matches_corresponding_job(spark, odd_dir, tmp_path, name):
    panels = Panels(ParquetStore(spark, str(tmp_path), seed_dir=odd_dir))
    assert_same_table(getattr(panels, name)(), discover_jobs()[name](spark, odd_dir))

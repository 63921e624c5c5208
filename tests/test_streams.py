"""Test the session tracker, collector and consumer streams on small synthetic inputs."""

import json
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chattide import schemas
from chattide.jobs import discover_jobs
from chattide.operators.rates import PER_MINUTE
from chattide.plans.maintenance import to_topic_records
from chattide.session import CLUSTER_SETTINGS
from chattide.sinks import console, served
from chattide.sinks.store import ParquetStore
from chattide.sources.events import EVENT_FIELDS, parse_events
from chattide.sources.tables import read_messages, stream_polls, stream_topic
from chattide.streaming import serving
from chattide.streaming.application import Application, application_end_to_end
from chattide.streaming.collector import collector_publish, malformed_frames_table
from chattide.streaming.consumer import (
    message_log_ingest,
    minute_counts_console,
    rejected_records_table,
    start_consumer,
    start_message_log,
    start_rates,
)
from chattide.streaming.live_rates import stream_minute_changelog
from chattide.streaming.runner import QueryGroup, await_query
from chattide.streaming.serving import live_table_serving
from chattide.streaming.tracker import SessionTracker, session_tracker
from chattide.topics import JsonLinesTopic, KafkaTopic, from_kafka_rows
from tests.compare import assert_same_table, values
from tests.made_up import (
    at,
    make_chat_frame,
    collector,
    format_iso_timestamp,
    append_table_file,
    message,
    make_poll,
    make_rate_row,
    raw_frame,
    make_raw_record,
    make_topic_record,
    session,
    write_tables,
)


class FailingStore(ParquetStore):
    """A store that raises OSError on writes to the given table."""

    def __init__(self, spark, output_dir: str, failing_table: str):
        super().__init__(spark, output_dir)
        self._broken = failing_table

    def write(self, name, df, batch_id):
        if name == self._broken:
            raise OSError("made-up outage")
        super().write(name, df, batch_id)


class CacheClearingStore(ParquetStore):
    """A store that clears the Spark cache before each write to simulate executor loss."""

    def write(self, name, df, batch_id):
        df.sparkSession.catalog.clearCache()
        super().write(name, df, batch_id)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


def test_sessions_open_and_close_across_restarts(spark, data_dir, output_dir):
    def run_tracker(*polls: dict) -> list[tuple]:
        append_table_file(data_dir, schemas.POLLS, list(polls))
        return values(
            session_tracker(spark, data_dir, output_dir), "stream_id", "ended_at"
        )

    append_table_file(data_dir, schemas.SESSIONS, [session("1", -9000)])
    failed_poll = make_poll(3, None, status=503)
    assert run_tracker(make_poll(1, "99"), make_poll(2, "99"), failed_poll) == [
        ("1", None),
        ("99", None),
    ]
    assert run_tracker(make_poll(5, "100")) == [("1", None), ("100", None), ("99", 300)]
    out_of_order_poll = make_poll(4, "stale")
    back_online_poll = make_poll(7, "100")
    expected = [("1", None), ("100", 360), ("99", 300)]
    assert (
        run_tracker(
            out_of_order_poll, make_poll(6, None), back_online_poll, make_poll(8, None)
        )
        == expected
    )
    tracker = SessionTracker(spark, ParquetStore(spark, output_dir), output_dir)
    assert values(tracker.overtaken(), "poll_id", "stream_id") == [(4, "stale")]
    assert len(list(Path(output_dir, "live_state").iterdir())) == 2


def test_failed_write_leaves_live_state_unchanged(spark, data_dir, output_dir):
    store = ParquetStore(spark, output_dir)
    tracker = SessionTracker(spark, store, output_dir)
    append_table_file(data_dir, schemas.POLLS, [make_poll(1, "99")])
    await_query(tracker.start(stream_polls(spark, data_dir)))

    append_table_file(data_dir, schemas.POLLS, [make_poll(2, "100")])
    failing_tracker = SessionTracker(
        spark, FailingStore(spark, output_dir, schemas.SESSIONS), output_dir
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_query(failing_tracker.start(stream_polls(spark, data_dir)))
    assert values(tracker.live_state(), "stream_id") == [("99",)]

    await_query(tracker.start(stream_polls(spark, data_dir)))
    assert values(tracker.live_state(), "stream_id") == [("100",)]
    sessions_df = store.read(schemas.SESSIONS)
    assert values(sessions_df, "stream_id", "ended_at") == [("100", None), ("99", 120)]


def test_collector_publishes_tracked_channel_messages_with_stream_id(
    spark, data_dir, output_dir
):
    append_table_file(data_dir, schemas.COLLECTORS, [collector(1, "42")])
    append_table_file(data_dir, schemas.POLLS, [make_poll(1, "99"), make_poll(2, None)])
    arrival_times = {"unnoticed": 59.9, "live": 60, "still live": 119.9, "offline": 120}
    frames = [
        make_chat_frame(n, *arrival) for n, arrival in enumerate(arrival_times.items())
    ]
    keepalive = raw_frame(
        7, json.dumps({"metadata": {"message_type": "session_keepalive"}})
    )
    # The last frame contains deliberately truncated JSON.
    excluded_frames = [
        make_chat_frame(6, "untracked", 70, "43"),
        keepalive,
        raw_frame(8, '{"metadata": {'),
    ]
    append_table_file(data_dir, schemas.FRAMES, frames + excluded_frames)

    published_df = collector_publish(spark, data_dir, output_dir)
    expected_stream_ids = {
        "unnoticed": None,
        "live": "99",
        "still live": "99",
        "offline": None,
    }
    assert values(published_df, "event_id", "stream_id") == sorted(
        expected_stream_ids.items()
    )
    malformed_df = malformed_frames_table(spark, output_dir).read()
    assert values(malformed_df, "frame", "reason") == [('{"metadata": {', "not_json")]

    files = Path(output_dir, "topic").glob("*/part-*")
    events = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    non_null_fields = {
        "event_id": "offline",
        "channel_id": "42",
        "timestamp": format_iso_timestamp(120),
    }
    assert {**dict.fromkeys(EVENT_FIELDS), **non_null_fields} in events


@pytest.mark.parametrize("settings", [{}, CLUSTER_SETTINGS], ids=["local", "cluster"])
def test_each_query_applies_its_own_late_event_threshold(
    spark, settings, data_dir, output_dir
):
    spark = spark.newSession()
    for key, value in settings.items():
        spark.conf.set(key, value)
    store = ParquetStore(spark, output_dir)
    first_batch = [
        make_topic_record(0, "a", 0),
        make_topic_record(1, "newest", 300),
        make_raw_record(2, b"\xff"),
    ]
    # The watermarks are at 180 s and 270 s; a window ending exactly at its watermark is closed.
    late_records = [
        make_topic_record(3 + n, f"late{n}", seconds)
        for n, seconds in enumerate([179, 180, 269, 270])
    ]
    for records in (first_batch, [*late_records, make_topic_record(9, "newest", 300)]):
        append_table_file(data_dir, schemas.TOPIC, records)
        with QueryGroup() as group:
            start_consumer(group, stream_topic(spark, data_dir), store, output_dir)
            group.wait()

    def read_window_counts(table_name: str) -> dict[float, int]:
        return dict(values(store.read(table_name), "start_window", "message_count"))

    assert store.read(schemas.MESSAGES).count() == 6
    assert read_window_counts(schemas.MINUTE_RATES) == {0: 1, 180: 1, 240: 2, 300: 2}
    assert read_window_counts(schemas.FIVE_SECOND_RATES) == {0: 1, 270: 1, 300: 2}
    rejected_df = rejected_records_table(spark, output_dir).read()
    assert values(rejected_df, "reason", "record_value") == [("not_json", b"\xff")]


def test_rates_upsert_counts_evict_expired_state_and_skip_empty_batches(
    spark, data_dir, output_dir
):
    append_table_file(
        data_dir, schemas.MINUTE_RATES, [make_rate_row(0, 50), make_rate_row(60, 7)]
    )
    append_table_file(
        data_dir,
        schemas.TOPIC,
        [
            make_topic_record(0, "a", 1),
            make_topic_record(1, "a", 1),
            make_topic_record(2, "b", 600),
        ],
    )
    store = ParquetStore(spark, output_dir, seed_dir=data_dir)
    query = start_rates(stream_topic(spark, data_dir), PER_MINUTE, store, output_dir)
    await_query(query)

    rates_df = store.read(schemas.MINUTE_RATES)
    actual_df = rates_df.selectExpr(
        "start_window", "message_count", "updated_at IS NOT NULL"
    )
    assert values(actual_df) == [(0, 2, True), (60, 7, False), (600, 1, False)]
    assert query.lastProgress["batchId"] == 1
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    batch_dirs = Path(output_dir, schemas.MINUTE_RATES).iterdir()
    assert [batch_dir.name for batch_dir in batch_dirs] == ["batch_id=0"]


def test_recomputed_rows_are_not_double_counted(spark, data_dir, output_dir):
    store = CacheClearingStore(spark, output_dir)
    for offset in (0, 2):
        append_table_file(
            data_dir,
            schemas.TOPIC,
            [
                make_topic_record(offset, "a", 1),
                make_topic_record(offset + 1, f"b{offset}", 2),
            ],
        )
        await_query(start_message_log(stream_topic(spark, data_dir), store, output_dir))
        await_query(
            start_rates(stream_topic(spark, data_dir), PER_MINUTE, store, output_dir)
        )
    assert values(store.read(schemas.MESSAGES), "event_id") == [
        ("a",),
        ("b0",),
        ("b2",),
    ]
    assert values(store.read(schemas.MINUTE_RATES), "message_count") == [(4,)]


def test_console_prints_only_updated_totals_without_truncation(
    spark, data_dir, output_dir, capsys
):
    long_name = "a channel with a name of far more than twenty characters"
    append_table_file(
        data_dir,
        schemas.TOPIC,
        [
            make_topic_record(0, "a", 1, channel_name=long_name),
            make_topic_record(1, "b", 2),
        ],
    )
    minute_counts_console(spark, data_dir, output_dir)
    assert capsys.readouterr().out.count("|42 ") == 2

    append_table_file(
        data_dir, schemas.TOPIC, [make_topic_record(2, "c", 3, channel_name=long_name)]
    )
    minute_counts_console(spark, data_dir, output_dir)
    (line,) = [line for line in capsys.readouterr().out.splitlines() if "|42 " in line]
    assert [cell.strip() for cell in line.split("|")[4:7]] == [long_name, "NULL", "2"]


def test_sink_failure_stops_all_queries(spark, data_dir, output_dir):
    append_table_file(data_dir, schemas.TOPIC, [make_topic_record(0, "a", 1)])
    store = FailingStore(spark, output_dir, schemas.FIVE_SECOND_RATES)
    with pytest.raises(
        StreamingQueryException, match="made-up outage"
    ), QueryGroup() as group:
        start_consumer(
            group, stream_topic(spark, data_dir), store, output_dir, follow=True
        )
        group.wait()
    assert [query.isActive for query in group.queries] == [False] * 4
    trigger_intervals_ms = [
        query._jsq.streamingQuery().trigger().intervalMs() for query in group.queries
    ]
    assert trigger_intervals_ms == [0, 0, 0, 5000]


@pytest.mark.parametrize("job", [minute_counts_console, application_end_to_end])
def test_console_prints_every_updated_group(spark, data_dir, capsys, monkeypatch, job):
    monkeypatch.setattr(console, "_PAGE_ROWS", 30)
    channel_names = [f"name\n{number:03}" for number in range(100)]
    append_table_file(
        data_dir,
        schemas.TOPIC,
        [make_topic_record(0, "a", 1, channel_name=name) for name in channel_names],
    )
    job(spark, data_dir)
    lines = [line for line in capsys.readouterr().out.splitlines() if "|42 " in line]
    window = "|2025-03-09 22:00:00 |2025-03-09 22:01:00"
    assert lines == [
        f"{window} |42 |name\\n{number:03} |NULL |1 |" for number in range(100)
    ]


def test_message_history_is_read_once_and_dedup_state_never_expires(
    spark_at_scale, data_dir, output_dir
):
    append_table_file(
        data_dir, schemas.MESSAGES, [message(f"old{n}", -(10**8)) for n in range(1000)]
    )
    store = ParquetStore(spark_at_scale, output_dir, data_dir)
    run_metrics = []
    for n in range(2):
        append_table_file(
            data_dir,
            schemas.TOPIC,
            [
                make_topic_record(n, f"old{n}", 5),
                make_topic_record(n + 2, "new", 10**8 * n),
            ],
        )
        query = start_message_log(
            stream_topic(spark_at_scale, data_dir), store, output_dir
        )
        await_query(query)
        progress = query.lastProgress
        (history_rows_read,) = [
            s.numInputRows
            for s in progress.sources
            if schemas.MESSAGES in s.description
        ]
        run_metrics.append(
            (history_rows_read, progress.stateOperators[0].numRowsUpdated)
        )
    assert run_metrics == [(1000, 1001), (0, 2)]
    assert store.read(schemas.MESSAGES).count() == 1001


@pytest.mark.parametrize(
    "name",
    ["deduplicated_rate", "sliding_rate", "approx_active_chatters", "rate_alerts"],
)
def test_records_behind_the_watermark_are_reported(
    spark, data_dir, output_dir, caplog, name
):
    for offset, seconds in enumerate([3000, 5]):
        assert "late records" not in caplog.text
        append_table_file(
            data_dir, schemas.TOPIC, [make_topic_record(offset, str(offset), seconds)]
        )
        discover_jobs()[f"stream_{name}"](spark, data_dir, output_dir)
    assert caplog.text.count("late records") == 1


def test_serving_tables_recover_from_crash_during_swap(
    spark, data_dir, output_dir, monkeypatch
):
    append_table_file(
        data_dir, schemas.MINUTE_RATES, [make_rate_row(0, 50), make_rate_row(60, 7)]
    )
    append_table_file(data_dir, schemas.MESSAGES, [message("old", -9000)])
    first_step_records = [
        make_topic_record(0, "old", 1),
        make_topic_record(1, "a", 3700),
    ]
    append_table_file(
        data_dir,
        schemas.TOPIC,
        [
            *first_step_records,
            make_topic_record(600, "a", 3701),
            make_topic_record(601, "late", 2),
        ],
    )
    original_replace = served.replace

    def crash_after_moving_target(
        spark, source: str, target: str, backup_dir: str
    ) -> None:
        if schemas.MINUTE_RATES in target and Path(target).exists():
            Path(target).rename(Path(output_dir, "_moved_aside"))
            raise OSError("made-up crash")
        original_replace(spark, source, target, backup_dir)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(served, "replace", crash_after_moving_target)
        live_table_serving(spark, data_dir, output_dir)
    report = live_table_serving(spark, data_dir, output_dir).toArrow()
    assert_same_table(
        live_table_serving(spark, data_dir, output_dir, follow=True), report
    )

    def read_column_with_pyarrow(table_name: str, column: str) -> list:
        return sorted(
            pq.read_table(f"{output_dir}/{table_name}.parquet")[column].to_pylist()
        )

    assert read_column_with_pyarrow(schemas.MESSAGES, "event_id") == [
        "a",
        "late",
        "old",
    ]
    assert read_column_with_pyarrow(schemas.MINUTE_RATES, "message_count") == [1, 2, 7]
    assert sorted(report["late_records"].to_pylist()) == [0, 0, 0, 0, 1, 1]
    assert not Path(output_dir, "_replaced").exists()


def test_serving_reuses_queries_across_steps_and_decodes_each_record_once(
    spark, data_dir, output_dir, monkeypatch
):
    spark, original_describe, decoder_flags_by_step = (
        spark.newSession(),
        serving.describe_tables,
        [],
    )

    def describe_and_record_decoders(*args):
        plans = {
            query.runId: query._jsq.explainInternal(False)
            for query in spark.streams.active
        }
        decoder_flags_by_step.append(
            {run_id: "from_json" in plan for run_id, plan in plans.items()}
        )
        return original_describe(*args)

    monkeypatch.setattr(serving, "describe_tables", describe_and_record_decoders)
    append_table_file(
        data_dir,
        schemas.TOPIC,
        [
            make_topic_record(0, "a", 1),
            make_raw_record(1, b"{"),
            make_topic_record(600, "b", 601),
        ],
    )
    report_df = live_table_serving(spark, data_dir, output_dir)
    assert values(report_df, "step_start", "messages") == [(0, 1)] * 3 + [(600, 2)] * 3
    assert values(rejected_records_table(spark, output_dir).read(), "record_value") == [
        (b"{",)
    ]
    first_flags, second_flags = decoder_flags_by_step
    assert first_flags == second_flags and sorted(first_flags.values()) == [
        False
    ] * 4 + [True]
    assert not spark.streams.active


def test_serving_rejects_outputs_created_without_decoder(spark, data_dir, output_dir):
    append_table_file(data_dir, schemas.TOPIC, [make_topic_record(0, "a", 1)])
    store = served.ServedStore(spark, output_dir, data_dir)
    await_query(start_message_log(stream_topic(spark, data_dir), store, output_dir))
    with pytest.raises(ValueError, match="without a decoder"):
        live_table_serving(spark, data_dir, output_dir)


def test_dedup_state_is_restored_from_snapshots_without_changelog_replay(
    spark, data_dir, output_dir
):
    spark = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    append_table_file(data_dir, schemas.MESSAGES, [message("old", 0)])
    for offset in (0, 2):
        append_table_file(
            data_dir,
            schemas.TOPIC,
            [
                make_topic_record(offset, "old", 1),
                make_topic_record(offset + 1, "new", 2),
            ],
        )
        messages_df = message_log_ingest(spark, data_dir, output_dir)
    assert values(messages_df, "event_id", "event_time") == [("new", 2), ("old", 0)]
    state_suffixes = {
        file.suffix for file in Path(output_dir).glob("*.checkpoint/state/0/*/*")
    }
    assert ".zip" in state_suffixes and ".changelog" not in state_suffixes
    assert {key: spark.conf.get(key) for key in CLUSTER_SETTINGS} == CLUSTER_SETTINGS


def test_serving_output_is_valid_input_but_cannot_seed_itself(
    spark, data_dir, output_dir
):
    append_table_file(data_dir, schemas.MESSAGES, [message("old", 0)])
    with pytest.raises(ValueError, match="holds the input"):
        served.ServedStore(spark, data_dir, seed_dir=f"{data_dir}/")
    served.ServedStore(spark, output_dir, seed_dir=data_dir)
    append_table_file(
        output_dir,
        schemas.TOPIC,
        [make_topic_record(0, "old", 1), make_topic_record(1, "new", 2)],
    )
    messages_df = message_log_ingest(spark, output_dir)
    assert values(messages_df, "event_id", "event_time") == [("new", 2), ("old", 0)]


@pytest.mark.parametrize("empty_batches", ["true", "false"])
def test_changelog_resumes_without_repeating_a_step(
    spark, data_dir, output_dir, empty_batches
):
    spark, config_key = (
        spark.newSession(),
        "spark.sql.streaming.noDataMicroBatches.enabled",
    )
    spark.conf.set(config_key, empty_batches)

    def run_changelog(*records: dict) -> list[tuple]:
        append_table_file(data_dir, schemas.TOPIC, list(records))
        changelog_df = stream_minute_changelog(spark, data_dir, output_dir)
        return values(changelog_df, "step_start", "start_window", "message_count")

    first_step_changes = [(0, 0, 1), (0, 540, 1)]
    assert (
        run_changelog(make_topic_record(1, "a", 1), make_topic_record(590, "b", 590))
        == first_step_changes
    )
    late_record = make_topic_record(601, "c", 2)
    on_time_record = make_topic_record(602, "d", 599)
    assert run_changelog(late_record, on_time_record) == [
        *first_step_changes,
        (600, 540, 2),
    ]
    assert spark.conf.get(config_key) == empty_batches


def test_running_application_processes_new_input(spark, data_dir, output_dir):
    append_table_file(data_dir, schemas.COLLECTORS, [collector(1, "42")])
    append_table_file(data_dir, schemas.FRAMES, [make_chat_frame(1, "backlog", 30)])
    application = Application(spark, data_dir, output_dir)
    new_rows = {
        schemas.POLLS: make_poll(1, "99"),
        schemas.FRAMES: make_chat_frame(2, "new", 70),
    }
    with application.following() as group:
        for table_name, row in new_rows.items():
            append_table_file(data_dir, table_name, [row])
            for query in group.queries:
                query.processAllAvailable()
    assert not any(query.isActive for query in group.queries)
    messages_df = application.store.read(schemas.MESSAGES)
    assert values(messages_df, "event_id", "stream_id") == [
        ("backlog", None),
        ("new", "99"),
    ]

    rerun_totals_df = application_end_to_end(spark, data_dir, output_dir)
    assert values(rerun_totals_df) == [("42", 1, 1, 2, 1, 2, 2, 2, 2)]


def test_new_consumer_rebuilds_message_log_from_replay(spark, odd_dir, output_dir):
    messages_df = read_messages(spark, odd_dir)
    topic = JsonLinesTopic(spark, f"{output_dir}/topic")
    store = ParquetStore(spark, output_dir)
    topic.publish(to_topic_records(messages_df), batch_id=0)
    await_query(start_message_log(topic.read_stream(), store, output_dir))
    rewritten_columns = ("stream_id", "ingested_at")
    assert_same_table(
        store.read(schemas.MESSAGES).drop(*rewritten_columns),
        messages_df.drop(*rewritten_columns),
    )


def test_kafka_rows_are_parsed_like_file_records(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    kafka_df = spark.createDataFrame(
        [(None, make_topic_record(0, "a", 5)["record_value"], 3, 17, at(6))],
        kafka_schema,
    )
    events_df = parse_events(from_kafka_rows(kafka_df), details=()).drop("timestamp")
    assert values(events_df) == [(17, 3, 6, "a", "42", 5)]


def test_kafka_topic_reads_from_earliest_offset_and_writes_without_keys(spark):
    mock_spark, mock_df = MagicMock(), MagicMock()
    topic = KafkaTopic(
        mock_spark, "broker.example:9092", "chat", maxOffsetsPerTrigger="9"
    )
    shared_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "9",
    }
    topic.read_stream()
    topic.publish(mock_df, 0)
    reader_case = mock_spark.readStream, {
        "subscribe": "chat",
        "startingOffsets": "earliest",
    }
    for reader_or_writer, options in (
        reader_case,
        (mock_df.select.return_value.write, {"topic": "chat"}),
    ):
        reader_or_writer.format.assert_called_once_with("kafka")
        reader_or_writer.format.return_value.options.assert_called_once_with(
            **options, **shared_options
        )
    assert len(mock_df.select.call_args.args) == 1

"""Test that all stores apply batches consistently and that writes are safe to fail or replay."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chattide import schemas
from chattide.plans.dashboards import total_messages
from chattide.sinks.database import DatabaseStore
from chattide.sinks.folders import BatchFolder, publish
from chattide.sinks.served import ServedStore
from chattide.sinks.store import ParquetStore, create_views, export
from chattide.sinks.tables import Table
from chattide.sources.tables import read_table, stream_topic
from chattide.sql_text import build_job_statements
from chattide.streaming.application import Application, compute_channel_totals
from chattide.streaming.consumer import start_message_log
from chattide.streaming.runner import await_query
from tests.compare import assert_same_table, run_sql, values
from tests.made_up import (
    make_dataframe,
    at,
    append_table_file,
    message,
    make_rate_row,
    make_topic_record,
    session,
    write_tables,
)


def embedded_database(spark) -> DatabaseStore:
    """Create a store backed by an empty in-memory Derby database in the Spark JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    store = DatabaseStore(
        spark, url, 2, text_type="VARCHAR(32672)", time_type="TIMESTAMP"
    )
    store.create_tables()
    return store


@pytest.fixture(params=["parquet", "served", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        return embedded_database(spark)
    return (ServedStore if request.param == "served" else ParquetStore)(
        spark, str(tmp_path)
    )


def write_batches_twice(spark, store, table_name: str, *batches: list[dict]) -> None:
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            store.write(table_name, make_dataframe(spark, table_name, rows), batch_id)


def test_empty_store_has_declared_schemas(spark, store):
    for table_name in schemas.STORED_TABLES:
        assert_same_table(store.read(table_name), make_dataframe(spark, table_name, []))


def test_message_deduplication_keeps_first_write(spark, store, tmp_path):
    text = 'it\'s "😂"\n'
    first_batch = [
        make_topic_record(0, "a", 0.000001, text=text),
        make_topic_record(1, "b", 1, text=""),
        make_topic_record(2, "b", 2),
    ]
    for records in (
        first_batch,
        [make_topic_record(3, "a", 9**9, text="changed"), make_topic_record(4, "c", 9)],
    ):
        append_table_file(tmp_path / "data", schemas.TOPIC, records)
        await_query(
            start_message_log(
                stream_topic(spark, f"{tmp_path}/data"), store, str(tmp_path)
            )
        )
    actual = values(
        store.read(schemas.MESSAGES), "event_id", "event_time", "text_message"
    )
    assert actual == [("a", 0.000001, text), ("b", 1, ""), ("c", 9, None)]


def test_message_batch_replay_is_idempotent(spark, store):
    batches = [message("a", 0), message("b", 1)], [message("c", 9)]
    write_batches_twice(spark, store, schemas.MESSAGES, *batches)
    expected = make_dataframe(
        spark, schemas.MESSAGES, [row for batch in batches for row in batch]
    )
    assert_same_table(store.read(schemas.MESSAGES), expected)


def test_rate_upsert_updates_count_and_preserves_labels(spark, store):
    first_batch = [
        make_rate_row(0, 3, channel_name="Old", updated_at=at(1)),
        make_rate_row(60, 1, updated_at=at(1)),
    ]
    second_batch = [
        make_rate_row(0, 4, channel_name="New", stream_id="100", updated_at=at(2))
    ]
    write_batches_twice(spark, store, schemas.MINUTE_RATES, first_batch)
    store.write(
        schemas.MINUTE_RATES,
        make_dataframe(spark, schemas.MINUTE_RATES, second_batch),
        1,
    )
    rates_df = store.read(schemas.MINUTE_RATES)
    assert values(
        rates_df, "start_window", "channel_name", "stream_id", "message_count"
    ) == [
        (0, "Old", None, 4),
        (60, None, None, 1),
    ]
    assert values(rates_df.filter("message_count = 4"), "updated_at") == [(2,)]


def test_inserted_rate_has_null_updated_at(spark, store):
    rates_df = make_dataframe(
        spark, schemas.FIVE_SECOND_RATES, [make_rate_row(0, 3, 5, updated_at=at(1))]
    )
    store.write(schemas.FIVE_SECOND_RATES, rates_df, 0)
    assert values(store.read(schemas.FIVE_SECOND_RATES), "updated_at") == [(None,)]


def test_session_is_inserted_once_and_ended_once(spark, store):
    def make_session_end(stream_id: str, seconds: int) -> dict:
        return {"stream_id": stream_id, "ended_at": at(seconds)}

    write_batches_twice(
        spark,
        store,
        schemas.SESSIONS,
        [session("1", 0, channel_name="First"), session("2", 0)],
        [make_session_end("1", 60), make_session_end("unknown", 60)],
        [session("1", 30, 180, channel_name="Again")],
    )
    actual = values(store.read(schemas.SESSIONS).drop("channel_id"))
    assert actual == [("1", "First", 0, 60), ("2", None, 0, None)]


def test_database_tolerates_duplicate_staging_rows_from_task_retry(spark):
    store = embedded_database(spark)
    for count in (3, 4):
        duplicates_df = make_dataframe(
            spark, schemas.MINUTE_RATES, [make_rate_row(0, count)] * 2
        )
        store.write(schemas.MINUTE_RATES, duplicates_df, 0)
    assert values(store.read(schemas.MINUTE_RATES), "message_count") == [(4,)]


def test_compaction_preserves_rows(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "seed",
        messages_per_minute=[make_rate_row(0, 1), make_rate_row(60, 1)],
    )
    store = ParquetStore(spark, str(tmp_path / "out"), seed_dir)
    table_name = schemas.MINUTE_RATES
    write_batches_twice(
        spark,
        store,
        table_name,
        [
            make_rate_row(0, 2, updated_at=at(5)),
            make_rate_row(120, 1, updated_at=at(5)),
        ],
    )
    before_compaction = store.read(table_name).toArrow()
    store.compact()
    assert_same_table(store.read(table_name), before_compaction)
    assert not any("seed" in file for file in store.read(table_name).inputFiles())
    store.write(
        table_name,
        make_dataframe(spark, table_name, [make_rate_row(120, 7, updated_at=at(9))]),
        1,
    )
    assert values(store.read(table_name), "message_count", "updated_at") == [
        (1, None),
        (2, 5),
        (7, 9),
    ]


def test_database_quarantines_ids_exceeding_index_key_limit(spark):
    store = embedded_database(spark)
    long_id = "é" * 128
    messages_df = make_dataframe(
        spark, schemas.MESSAGES, [message("a" * 255, 0), message(long_id, 1)]
    )
    store.write(schemas.MESSAGES, messages_df, 0)
    assert values(store.read(schemas.MESSAGES), "event_id") == [("a" * 255,)]
    quarantined_df = spark.read.jdbc(store._url, f"overlong_{schemas.MESSAGES}")
    assert values(quarantined_df, "event_id") == [(long_id,)]


def test_stored_tables_support_sql_views_and_reports(spark, tmp_path):
    store = ParquetStore(spark.newSession(), str(tmp_path / "out"))
    write_batches_twice(
        spark, store, schemas.MESSAGES, [message("a", 0), message("b", 1)]
    )
    create_views(store)
    store_session = store.read(schemas.MESSAGES).sparkSession
    assert values(store_session.sql("SELECT count(*) FROM chat_messages")) == [(2,)]
    export(store, str(tmp_path / "copy"))
    assert values(total_messages(spark, str(tmp_path / "copy"))) == [(2,)]


def test_upserts_small_batch_into_large_table(spark, tmp_path):
    seed_df = spark.range(10**7).selectExpr("id", "0L AS value")
    table = Table(spark, str(tmp_path / "table"), seed_df.schema, ["id"], seed=seed_df)
    table.write(spark.range(10**7 - 1, 10**7 + 1).selectExpr("id", "1L AS value"))
    assert values(table.read().groupBy("value").count()) == [(0, 10**7 - 1), (1, 2)]


@pytest.mark.parametrize(
    "seed_rows, folders", [(100_000, 4), (0, 3)], ids=["bundles", "compacts"]
)
def test_periodic_compaction_limits_directories_scanned(
    spark, tmp_path, seed_rows, folders
):
    seed_df = spark.range(10, 10 + seed_rows).selectExpr("id AS key", "-1L AS value")
    table = Table(
        spark,
        str(tmp_path / "table"),
        seed_df.schema,
        ["key"],
        seed=seed_df,
        tidy_every=3,
    )
    for batch_id in range(8):
        for _ in range(2):
            table.write(
                spark.sql(f"SELECT {batch_id % 5}L AS key, {batch_id}L AS value"),
                batch_id,
            )

    def read_upserted_rows(before: int | None = None) -> list[tuple]:
        assert table.read(before).filter("value < 0").count() == seed_rows
        return values(table.read(before).filter("value >= 0"))

    expected = [(0, 5), (1, 6), (2, 7), (3, 3), (4, 4)]
    assert read_upserted_rows() == expected
    assert (
        len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == folders
    )
    assert read_upserted_rows(before=5) == [(n, n) for n in range(5)]
    table.compact()
    table.write(spark.sql("SELECT 5L AS key, 8L AS value"))
    assert read_upserted_rows() == [*expected, (5, 8)]


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["appended", "upserted"])
def test_superseded_batch_directories_are_cleaned_up(spark, tmp_path, keys):
    table = Table(
        spark, f"{tmp_path}/table", "key long, value long", keys, tidy_every=2
    )
    dir_counts = []
    for batch_id in range(24):
        table.write(
            spark.sql(f"SELECT {batch_id % 5}L AS key, {batch_id}L AS value"), batch_id
        )
        dir_counts.append(len(list(tmp_path.glob("*/batch_id=*"))))
    assert max(dir_counts) <= 10
    assert values(table.read(), "value") == [(n,) for n in range(19 if keys else 0, 24)]


def test_cleanup_preserves_batch_directories_from_previous_run(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id long")
    spark.range(1).write.parquet(folder.batch_path(0))
    folder.commit(spark.range(1), 1)
    folder.retire(before=2)
    assert folder.batch_ids() == [0]


def test_application_with_database_store_matches_reference_sql(
    spark, odd_dir, tmp_path
):
    store = embedded_database(spark)
    for table_name in schemas.STORED_TABLES:
        store.write(table_name, read_table(spark, odd_dir, table_name), batch_id=0)
    Application(spark, odd_dir, str(tmp_path), store).catch_up()
    expected = run_sql(odd_dir, build_job_statements()["application_end_to_end"])
    assert_same_table(compute_channel_totals(store), expected)


def test_failed_or_empty_commit_leaves_no_files(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id long")
    failing_df = spark.range(10).filter(F.assert_true(F.col("id") < 9).isNull())
    with pytest.raises(PySparkException):
        folder.commit(failing_df, 0)
    folder.commit(spark.range(0), 0)
    assert list(tmp_path.iterdir()) == []


def test_commit_rejects_batches_from_another_checkpoint(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id long")
    folder.commit(spark.range(1), 5)
    with pytest.raises(ValueError, match="another job"):
        folder.commit(spark.range(1), 0)


def test_publish_overwrites_table_and_backs_up_previous_run(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    spark.range(7).write.parquet(path)
    for row_count in (3, 0, 2):
        publish(spark.range(row_count), str(tmp_path), "numbers")
        assert spark.read.parquet(path).count() == row_count
    (backup_path,) = Path(tmp_path, "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 7


def test_failed_or_self_overwriting_publish_leaves_table_unchanged(spark, tmp_path):
    published_df = publish(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).filter("assert_true(id < 8) IS NULL"),
            str(tmp_path),
            "numbers",
        )
    with pytest.raises(ValueError, match="is an input"):
        publish(published_df, f"{tmp_path}/../{tmp_path.name}", "numbers")
    assert spark.read.parquet(f"{tmp_path}/numbers.parquet").count() == 3

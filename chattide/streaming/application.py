"""End-to-end pipeline that builds the four tables from lookups, polls, frames and the topic."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chattide import schemas
from chattide.operators.joins import sum_by_key
from chattide.plans.collectors import report_failed_lookups
from chattide.sinks.store import ParquetStore, Store
from chattide.sources.events import concat_topics
from chattide.sources.responses import resolve_logins
from chattide.sources.tables import (
    has_table,
    read_lookups,
    stream_frames,
    stream_polls,
    stream_topic,
)
from chattide.streaming.collector import start_collector
from chattide.streaming.consumer import start_consumer
from chattide.streaming.runner import QueryGroup
from chattide.streaming.tracker import SessionTracker
from chattide.topics import RecordFolderTopic, Topic
from chattide.workspace import resolve_output_folder


class Application:
    """Runs the tracker, collector and consumer on the inputs that land in `data_dir`.

    Checkpoints and rejected records are written to `output_dir`. Tables (seeded from `data_dir`)
    and published records are also written there, unless a custom `store` or `topic` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        store: Store | None = None,
        topic: Topic | None = None,
    ):
        self.store = store or ParquetStore(spark, output_dir, seed_dir=data_dir)
        self.topic = topic or RecordFolderTopic(spark, f"{output_dir}/topic")
        self._spark = spark
        self._data_dir = data_dir
        self._folder = output_dir
        self._tracker = SessionTracker(spark, self.store, output_dir)

    def catch_up(self) -> None:
        """Process all available input, then stop.

        The stages run sequentially, so every frame is enriched using all polls and every session
        id is validated against all sessions.
        """
        report_failed_lookups(read_lookups(self._spark, self._data_dir), self._folder)
        with QueryGroup() as group:
            for start_stage in (
                self._start_tracker,
                self._start_collector,
                self._start_consumer,
            ):
                start_stage(group, follow=False)
                group.wait()

    @contextmanager
    def following(self) -> Iterator[QueryGroup]:
        """Process the backlog, then run all stages concurrently until the `with` block exits."""
        self.catch_up()
        with QueryGroup() as group:
            for start_stage in (
                self._start_tracker,
                self._start_collector,
                self._start_consumer,
            ):
                start_stage(group, follow=True)
            yield group

    def _start_tracker(self, group: QueryGroup, follow: bool) -> None:
        polls = stream_polls(self._spark, self._data_dir)
        group.add(self._tracker.start(polls, follow))

    def _start_collector(self, group: QueryGroup, follow: bool) -> None:
        def load_channels() -> DataFrame:
            return resolve_logins(read_lookups(self._spark, self._data_dir))

        frames = stream_frames(self._spark, self._data_dir)
        load_observations = self._tracker.history
        group.add(
            start_collector(
                frames,
                load_channels,
                load_observations,
                self.topic,
                self._folder,
                follow,
            )
        )

    def _start_consumer(self, group: QueryGroup, follow: bool) -> None:
        records = self.topic.read_stream()
        if has_table(self._spark, self._data_dir, schemas.TOPIC):
            records = concat_topics(stream_topic(self._spark, self._data_dir), records)
        start_consumer(group, records, self.store, self._folder, follow)


def compute_channel_totals(store: Store) -> DataFrame:
    """Return per-channel row counts and message totals for the four tables."""
    return sum_by_key(
        ["channel_id"],
        store.read(schemas.SESSIONS).selectExpr(
            "channel_id", "1 AS sessions", "int(ended_at IS NULL) AS open_sessions"
        ),
        store.read(schemas.MESSAGES).selectExpr(
            "channel_id",
            "1 AS messages",
            "int(stream_id IS NOT NULL) AS session_messages",
        ),
        store.read(schemas.MINUTE_RATES).selectExpr(
            "channel_id", "1 AS minute_rows", "message_count AS minute_total"
        ),
        store.read(schemas.FIVE_SECOND_RATES).selectExpr(
            "channel_id", "1 AS five_second_rows", "message_count AS five_second_total"
        ),
    )


def application_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on all available input and return the table totals per channel."""
    application = Application(
        spark, data_dir, resolve_output_folder(spark, output_dir, "application")
    )
    application.catch_up()
    return compute_channel_totals(application.store)

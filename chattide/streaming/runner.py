"""Helpers for starting, awaiting and stopping streaming queries."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chattide.operators.key_index import index_settings
from chattide.session import (
    CLUSTER_SETTINGS,
    TIMESTAMP_PUSHDOWN_SETTINGS,
    configured,
    is_local,
)
from chattide.workspace import cached

log = logging.getLogger(__name__)

IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"

_POLL_INTERVAL_SECONDS = 1

# Spark filters late rows using the previous batch's watermark. A no-data batch after each advance
# is required for that watermark to reflect all earlier records.
_NO_DATA_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
# An idle query would otherwise list its source a hundred times a second.
_POLLING_DELAY_SETTINGS = {"spark.sql.streaming.pollingDelay": "200ms"}
_start_lock = threading.Lock()

# Settings for the cloned SparkSession in which a query processes its micro-batches.
_BATCH_SETTINGS = {
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    # Batches are cached only briefly, and their id and text columns compress poorly.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    follow: bool = False,
    *,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    interval: str = IMMEDIATE_TRIGGER_INTERVAL,
    single_pass: bool = False,
) -> StreamingQuery:
    """Call `batch_handler(df, batch_id)` with the new or updated rows of each non-empty batch.

    Rows are transformed by `prepare`, if given, and cached so they are computed once. A failed
    batch is replayed after a restart, so `batch_handler` must be idempotent. Set `single_pass` if
    the handler reads its input only once: this skips caching and also passes it empty batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        prepared_df = prepare(batch_df) if prepare else batch_df
        if single_pass:
            batch_handler(prepared_df, batch_id)
            return
        with cached(prepared_df):
            if prepared_df.count():
                batch_handler(prepared_df, batch_id)

    trigger = {"processingTime": interval} if follow else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.queryName(checkpoint).trigger(**trigger).foreachBatch(process_batch)
    return _start_query(writer, stream)


def _start_query(writer: DataStreamWriter, stream: DataFrame) -> StreamingQuery:
    """Start a query with its required settings.

    The query copies the session config at startup, so the original values are restored afterwards.
    """
    spark = stream.sparkSession
    with _start_lock:
        defaults = _POLLING_DELAY_SETTINGS | (
            {} if is_local(spark) else CLUSTER_SETTINGS
        )
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        with configured(
            spark, settings | _NO_DATA_BATCH_SETTINGS | index_settings(stream)
        ):
            return writer.start()


class QueryGroup:
    """Context manager for queries with a shared lifecycle. All queries are stopped on exit.

    While waiting, the group logs a warning for each batch in which a watermark dropped rows.
    """

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)
        self._reported: dict[str, str] = {}

    def add(self, query: StreamingQuery) -> None:
        """Add a started query to the group."""
        self.queries.append(query)

    def wait(self) -> None:
        """Block until all queries terminate, or raise the error of the first one that fails."""
        while True:
            active_queries = [query for query in self.queries if query.isActive]
            for query in self.queries:
                self._report_late_rows(query)
                if query not in active_queries:
                    query.awaitTermination()
            if not active_queries:
                return
            active_queries[0].awaitTermination(_POLL_INTERVAL_SECONDS)

    def catch_up(self) -> None:
        """Block until each query, in the order added, has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()
            self._report_late_rows(query)
            if not query.isActive:
                query.awaitTermination()
                raise RuntimeError(f"{query.name} was stopped before it had caught up.")

    def _report_late_rows(self, query: StreamingQuery) -> None:
        last_reported_at = self._reported.get(query.runId, "")
        last_progress = query.lastProgress
        if (
            last_progress is None
            or last_progress.timestamp == last_reported_at
            or not last_progress.eventTime
        ):
            return
        for progress in query.recentProgress:
            if progress.timestamp > last_reported_at:
                self._reported[query.runId] = progress.timestamp
                # Spark counts dropped rows after per-task partial aggregation by group and window.
                if num_dropped := sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                ):
                    log.warning(
                        "%s dropped late records in %d partial counts",
                        query.name,
                        num_dropped,
                    )

    def stop(self) -> None:
        """Stop all queries. Each resumes from its checkpoint when restarted."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "QueryGroup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    with QueryGroup(query) as group:
        group.wait()

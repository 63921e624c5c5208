"""Maintain the sessions table from a stream of live-status polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide import schemas
from chattide.operators.joins import lookup, union_by_name
from chattide.operators.live import POLL_ORDER, live_changes, session_updates
from chattide.operators.ranking import last_per_key
from chattide.sinks.folders import BatchFolder
from chattide.sinks.store import ParquetStore, Store
from chattide.sinks.tables import Table
from chattide.sources.responses import observe_channels
from chattide.sources.tables import stream_polls
from chattide.streaming.runner import await_query, start_foreach_batch
from chattide.workspace import cached, resolve_output_folder

_STATE_SCHEMA = (
    "channel_id string, polled_at timestamp, poll_id bigint, stream_id string"
)


class SessionTracker:
    """Opens sessions when they appear in the polls and closes them when they no longer do.

    Each channel's latest observation is persisted in `folder`, so a session that ends while the
    tracker is down is closed by the first poll after a restart. A poll that arrives after a newer
    one for the same channel has been processed is stored separately and does not affect the state.
    """

    def __init__(self, spark: SparkSession, store: Store, folder: str):
        self._store = store
        self._state = BatchFolder(spark, f"{folder}/live_state", _STATE_SCHEMA)
        self._changes = Table(spark, f"{folder}/live_changes", _STATE_SCHEMA)
        self._overtaken = Table(spark, f"{folder}/overtaken_polls", _STATE_SCHEMA)

    def start(self, polls: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start a streaming query that tracks sessions from `polls`."""
        checkpoint = self._changes.checkpoint
        return start_foreach_batch(
            polls, self._apply, checkpoint, follow, prepare=observe_channels
        )

    def live_state(self) -> DataFrame:
        """Return the latest observation for each channel."""
        return self._state.read_newest()

    def history(self) -> DataFrame:
        """Return all session-changing observations, enough to assign any message to its session."""
        return self._changes.read()

    def overtaken(self) -> DataFrame:
        """Return out-of-order observations, which arrived after a newer one for their channel."""
        return self._overtaken.read()

    def _apply(self, observations: DataFrame, batch_id: int) -> None:
        timeline = observations.withColumn("is_new", F.lit(True))
        if snapshot_ids := self._state.batch_ids(before=batch_id):
            self._state.retire(before=snapshot_ids[-1])
            state = self._state.read_newest(before=batch_id)
            position = F.struct(*POLL_ORDER)
            latest_positions = state.select("channel_id", position.alias("reached"))
            joined = lookup(timeline, latest_positions, ["channel_id"], "left")
            self._overtaken.write(joined.filter(position < F.col("reached")), batch_id)
            new_observations = joined.filter(
                F.isnull("reached") | (position > F.col("reached"))
            )
            timeline = union_by_name(state, new_observations.drop("reached"))
        with cached(live_changes(timeline).filter("is_new")) as changes:
            self._store.write(schemas.SESSIONS, session_updates(changes), batch_id)
            self._changes.write(changes, batch_id)
        # Commit the state last so that a failure above leaves it unchanged.
        state_rows = timeline.select(*self._state.schema.names)
        self._state.commit(
            last_per_key(state_rows, ["channel_id"], POLL_ORDER), batch_id
        )


def session_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the sessions table from the available polls and return it."""
    folder = resolve_output_folder(spark, output_dir, "tracker")
    store = ParquetStore(spark, folder, seed_dir=data_dir)
    await_query(
        SessionTracker(spark, store, folder).start(stream_polls(spark, data_dir))
    )
    return store.read(schemas.SESSIONS)

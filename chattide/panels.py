"""Dashboard panel and picker queries over the tables maintained by the streaming jobs."""

from pyspark.sql import DataFrame

from chattide import schemas
from chattide.plans import dashboards
from chattide.sinks.store import Store


class Panels:
    """Dashboard queries that read the current state of `store` on each call."""

    def __init__(self, store: Store):
        self._read = store.read

    def session_activity(
        self, channel_name: str = dashboards.DEFAULT_CHANNEL
    ) -> DataFrame:
        """Return message counts by minute since session start for each of a channel's sessions."""
        messages = self._read(schemas.MESSAGES)
        sessions = self._read(schemas.SESSIONS)
        return dashboards.channel_activity(messages, sessions, channel_name)

    def minute_series(self) -> DataFrame:
        """Return the 1-minute message rate of every channel."""
        return dashboards.rate_series(self._read(schemas.MINUTE_RATES))

    def five_second_series(self) -> DataFrame:
        """Return the 5-second message rate of every channel."""
        return dashboards.rate_series(self._read(schemas.FIVE_SECOND_RATES))

    def latest_messages(self, limit: int = dashboards.FEED_ROWS) -> DataFrame:
        """Return the latest messages across all channels."""
        return dashboards.newest(self._read(schemas.MESSAGES), limit)

    def total_messages(self) -> DataFrame:
        """Return the total message count."""
        return self._read(schemas.MESSAGES).groupBy().count()

    def channel_options(self, limit: int = dashboards.PICKER_ROWS) -> DataFrame:
        """Return the first `limit` names of channels that have a session."""
        return dashboards.list_channel_names(self._read(schemas.SESSIONS), limit)

    def session_start_options(
        self, channel_name: str = dashboards.DEFAULT_CHANNEL
    ) -> DataFrame:
        """Return the start times of a channel's sessions."""
        return dashboards.list_session_start_times(
            self._read(schemas.SESSIONS), channel_name
        )


PANEL_NAMES = tuple(name for name in vars(Panels) if not name.startswith("_"))

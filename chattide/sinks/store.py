"""Storage for the application's four tables: sessions, the message log and two rate tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chattide import schemas
from chattide.operators.key_index import detect_new_keys
from chattide.operators.merge import current_rates, current_sessions
from chattide.operators.rates import RATE_KEY
from chattide.sinks.tables import Table
from chattide.sources.tables import has_table, read_table, stream_table


class Store(Protocol):
    """Interface for table storage backends."""

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""

    def unlogged(self, event_ids: DataFrame) -> DataFrame:
        """Filter a stream of event ids to those that can be written without creating duplicates."""

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Idempotently apply a batch that has one row per key.

        Messages are appended, sessions are inserted if absent and closed at most once, and counts
        are upserted.
        """


class ParquetStore:
    """Tables in `folder`, each seeded from the table of the same name in `seed_dir`, if any.

    Writes store only the incoming rows, so the tables must be queried through `read`
    (merge-on-read). See also `ServedStore`.
    """

    _MERGES = {
        schemas.SESSIONS: {"keys": ("stream_id",), "merge": current_sessions},
        schemas.MESSAGES: {},
        schemas.MINUTE_RATES: {"keys": RATE_KEY, "merge": current_rates},
        schemas.FIVE_SECOND_RATES: {"keys": RATE_KEY, "merge": current_rates},
    }

    def __init__(self, spark: SparkSession, folder: str, seed_dir: str | None = None):
        self._spark = spark
        self._folder = folder
        self._seed_dir = seed_dir

    def _seed(self, name: str, read_fn=read_table) -> DataFrame | None:
        has_seed = self._seed_dir and has_table(self._spark, self._seed_dir, name)
        return read_fn(self._spark, self._seed_dir, name) if has_seed else None

    def _table(self, name: str) -> Table:
        path = f"{self._folder}/{name}"
        schema = schemas.SCHEMAS[name]
        return Table(
            self._spark, path, schema, seed=self._seed(name), **self._MERGES[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self._table(name).read()

    def unlogged(self, event_ids: DataFrame) -> DataFrame:
        """Filter a stream of event ids to those not seen in the seed or an earlier batch."""
        return detect_new_keys(
            event_ids, known=self._seed(schemas.MESSAGES, stream_table)
        )

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Apply a batch as described in `Store.write`."""
        self._table(name).write(rows, batch_id)

    def compact(self) -> None:
        """Compact every table. Safe to call while the streams are running."""
        for name in schemas.STORED_TABLES:
            self._table(name).compact()


def create_views(store: Store) -> None:
    """Register the current state of each table as a temporary view for SQL dashboards."""
    for name in schemas.STORED_TABLES:
        store.read(name).createOrReplaceTempView(name)


def export(store: Store, data_dir: str) -> None:
    """Export the tables to a new data folder that the reports can use as input."""
    for name in schemas.STORED_TABLES:
        store.read(name).write.parquet(f"{data_dir}/{name}.parquet")

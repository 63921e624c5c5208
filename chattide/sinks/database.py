"""JDBC store for serving the tables to dashboards from a SQL database such as PostgreSQL.

Executors load each batch into a staging table in parallel, and a single transaction then applies
it with set-based statements. The statements tolerate duplicate staging rows caused by task retries.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chattide import schemas
from chattide.operators.rates import RATE_KEY

_PRIMARY_KEYS = {
    schemas.SESSIONS: ("stream_id",),
    schemas.MESSAGES: ("event_id",),
    schemas.MINUTE_RATES: RATE_KEY,
    schemas.FIVE_SECOND_RATES: RATE_KEY,
}
# Timestamp column used to partition JDBC reads of each table.
_PARTITION_COLUMNS = {
    schemas.SESSIONS: "started_at",
    schemas.MESSAGES: "event_time",
    schemas.MINUTE_RATES: "start_window",
    schemas.FIVE_SECOND_RATES: "start_window",
}
# Database indexes limit key length.
MAX_ID_BYTES = 255
_ID_TYPE = f"VARCHAR({MAX_ID_BYTES})"


class DatabaseStore:
    """Store backed by a JDBC `url`, using at most `max_connections` concurrent connections.

    `options`, such as `user` and `password`, apply to every connection. `text_type` and `time_type`
    are the database's types for unbounded text and timestamps. Rows whose id exceeds
    `MAX_ID_BYTES` are quarantined in `overlong_<name>`, where a replay may create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        max_connections: int | str = 8,
        text_type: str = "TEXT",
        time_type: str = "TIMESTAMP WITH TIME ZONE",
        **options: str,
    ):
        self._spark = spark
        self._url = url
        self._connections = max_connections
        self._options = options
        self._types = {
            StringType(): text_type,
            TimestampType(): time_type,
            LongType(): "BIGINT",
        }

    def create_tables(self) -> None:
        """Create the four tables, which must not already exist."""
        statements = []
        for name, keys in _PRIMARY_KEYS.items():
            columns = [
                f'"{field.name}" {self._type(name, field)}'
                for field in _get_schema(name)
            ]
            statements.append(
                f"CREATE TABLE {name} ({', '.join(columns)}, PRIMARY KEY ({_quote_identifiers(keys)}))"
            )
        self._execute(*statements)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        time_col = _PARTITION_COLUMNS[name]
        bounds_query = f'(SELECT MIN("{time_col}") AS "low", MAX("{time_col}") AS "high" FROM {name}) bounds'
        bounds_df = self._reader().option("dbtable", bounds_query).load()
        low, high = bounds_df.selectExpr("string(low)", "string(high)").first()
        reader = self._reader().options(dbtable=name, numPartitions=self._connections)
        if low is not None:
            reader = reader.options(
                partitionColumn=time_col, lowerBound=low, upperBound=high
            )
        return reader.load().select(
            *(F.col(f.name).cast(f.dataType) for f in _get_schema(name))
        )

    def unlogged(self, event_ids: DataFrame) -> DataFrame:
        """Return the ids unfiltered, since the database deduplicates using its own index."""
        return event_ids

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Apply a batch as described in `Store.write`."""
        id_too_long = F.octet_length(_PRIMARY_KEYS[name][0]) > MAX_ID_BYTES
        if not (
            overlong_df := rows.filter(id_too_long).select(*_get_schema(name).names)
        ).isEmpty():
            writer = overlong_df.write.option("numPartitions", self._connections)
            writer.jdbc(self._url, f"overlong_{name}", "append", self._options)
        with self._staged(name, rows.filter(~id_too_long)) as staging_table:
            join_condition = " AND ".join(
                f's."{key}" = {name}."{key}"' for key in _PRIMARY_KEYS[name]
            )
            match_clause = f"FROM {staging_table} s WHERE {join_condition}"
            self._execute(
                *_build_updates(name, match_clause),
                self._insertion(name, staging_table, join_condition),
            )

    def _insertion(self, name: str, staging_table: str, join_condition: str) -> str:
        fields = [field for field in _get_schema(name) if field.name != "updated_at"]
        values = ", ".join(
            f'CAST(s."{f.name}" AS {self._type(name, f)})' for f in fields
        )
        # A row that only closes a session has no channel and must not be inserted.
        return (
            f"INSERT INTO {name} ({_quote_identifiers(field.name for field in fields)})"
            f' SELECT DISTINCT {values} FROM {staging_table} s WHERE s."channel_id" IS NOT NULL'
            f" AND NOT EXISTS (SELECT 1 FROM {name} WHERE {join_condition})"
        )

    @contextmanager
    def _staged(self, name: str, rows: DataFrame) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex}"
        schema = _get_schema(name)
        id_cols = [
            key for key in _PRIMARY_KEYS[name] if schema[key].dataType == StringType()
        ]
        options = {
            "numPartitions": str(self._connections),
            "createTableColumnTypes": ", ".join(f"{key} {_ID_TYPE}" for key in id_cols),
            **self._options,
        }
        rows = rows.select(*schema.names)
        rows.limit(0).write.jdbc(self._url, staging_table, "errorifexists", options)
        try:
            rows.write.jdbc(self._url, staging_table, "append", options)
            self._execute(
                f"CREATE INDEX {staging_table}_key ON {staging_table} ({_quote_identifiers(_PRIMARY_KEYS[name])})"
            )
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _type(self, name: str, field: StructField) -> str:
        is_id = field.name in _PRIMARY_KEYS[name] and field.dataType == StringType()
        return _ID_TYPE if is_id else self._types[field.dataType]

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(url=self._url, **self._options)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()


def _build_updates(name: str, match_clause: str) -> list[str]:
    """Build a table's UPDATE statements. `match_clause` selects staging rows with the same key."""

    def build_set_clause(*columns: str) -> str:
        return ", ".join(
            f'"{c}" = (SELECT MAX(s."{c}") {match_clause})' for c in columns
        )

    is_staged = f"EXISTS (SELECT 1 {match_clause})"
    if name == schemas.MESSAGES:
        return []
    if name == schemas.SESSIONS:
        is_open = '"ended_at" IS NULL'
        return [
            f"UPDATE {name} SET {build_set_clause('ended_at')} WHERE {is_open} AND {is_staged}"
        ]
    set_clause = build_set_clause("end_window", "message_count", "updated_at")
    return [f"UPDATE {name} SET {set_clause} WHERE {is_staged}"]


def _get_schema(name: str) -> StructType:
    return StructType.fromDDL(schemas.SCHEMAS[name])


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)

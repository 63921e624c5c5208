"""Topics of unkeyed chat records, backed by Kafka or by a folder when no broker is available.

Records are read and published using the schema of the raw topic table.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.sinks.folders import BatchFolder


class Topic(Protocol):
    """Interface for publishing and consuming records."""

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append a batch of records."""

    def read_stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""


class RecordFolderTopic:
    """A Parquet-backed topic that preserves publisher-assigned partitions and offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchFolder(spark, path, schemas.SCHEMAS[schemas.TOPIC])

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append a batch of records exactly once."""
        self._batches.commit(records, batch_id)

    def read(self) -> DataFrame:
        """Read all records as a batch DataFrame."""
        return self._batches.read().drop("batch_id")

    def read_stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        return self._batches.read_stream()


class JsonLinesTopic:
    """A topic stored as one record per line of text, for interoperability with other tools.

    Lines have no offsets, so a hash gives them an arbitrary but deterministic order. A record's
    arrival time is the modification time of its file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchFolder(spark, path, "value string", "text")

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append a batch of records exactly once."""
        lines = records.select(F.col("record_value").cast("string").alias("value"))
        self._batches.commit(lines, batch_id)

    def next_batch_id(self) -> int:
        """Return the next batch ID for a job that publishes without a checkpoint."""
        return max(self._batches.batch_ids(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the `record_value` of all records."""
        return self._batches.read().select(
            F.col("value").cast("binary").alias("record_value")
        )

    def read_stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        return self._batches.read_stream().select(
            F.xxhash64("value").alias("record_offset"),
            F.xxhash64("_metadata.file_path").alias("topic_partition"),
            F.col("_metadata.file_modification_time").alias("appended_at"),
            F.col("value").cast("binary").alias("record_value"),
        )


class KafkaTopic:
    """A Kafka topic. Requires `spark-sql-kafka`; `options` are passed to the connector."""

    def __init__(self, spark: SparkSession, servers: str, name: str, **options: str):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **options}

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append a batch of records at least once. Replayed records appear as redeliveries."""
        values = records.select(F.col("record_value").alias("value"))
        values.write.format("kafka").options(topic=self._name, **self._options).save()

    def read_stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        options = {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            **self._options,
        }
        return from_kafka_rows(
            self._spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_rows(kafka_rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the schema of the raw topic table."""
    return kafka_rows.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("record_value"),
    )
